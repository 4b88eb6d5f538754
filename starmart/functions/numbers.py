"""Convert floating-point amounts to exact decimals and aggregate them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starmart.functions.columns import ColumnOrName, quoted

MONEY_TOTAL_TYPE = "decimal(30,2)"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def to_decimal(name: str, precision: int, scale: int) -> Column:
    """Cast a double to a decimal, rounding half away from zero.

    Rounding uses the shortest decimal representation, so 1.005 becomes 1.01. Returns null for
    NaN, infinity and values that overflow the target type.
    """
    value = quoted(name)
    target_type = f"decimal({precision},{scale})"
    if precision - scale <= 16:
        return expr(f"try_cast({value} AS {target_type})")
    # For magnitudes of 1e16 and above, Java before 19 prints more digits than are needed to
    # identify the double. Use the integer with the fewest significant digits that round-trips.
    as_bigint = f"try_cast({value} AS bigint)"
    when_clauses = " ".join(
        f"WHEN double(round({as_bigint}, {digits})) = {value} THEN round({as_bigint}, {digits})"
        for digits in (-3, -2, -1)
    )
    return expr(f"""IF(abs({value}) BETWEEN 1e16 AND 1e18,
               try_cast(CASE {when_clauses} ELSE {as_bigint} END AS {target_type}),
               try_cast({value} AS {target_type}))""")


def to_money(name: str) -> Column:
    """Convert a raw amount to the warehouse money type, decimal(20,2)."""
    return to_decimal(name, 20, 2)


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_money(amounts: ColumnOrName) -> Column:
    """Sum decimal amounts exactly, returning 0 for empty or all-null input."""
    return total(amounts).cast(MONEY_TOTAL_TYPE)
