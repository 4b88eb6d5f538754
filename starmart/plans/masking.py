"""Export the warehouse for analysts, with cardholder PII masked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from starmart.model import StarSchema
from starmart.operators.joins import lookup
from starmart.plans.star import write_export

_QUASI_IDENTIFIERS = ("gender", "birth_decade", "state")


def export_masked(
    star: StarSchema, output_path: str, min_group_size: int = 5
) -> StarSchema:
    """Export the four tables as CSV with customers masked, then read them back and return them."""
    masked_star = star._replace(customer=mask_customers(star.customer, min_group_size))
    return write_export(masked_star, output_path)


def mask_customers(customer_df: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Reduce each customer to an id, the card's last four digits and generalized quasi-identifiers.

    State is suppressed when fewer than `min_group_size` customers share the same quasi-identifiers.
    If the resulting group is still too small, all quasi-identifiers are suppressed.
    """
    generalized_df = customer_df.selectExpr(
        "customer_id",
        "lpad(string(abs(cc_num % 10000)), 4, '0') AS card_last4",
        "nullif(gender, '') AS gender",
        "year(dob) - pmod(year(dob), 10) AS birth_decade",
        "nullif(state, '') AS state",
    )
    return _suppress_rare_profiles(
        _suppress_rare_profiles(generalized_df, ["state"], min_group_size),
        _QUASI_IDENTIFIERS,
        min_group_size,
    )


def _suppress_rare_profiles(
    df: DataFrame, cols_to_suppress: Sequence[str], min_group_size: int
) -> DataFrame:
    groups_df = df.groupBy(*_QUASI_IDENTIFIERS).agg(
        (count("*") >= min_group_size).alias("common")
    )
    flagged_df = lookup(df, groups_df, _QUASI_IDENTIFIERS, match_nulls=True)
    masked_cols = {name: when(col("common"), col(name)) for name in cols_to_suppress}
    return flagged_df.withColumns(masked_cols).drop("common")
