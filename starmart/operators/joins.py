"""Many-to-one joins that tolerate key skew on the left side.

No broadcast is forced: Spark broadcasts the right side if it is small enough. Otherwise, adaptive
query execution splits skewed partitions, but only when both sides come directly from a shuffle.
A right side that was just grouped by the join key would reuse that partitioning and prevent the
split. Null-safe equality hashes differently from a plain key, which forces separate shuffles for
the join, so it is used here whether or not nulls should match.

Only the left side can be split, so join keys on the right side must be unique or nearly unique.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from starmart.functions.columns import quoted
from starmart.operators.reshape import rename_columns, require_columns

JoinKeys = Sequence[str] | Mapping[str, str]


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    *,
    how: str = "left",
    match_nulls: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Enrich each row with the non-key columns of its matching row in `table`.

    `on` lists the join keys, or maps their names in `df` to those in `table`. Other columns
    present on both sides get the two `suffixes`. With `how="inner"`, unmatched rows are dropped.
    """
    join_keys = _normalize_join_keys(on)
    conflicts = [
        name
        for name in table.columns
        if name in df.columns and name not in join_keys.values()
    ]
    if conflicts:
        df = rename_columns(
            df,
            {name: name + suffixes[0] for name in conflicts if name not in join_keys},
        )
        table = rename_columns(table, {name: name + suffixes[1] for name in conflicts})
    return _join(df, table, join_keys, how, match_nulls)


def matched(
    df: DataFrame, table: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in `table` (left semi join)."""
    return _join(df, table, _normalize_join_keys(on), "left_semi", match_nulls)


def unmatched(
    df: DataFrame, table: DataFrame, on: JoinKeys, *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in `table` (left anti join)."""
    return _join(df, table, _normalize_join_keys(on), "left_anti", match_nulls)


def flag_matched(
    df: DataFrame, table: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows with a match in `table`, whose keys must be unique."""
    keys_df = table.select(
        *_normalize_join_keys(on).values(), lit(True).alias(flag_column)
    )
    return lookup(df, keys_df, on).withColumn(flag_column, isnotnull(flag_column))


def anti_join_history(
    batch_df: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Anti-join a materialized batch with unique keys against a much larger history table.

    The history is first filtered to the batch's keys, so it is scanned but not shuffled as long
    as the batch is small enough for Spark to broadcast.
    """
    return unmatched(batch_df, matched(history_df.select(key), batch_df, [key]), [key])


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _join(
    df: DataFrame,
    table: DataFrame,
    join_keys: dict[str, str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    require_columns(df, join_keys)
    aliases = {name: f"_key_{index}" for index, name in enumerate(join_keys.values())}
    table = rename_columns(table, aliases)
    if how in ("left_semi", "left_anti"):
        table = table.select(*aliases.values())
    if not match_nulls:
        table = table.where(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    condition = " AND ".join(
        f"{quoted(left)} <=> {aliases[right]}" for left, right in join_keys.items()
    )
    return df.join(table, expr(condition), how).drop(*aliases.values())
