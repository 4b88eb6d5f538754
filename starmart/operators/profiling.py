"""Exact profiling for any flat table. Scans are shared across columns; NaN is treated as null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    grouping_id,
    isnotnull,
    least,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from starmart.functions.columns import quoted
from starmart.functions.numbers import is_finite, total
from starmart.operators.joins import lookup
from starmart.operators.ordering import filter_duplicate_keys
from starmart.operators.quantiles import (
    interpolated_quantile,
    compress_for_quantiles,
    rank_values,
)
from starmart.operators.reshape import (
    aggregate_rows,
    unpivot_columns,
    nan_to_null,
    select_columns,
    union_all,
    with_placeholder_rows,
)
from starmart.operators.windows import RowNumber, apply_sliced_window_functions
from starmart.scratch import checkpoint

_SUMMARY_AGGREGATES = {
    "value_count": count,
    "min_value": F.min,
    "max_value": F.max,
    "mean_value": avg,
    "std_dev": stddev_samp,
}
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        count("*").alias("total_rows"), lit(len(df.columns)).alias("total_columns")
    )


def profile_column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, name and data type without reading any rows."""
    return aggregate_rows(df.limit(0), _describe_columns(df))


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return the output of `profile_column_types` with non-null and null counts added."""
    rows = _describe_columns(df)
    total_rows = count("*")
    for row in rows:
        non_null_count = count(quoted(row["column_name"]))
        row.update(
            present_values=non_null_count, missing_values=total_rows - non_null_count
        )
    return aggregate_rows(nan_to_null(df), rows)


def profile_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's distinct values and check whether it is a candidate key."""
    total_rows = count("*")
    rows = [
        {
            "column_name": name,
            "total_rows": total_rows,
            "null_rows": total_rows - count(quoted(name)),
            "distinct_values": count_distinct(quoted(name)),
            "is_key": count_distinct(quoted(name)) == total_rows,
        }
        for name in columns
    ]
    return aggregate_rows(nan_to_null(df), rows)


def profile_duplicates(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report what deduplicating on each named key set would remove.

    Rows are prefiltered to duplicates on the columns common to all key sets, if there are any.
    """
    total_rows = lit(df.count()).cast("bigint")
    candidates = nan_to_null(df)
    if common := [
        name for name in df.columns if all(name in keys for keys in key_sets.values())
    ]:
        candidates = filter_duplicate_keys(candidates, common)
    groups = _count_by_grouping_sets(candidates, key_sets, "key_set").select(
        "key_set", "_rows"
    )
    duplicate_count = total(col("_rows") - 1)
    return (
        with_placeholder_rows(groups, "key_set", list(key_sets))
        .groupBy("key_set")
        .agg(
            total_rows.alias("total_rows"),
            (total_rows - duplicate_count).alias("kept_rows"),
            duplicate_count.alias("removed_rows"),
            count_if(col("_rows") > 1).alias("repeated_groups"),
            coalesce(F.max("_rows"), least(total_rows, lit(1))).alias("largest_group"),
        )
    )


def check_functional_dependencies(
    df: DataFrame, dependencies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Check whether each determinant column uniquely determines its dependent columns.

    Rows with a null determinant are excluded; a null dependent counts as a distinct value.
    """
    pairs = [
        (key, dependent)
        for key, dependents in dependencies.items()
        for dependent in dependents
    ]
    grouping_sets = {
        key: [key, *dependents] for key, dependents in dependencies.items()
    }
    pair_structs = [
        struct(
            when(col("_set") == key, col(key).cast("string")).alias("key"),
            col(dependent).cast("string").alias("value"),
        )
        for key, dependent in pairs
    ]
    values_per_key = (
        _count_by_grouping_sets(nan_to_null(df), grouping_sets, "_set")
        .select(posexplode(array(*pair_structs)).alias("pair", "cell"))
        .select("pair", "cell.*")
        .where("key IS NOT NULL")
        .distinct()
        .groupBy("pair", "key")
        .agg(count("*").alias("values"))
    )
    return (
        with_placeholder_rows(values_per_key, "pair", range(len(pairs)))
        .groupBy(
            get(lit([key for key, _ in pairs]), "pair").alias("determinant"),
            get(lit([dependent for _, dependent in pairs]), "pair").alias("dependent"),
        )
        .agg(
            count("values").alias("key_count"),
            count_if(col("values") > 1).alias("conflicting_keys"),
            coalesce(F.max("values"), lit(0)).alias("most_values"),
        )
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` per `column_name` and non-null `value`, cast to string."""
    long_df = unpivot_columns(
        nan_to_null(select_columns(df, columns)), columns, "string"
    )
    return long_df.groupBy("column_name", "value").agg(count("*").alias("row_count"))


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Count exact `distinct_values` per `column_name`, omitting all-null columns; -0 equals 0."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    normalized = df.withColumns({name: col(quoted(name)) + 0.0 for name in float_cols})
    value_counts = count_values(normalized, df.columns)
    return value_counts.groupBy("column_name").agg(count("*").alias("distinct_values"))


def rank_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `count_values` with a per-column `position` by descending count, then value."""
    counts = count_values(df, columns).withColumn("_rarity", -col("row_count"))
    ranked = apply_sliced_window_functions(
        counts, ["column_name"], ["_rarity", "value"], position=RowNumber()
    )
    return ranked.drop("_rarity")


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, min, max, mean, sample stddev and exact quartiles of finite values."""
    values = {name: col(quoted(name)).cast("double") for name in columns}
    finite = checkpoint(
        df.select(*[when(is_finite(v), v).alias(n) for n, v in values.items()])
    )
    summary_stats = [
        {
            "column_name": name,
            **{label: agg(quoted(name)) for label, agg in _SUMMARY_AGGREGATES.items()},
        }
        for name in columns
    ]
    long_df = unpivot_columns(
        compress_for_quantiles(finite, list(_QUARTILES.values())), columns, "double"
    )
    quartiles = (
        rank_values(long_df, ["column_name"], "value")
        .groupBy("column_name")
        .agg(*[interpolated_quantile(p).alias(name) for name, p in _QUARTILES.items()])
    )
    return lookup(aggregate_rows(finite, summary_stats), quartiles, ["column_name"])


def measure_drift(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the value distributions of two DataFrames per column.

    Counts the distinct values in both (`shared_values`) or only one (`left_only`, `right_only`).
    `distance` is the total variation distance, from 0 (same distribution) to 1 (no overlap).
    """
    combined = union_all(
        select_columns(df, columns).withColumn("is_left", lit(is_left))
        for df, is_left in ((left, True), (right, False))
    )
    counts = checkpoint(
        unpivot_columns(nan_to_null(combined), columns, "string", keep=["is_left"])
        .groupBy("column_name", "value")
        .agg(
            count_if("is_left").alias("lefts"),
            count_if(~col("is_left")).alias("rights"),
        )
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("lefts").alias("all_lefts"), F.sum("rights").alias("all_rights")
    )
    abs_diff = F.abs(
        try_divide("lefts", "all_lefts") - try_divide("rights", "all_rights")
    )
    distance = F.sum(abs_diff) / 2
    # Safe to broadcast: `totals` has one row per column.
    counts_with_totals = lookup(counts, broadcast(totals), ["column_name"])
    return (
        with_placeholder_rows(counts_with_totals, "column_name", columns)
        .groupBy("column_name")
        .agg(
            expr("count_if(lefts > 0 AND rights > 0)").alias("shared_values"),
            expr("count_if(rights = 0)").alias("left_only"),
            expr("count_if(lefts = 0)").alias("right_only"),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )


def _describe_columns(df: DataFrame) -> list[dict]:
    return [
        {"position": position, "column_name": name, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]


def _count_by_grouping_sets(
    df: DataFrame, sets: Mapping[str, Sequence[str]], label_col: str
) -> DataFrame:
    """Count `_rows` per group for each named grouping set in a single shuffle."""
    columns = list(dict.fromkeys(name for names in sets.values() for name in names))
    # A grouping ID has one bit per column, set when the column is not in the grouping set.
    ids = {
        set_name: int("".join("0" if name in names else "1" for name in columns), 2)
        for set_name, names in sets.items()
    }
    distinct_sets = {
        ids[set_name]: list(map(quoted, names)) for set_name, names in sets.items()
    }
    groups = df.groupingSets(list(distinct_sets.values()), *map(quoted, columns)).agg(
        grouping_id().alias("_id"), count("*").alias("_rows")
    )
    labels = array(*[when(col("_id") == set_id, name) for name, set_id in ids.items()])
    return (
        groups.withColumn(label_col, explode(labels))
        .where(isnotnull(label_col))
        .drop("_id")
    )
