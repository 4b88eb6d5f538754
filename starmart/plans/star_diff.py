"""Compare two builds of the star schema whose surrogate keys may be assigned differently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from starmart.functions.columns import all_of, concat_matching_names
from starmart.model import StarSchema
from starmart.operators.reshape import nan_to_null, union_all
from starmart.plans.star import read_build, with_dimensions
from starmart.sources.parquet import write_parquet

# Columns that uniquely identify each table's rows across builds.
_NATURAL_KEYS = {
    "date": ["date_id"],
    "customer": ["cc_num"],
    "merchant": ["merchant_name", "category"],
    "transactions": ["trans_num"],
}
_NATURAL_KEYS_BY_ID = {
    "customer_id": _NATURAL_KEYS["customer"],
    "merchant_id": _NATURAL_KEYS["merchant"],
}


def diff_builds(
    spark: SparkSession, old_path: str, new_path: str, output_path: str
) -> DataFrame:
    """Run `diff_stars` on two saved builds or exports, then write and return the result."""
    old = read_build(spark, old_path)
    new = read_build(spark, new_path)
    return write_parquet(diff_stars(old, new), output_path)


def diff_stars(old: StarSchema, new: StarSchema) -> DataFrame:
    """Return one row per natural key whose data differs, with JSON `old_values` and `new_values`.

    `change_type` is added, removed, changed, or renumbered if only surrogate key values differ. A
    surrogate key appears in `changed_columns` only if it resolves to a different card or merchant.
    """
    return union_all(
        _diff_table(name, _with_natural_keys(old, name), _with_natural_keys(new, name))
        for name in _NATURAL_KEYS
    )


def _with_natural_keys(star: StarSchema, table_name: str) -> DataFrame:
    """Return each row as a `stored` struct, plus the natural keys its surrogate keys resolve to."""
    df = nan_to_null(getattr(star, table_name))
    columns = df.columns
    if table_name == "transactions":
        dimension_keys = {
            table: _NATURAL_KEYS[table] for table in ("customer", "merchant")
        }
        df = with_dimensions(df, star, **dimension_keys)
    natural_keys = [
        key for column in columns for key in _NATURAL_KEYS_BY_ID.get(column, [])
    ]
    return df.select(struct(*columns).alias("stored"), *natural_keys)


def _resolved_value_differs(column: str) -> Column:
    compare_columns = _NATURAL_KEYS_BY_ID.get(column, [f"stored.{column}"])
    return ~all_of(equal_null(f"old.{name}", f"new.{name}") for name in compare_columns)


def _diff_table(table_name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    keys = _NATURAL_KEYS[table_name]
    columns = old.schema["stored"].dataType.names
    join_condition = all_of(
        equal_null(f"old.stored.{key}", f"new.stored.{key}") for key in keys
    )
    changed_columns = concat_matching_names(
        {column: _resolved_value_differs(column) for column in columns}
    )
    change_type = (
        when(isnull("old.stored"), "added")
        .when(isnull("new.stored"), "removed")
        .when(changed_columns != "", "changed")
        .when(col("old.stored") != col("new.stored"), "renumbered")
    )
    row_key, *category = (coalesce("old.stored", "new.stored")[key] for key in keys)
    return (
        old.alias("old")
        .join(new.alias("new"), join_condition, "full")
        .withColumn("change_type", change_type)
        .where("change_type IS NOT NULL")
        .select(
            lit(table_name).alias("table_name"),
            row_key.cast("string").alias("row_key"),
            coalesce(*category, lit(None).cast("string")).alias("category"),
            "change_type",
            when(col("change_type") == "changed", changed_columns).alias(
                "changed_columns"
            ),
            to_json("old.stored").alias("old_values"),
            to_json("new.stored").alias("new_values"),
        )
    )
