"""Correct spelling variants and typos so that each merchant or city has one canonical value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from starmart import storage
from starmart.functions.columns import concat_matching_names
from starmart.operators import spelling
from starmart.operators.joins import lookup
from starmart.operators.profiling import count_values
from starmart.scratch import scratch_scope, stage

# Valid gender and state codes can be one edit apart, so they are excluded from typo correction.
SPELLING_VARIANT_COLUMNS = ("merchant", "category", "gender", "city", "state")
TYPO_COLUMNS = ("merchant", "category", "city")


@scratch_scope()
def standardize(cleaned: DataFrame, output_path: str) -> DataFrame:
    """Write the corrected `transactions` table and its `changes` log, and return the transactions.

    Each row lists its `changed_columns`. All other columns are preserved, so a star schema can be
    built from the result. `cleaned` is scanned twice, so it should be materialized.
    """
    spark = cleaned.sparkSession
    changes = stage(build_change_log(cleaned))
    df = cleaned
    for name in SPELLING_VARIANT_COLUMNS:
        replacements = changes.where(col("column_name") == name).select(
            "old_value", "new_value"
        )
        df = lookup(df, replacements.toDF(name, f"_new_{name}"), [name])
    new_columns = {name: f"_new_{name}" for name in SPELLING_VARIANT_COLUMNS}
    corrected = (
        df.withColumn(
            "changed_columns",
            concat_matching_names({n: isnotnull(new_columns[n]) for n in new_columns}),
        )
        .withColumns({name: coalesce(new_columns[name], name) for name in new_columns})
        .drop(*new_columns.values())
    )
    with storage.replacing(spark, output_path) as staging_path:
        corrected.write.parquet(f"{staging_path}/transactions")
        changes.write.parquet(f"{staging_path}/changes")
    return spark.read.schema(corrected.schema).parquet(f"{output_path}/transactions")


def build_change_log(cleaned: DataFrame) -> DataFrame:
    """Return one row per correction: `column_name`, `old_value`, `new_value` and `row_count`.

    Variants are first mapped to their most frequent spelling. After recounting, rare values are
    mapped to a much more frequent value at edit distance 1, with chains resolved transitively.
    Every step operates on distinct values rather than rows.
    """
    join_keys = ["column_name", "value"]
    counts = stage(count_values(cleaned, SPELLING_VARIANT_COLUMNS))
    normalized = stage(
        lookup(
            counts, spelling.find_spelling_variants(counts).drop("row_count"), join_keys
        ).selectExpr(
            "column_name",
            "value AS old_value",
            "nvl(preferred, value) AS value",
            "row_count",
        )
    )
    normalized_counts = (
        normalized.where(col("column_name").isin(*TYPO_COLUMNS))
        .groupBy(*join_keys)
        .agg(F.sum("row_count").alias("row_count"))
    )
    return (
        lookup(
            normalized,
            spelling.resolve_suggestion_chains(
                spelling.find_likely_typos(normalized_counts)
            ),
            join_keys,
        )
        .selectExpr(
            "column_name",
            "old_value",
            "nvl(suggestion, value) AS new_value",
            "row_count",
        )
        .where("old_value != new_value")
    )
