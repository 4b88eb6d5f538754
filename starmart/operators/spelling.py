"""Near-duplicate detection on a frequency table (column_name, value, row_count).

Values are grouped by blocking keys and compared only with the most frequent value in each block.
This avoids all-pairs comparison, so the cost stays linear no matter how many values are similar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
)

from starmart.functions.text import normalize_text
from starmart.operators.joins import lookup, matched
from starmart.operators.ordering import with_row_number
from starmart.scratch import checkpoint, stage


def find_spelling_variants(value_counts: DataFrame) -> DataFrame:
    """Find values that differ from another value only in case, whitespace or Unicode form.

    `preferred` is the most frequent spelling among the variants.
    """
    normalized = checkpoint(value_counts.withColumn("form", normalize_text("value")))
    sort_key = struct(-col("row_count"), "value")
    forms = (
        normalized.groupBy("column_name", "form")
        .agg(
            min_by("value", sort_key).alias("preferred"), count("*").alias("spellings")
        )
        .where("spellings > 1")
    )
    return lookup(normalized, forms, ["column_name", "form"], how="inner").drop(
        "form", "spellings"
    )


def find_likely_typos(value_counts: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Find values at edit distance 1 from a value that is at least `min_ratio` times as frequent.

    `suggestion` is the most frequent match, and `suggestion_count` is its row count.
    """
    if min_ratio <= 1:
        raise ValueError("the ratio must be above 1")
    # Each value explodes to two patterns per character, so identify it by frequency rank, not text.
    ranked = with_row_number(
        value_counts, [desc("row_count"), "value", "column_name"], "rank"
    )
    best_per_pattern = (
        _hash_edit_patterns(ranked.where(col("row_count") >= min_ratio))
        .groupBy("before", "after")
        .agg(F.min("rank").alias("best"), F.max("row_count").alias("best_count"))
    )
    best_per_value = (
        lookup(
            _hash_edit_patterns(ranked),
            stage(best_per_pattern),
            ["before", "after"],
            how="inner",
        )
        .where(col("best_count") >= col("row_count") * min_ratio)
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked.selectExpr(
        "rank", "value AS suggestion", "row_count AS suggestion_count"
    )
    typos = lookup(ranked, best_per_value, ["rank"], how="inner")
    return (
        lookup(typos, suggestions, {"best": "rank"})
        .where(levenshtein("value", "suggestion", 1) == 1)
        .drop("rank", "best")
    )


def resolve_suggestion_chains(typos: DataFrame) -> DataFrame:
    """Transitively resolve each `suggestion` from `find_likely_typos` to its final value.

    Each hop multiplies the row count, so chains are short. Each iteration doubles the number of
    hops resolved (pointer jumping).
    """
    edges = stage(typos.select("column_name", "value", "suggestion"))
    join_keys = {"column_name": "column_name", "suggestion": "value"}
    while not matched(edges, edges, join_keys).isEmpty():
        joined = lookup(
            edges, edges.withColumnRenamed("suggestion", "beyond"), join_keys
        )
        next_suggestion = coalesce("beyond", "suggestion").alias("suggestion")
        edges = stage(joined.select("column_name", "value", next_suggestion))
    return edges


def _hash_edit_patterns(df: DataFrame) -> DataFrame:
    """Hash the prefix (`before`) and suffix (`after`) around each character and insertion point.

    Two distinct values share a pattern if and only if their edit distance is 1.
    """
    split_index = explode(sequence(lit(0), length("value") * 2))
    return df.withColumn("cut", split_index).selectExpr(
        "rank",
        "row_count",
        "xxhash64(column_name, left(value, int(cut div 2))) AS before",
        "xxhash64(column_name, substring(value, int((cut + 1) div 2) + 1)) AS after",
    )
