"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last return the `documents` schema. The first stage drops null and empty texts,
but every stage accepts them, as well as null or duplicate ids, extra columns and empty input.

Run with `python corpus_pipeline.py DATA_DIR OUTPUT` or via spark-submit.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starmart.llm import bpe, mixing, quality, repeated_spans, simhash
from starmart.llm.frames import spread
from starmart.llm.queries import VOCABULARY_FILE, read_table, rotating_weights
from starmart.scratch import scratch_folder, scratch_scope
from starmart.session import build_session
from starmart.sources.parquet import write_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Duplicate rows are all kept or all dropped."""
    return quality.keep_good(docs.select(DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash group. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen spans and drop documents that become empty as a result.

    Other rows, including those with null or empty text, are unchanged.
    """
    deduped_df = repeated_spans.remove_repeated_spans(docs.select(DOCUMENT_COLUMNS))
    is_modified = col("removed_sentences") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    filtered_df = deduped_df.where(~is_modified | (col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights.

    A document appears at most three times, with the same id. Documents with no words are dropped.
    """
    mix_plan = mixing.plan_mix(docs.select(DOCUMENT_COLUMNS), rotating_weights)
    return mix_plan.documents().select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it round-trips. Null text is treated as empty."""
    vocabulary = bpe.read_vocabulary(VOCABULARY_FILE)
    encoded_df = bpe.encode(docs.select("doc_id", "text", "lang", "source"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).selectExpr(
        *["doc_id", "lang", "source", "token_ids"],
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(nvl(text, '')) AS round_trip",
    )


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_spans),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to shared scratch storage."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    work_dir = scratch_folder(spark, "corpus")
    for stage_name, stage_fn in PIPELINE_STAGES:
        with scratch_scope():
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(f"{work_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to save the token ids, as Parquet")
    arguments = parser.parse_args()
    write_parquet(run(build_session(), arguments.data_dir), arguments.output)
