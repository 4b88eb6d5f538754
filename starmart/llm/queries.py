"""Queries that apply the corpus operators to a data directory, as functions of (spark, data_dir).

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`pages` (page_id, url, html). Queries expressible in SQL have a DuckDB version in `sql/<name>.sql`.
"""

from collections.abc import Sequence
from importlib import resources
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from starmart.llm import (
    bpe,
    html_text,
    mixing,
    quality,
    repeated_spans,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from starmart.llm.frames import spread, to_utf8
from starmart.llm.words import STOP_WORDS
from starmart.operators.joins import matched
from starmart.scratch import scratch_folder, stage

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
SHARDS = 40

# Per-record storage overhead in a shard, excluding the text.
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each document's `doc_id` and `text`, with enough partitions to use all cores."""
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def read_query_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    statement = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )
    return statement.replace("{stop_words}", str(sorted(STOP_WORDS)))


def rotating_weights(sources: Sequence[mixing.Source]) -> mixing.Weights:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training.

    The model trains on toxic and unlabelled text. Clean labels are only used to estimate the prior.
    """
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    toxic_flags = labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("toxic"))
    train_docs = docs.where(~is_held_out)
    toxic_docs = matched(train_docs, stage(toxic_flags.where("toxic")), ["doc_id"])
    model = toxicity.fit(
        toxic_docs, train_docs, toxicity.estimate_prior(train_docs, toxic_flags)
    )
    return toxicity.score(spread(docs), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate spans removed, and report what was removed."""
    return repeated_spans.remove_repeated_spans(read_texts(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(VOCABULARY_FILE)
    docs = read_texts(spark, data_dir)
    return bpe.pack_token_ids(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources using round-robin weights, and return the word usage of each document."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).usage()


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    components = simhash.label_components(read_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and prose policies."""
    metrics = quality.build_ledger(read_texts(spark, data_dir))
    return quality.apply_policy(metrics).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        quality.BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents rejected by each quality rule, and those rejected by that rule only."""
    return quality.compute_ablations(quality.build_ledger(read_texts(spark, data_dir)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rule_index = url_filter.compile_rules(
        spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    )
    verdicts = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rule_index
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and list each record, with its new shard if one is added."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    output_path = f"{scratch_folder(spark, 'shards')}/documents"
    return sharding.write_shards(
        sharding.assign_shards(docs, SHARDS), output_path
    ).select(
        "doc_id",
        (length(to_utf8("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    pages = html_text.extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
