"""Mix sources to target weights, interleaved so that every contiguous range has those weights too.

Each source's documents are shuffled once per epoch, concatenated and split into fixed-size blocks.
A van der Corput sequence, mapped through the cumulative weights, assigns a source to each slot of
the mix, and a source's n-th slot receives its n-th block. In any prefix of the mix, a source then
deviates from its share by O(log n) blocks, compared with O(sqrt(n)) for random sampling. Sizes are
measured in words.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    get,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.frames import AliasedFrame, document_key
from starmart.llm.offsets import long_array, with_offsets
from starmart.llm.words import word_count
from starmart.operators.joins import lookup
from starmart.scratch import stage

Source = str | None
Weights = Mapping[Source, float]

# Computing targets collects one row per source to the driver, so cap the number of sources.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class Mix:
    """A planned mix. Planning shuffles only document sizes; `documents` joins the texts back in."""

    _given: AliasedFrame
    _sized: DataFrame
    _pieces: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document segments that fill each `slot`.

        A segment is `words` words of a document, starting at `first_word` and placed at `position`
        in the slot. Rows also include `doc_id`, `source` and `epoch`. All indices are zero-based.
        Every slot holds a full block, except for the last slot of each source.
        """
        return self._pieces.selectExpr(
            "slot",
            "position",
            "key.id AS doc_id",
            "source",
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return the number of words `taken` from each input row.

        Also includes `doc_id`, `size`, `source_size`, `target` and `source`.
        """
        sampled_words = self._pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return self._sized.join(sampled_words, "row", "left").selectExpr(
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per `epoch` that samples it, with its starting `slot`.

        Texts are never truncated: the copy that crosses a source's target is included if at least
        half of it is sampled. Rows with the same id, text and source are kept or dropped together.
        """
        join_keys = ["key", "source"]
        sizes = self._sized.groupBy(*join_keys).agg(F.sum("size").alias("size"))
        samples = self._pieces.groupBy(*join_keys, "epoch").agg(
            F.min("slot").alias("slot"), F.sum("words").alias("words")
        )
        samples = lookup(samples, sizes, join_keys, match_nulls=True).where(
            "2 * words >= size"
        )
        docs = self._given.rows.withColumns(_identity_columns())
        docs = lookup(docs, samples, join_keys, how="inner", match_nulls=True)
        return self._given.restore(docs, epoch="epoch", slot="slot")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    total: int | None = None,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mix:
    """Plan a mix of `total` words, defaulting to the total word count of `docs`.

    `weights` maps sources to weights, or is a callable that builds this mapping from all sources,
    sorted by code point with null last. Sources without a weight are excluded. Each source supplies
    its target rounded to a whole word, and no row is sampled more than `max_epochs` times. Null is
    a valid source. Duplicate rows and rows without an id all count; rows with no words are skipped.
    """
    if block_words < 1 or max_epochs < 1:
        raise ValueError("block_words and max_epochs must be positive")
    spark = docs.sparkSession
    aliased = AliasedFrame(docs, id=doc_id, text=text, origin=source)
    extra_cols = {"size": word_count("text"), "row": monotonically_increasing_id()}
    doc_sizes = stage(
        aliased.rows.withColumns(_identity_columns() | extra_cols).select(
            "key", "source", *extra_cols
        )
    )

    row_counts, sizes = _compute_source_totals(doc_sizes)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(sizes, weights, total, max_epochs)
    quotas = [round(target) for target in targets.values()]
    epochs = [
        _ceil_div(quota, size or 1) for quota, size in zip(quotas, sizes.values())
    ]
    sources = {
        "source": pa.array(sizes.keys(), pa.string()),
        "source_no": pa.array(range(len(sizes)), pa.int32()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(map(float, targets.values()), pa.float64()),
        "quota": pa.array(quotas, pa.int64()),
        "epochs": pa.array(epochs, pa.int32()),
        "first_pass": pa.array([0, *accumulate(epochs)][:-1], pa.int32()),
    }
    sources = broadcast(spark.createDataFrame(pa.table(sources)))
    doc_sizes = lookup(doc_sizes, sources, ["source"], match_nulls=True)

    rows_per_pass = [
        rows for rows, count in zip(row_counts, epochs) for _ in range(count)
    ]
    blocks = _split_into_blocks(
        _build_shuffled_streams(doc_sizes, rows_per_pass, seed), block_words
    )
    slots = interleave_sources(
        spark, [_ceil_div(quota, block_words) for quota in quotas]
    )
    return Mix(aliased, doc_sizes, blocks.join(slots, ["source_no", "block"]))


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: int | None, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping sources at `max_epochs` and redistributing the excess.

    If `total` exceeds their combined capacity, every weighted source is allocated its cap.
    """
    shares = {name: Fraction(weights.get(name, 0)) for name in sizes}
    budget = Fraction(sum(sizes.values()) if total is None else total)
    remaining_weight = sum(shares.values())
    if budget < 0 or any(share < 0 for share in shares.values()):
        raise ValueError("the total and the weights must not be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    # Sorting by size-to-weight ratio puts capped sources first, so a single pass is enough.
    for name in sorted(
        filter(shares.get, sizes), key=lambda name: sizes[name] / shares[name]
    ):
        targets[name] = min(
            budget * shares[name] / remaining_weight, Fraction(max_epochs * sizes[name])
        )
        budget = budget - targets[name]
        remaining_weight = remaining_weight - shares[name]
    return targets


def interleave_sources(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Interleave sources by block count, assigning each `slot` a `source_no` and its next `block`.

    The first 2^m van der Corput points are a permutation of the m-bit integers. Each source gets a
    contiguous range with one point per block, and unassigned points are skipped.
    """
    bounds = [0, *accumulate(block_counts)]
    num_bits = max(bounds[-1] - 1, 1).bit_length()
    starts = long_array(bounds)
    bit_reversal_sql = " | ".join(
        f"shiftleft(bigint(getbit(id, {bit})), {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )

    def bisect_step(index: Column, step: Column) -> Column:
        return when(get(starts, index + step) <= col("point"), index + step).otherwise(
            index
        )

    def count_prior_below(bound: str) -> str:
        # An earlier point matches this one below some set bit and has a zero at that bit.
        return " + ".join(
            f"getbit(point, {bit}) * shiftright({bound} - (point & {2**bit - 1}L)"
            f" + {2 ** (bit + 1) - 1}L, {bit + 1})"
            for bit in range(num_bits)
        )

    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # No value is null. zeroifnull marks the columns non-nullable, which stops a later join from
    # re-evaluating these expressions in inferred null filters.
    return (
        spark.range(0, 2**num_bits, numPartitions=num_partitions)
        .selectExpr(f"{bit_reversal_sql} AS point")
        .where(col("point") < bounds[-1])
        .withColumn("source_no", zeroifnull(aggregate(steps, lit(0), bisect_step)))
        .withColumn("low", zeroifnull(get(starts, col("source_no"))))
        .withColumn("high", zeroifnull(get(starts, col("source_no") + 1)))
        .selectExpr(
            f"{count_prior_below(f'{bounds[-1]}L')} AS slot",
            "source_no",
            f"({count_prior_below('high')}) - ({count_prior_below('low')}) AS block",
        )
    )


def _identity_columns() -> dict[str, Column]:
    return {"key": document_key(), "source": col("origin").cast("string")}


def _compute_source_totals(doc_sizes: DataFrame) -> tuple[list[int], dict[Source, int]]:
    """Return row and word counts per source, sorted by code point with null last."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.count("*"), F.sum("size"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources: group them before giving them weights"
        )
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    return [rows for _, rows, _ in totals], {name: size for name, _, size in totals}


def _build_shuffled_streams(
    doc_sizes: DataFrame, rows_per_pass: Sequence[int], seed: int
) -> DataFrame:
    """Return `start` and `end` word offsets per document and epoch, clipped to the source's quota.

    A pass is one epoch of one source. Each pass is shuffled independently.
    """
    doc_epochs = (
        doc_sizes.where("size > 0 AND epochs > 0")
        .selectExpr("*", "explode(sequence(0, epochs - 1)) AS epoch")
        .selectExpr("*", "first_pass + epoch AS pass")
    )
    order_hash = xxhash64(lit(seed), "epoch", "key")
    return (
        with_offsets(
            doc_epochs, "pass", rows_per_pass, order_hash, ["key", "row"], col("size")
        )
        .selectExpr("*", "epoch * source_size + offset AS start")
        .selectExpr("*", "least(start + size, quota) AS end")
        .where("start < end")
    )


def _split_into_blocks(streams: DataFrame, block_words: int) -> DataFrame:
    block_sql = f"explode(sequence(start div {block_words}, (end - 1) div {block_words})) AS block"
    segment_start = f"greatest(start, block * {block_words})"
    return streams.selectExpr("*", block_sql).selectExpr(
        *["row", "key", "source", "source_no", "epoch", "block"],
        f"{segment_start} - block * {block_words} AS position",
        f"{segment_start} - start AS first_word",
        f"least(end, (block + 1) * {block_words}) - {segment_start} AS words",
    )


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
