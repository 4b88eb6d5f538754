"""Byte-level BPE encoding and decoding, with merges implemented as Spark higher-order functions.

Each word starts as an array with one entry per byte. A fold (`F.aggregate`) then repeatedly merges
the adjacent pair whose concatenated bytes have the lowest rank in a literal map. This is expensive,
so the corpus is first reduced to its distinct words, and frequent words are encoded once into a
size-limited cache. Each text looks up its words in the cache, and Spark encodes the remaining rare
words inline. Texts and token ids are never shuffled.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from starmart.llm.frames import AliasedFrame, if_else, let, to_utf8
from starmart.llm.literals import find, build_hash_table, with_literal
from starmart.llm.pretokenize import SPLIT_PATTERN, split_batches, split_words
from starmart.scratch import scratch_scope, stage

_NO_RANK = 2**31 - 1

# Bit width of a byte position in the fold state. The fold is quadratic in word length, so longer
# words are better handled by the heap-based merge anyway.
_POSITION_BITS = 7
_MAX_FOLD_BYTES = 2**_POSITION_BITS - 3

_LOOKUP_SCHEMA = "runs array<array<int>>, rare array<binary>"
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization regex."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a file of `<base64 token> <rank>` lines. `directory` defaults to $TOKENIZER_DIR."""
    fields = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes().split()
    )
    return Vocabulary(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    max_known_bytes: int = 2**24,
) -> DataFrame:
    """Add a `token_ids` column that encodes each row's full text, without special tokens.

    Rows are encoded independently. Null or empty text produces no tokens, and invalid UTF-8 is
    replaced with U+FFFD. `max_known_bytes` limits the total size of the words in the broadcast
    cache, and therefore the number of cached ids. The limit does not affect the result.
    """
    spark = docs.sparkSession
    aliased = AliasedFrame(docs, text=text)
    df = aliased.rows.withColumn(
        "valid", make_valid_utf8(to_utf8("text").cast("string"))
    )
    ranks_df = stage(_build_rank_table(spark, vocabulary))
    with scratch_scope():
        frequent_df = _get_frequent_words(
            df.select("valid"), vocabulary.pattern, max_known_bytes
        )
        cache = with_literal(
            frequent_df, "ids", partial(_encode_word, col("word")), ranks_df
        ).toArrow()

    shared = spark.sparkContext.broadcast((cache, dict(vocabulary.ranks)))
    schema = StructType([*aliased.rows.schema, *StructType.fromDDL(_LOOKUP_SCHEMA)])
    df = df.mapInArrow(partial(_look_up_words, vocabulary.pattern, shared), schema)
    return aliased.restore(
        with_literal(df, "ids", _encode_rare_words, ranks_df), token_ids="ids"
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a binary `decoded` column.

    A null array decodes to null. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    return _concatenate_pieces(
        docs, ids_col, tokens_by_id, "\ufffd".encode(), "decoded"
    )


def pack_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, width: int = 4, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary `packed` column for training, with each id as `width` little-endian bytes.

    A null array produces null. Null and out-of-vocabulary ids are written with all bits set.
    """
    packed_by_id = {
        rank: rank.to_bytes(width, "little") for rank in vocabulary.ranks.values()
    }
    return _concatenate_pieces(docs, ids_col, packed_by_id, b"\xff" * width, "packed")


def _concatenate_pieces(
    docs: DataFrame,
    ids_col: str,
    pieces: Mapping[int, bytes],
    fallback: bytes,
    output_col: str,
) -> DataFrame:
    lookup = pa.array(
        [pieces.get(token_id, fallback) for token_id in range(max(pieces) + 2)]
    )

    def concat(batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        values = lookup.take(
            np.where((ids < 0) | (ids >= len(lookup)), len(lookup) - 1, ids)
        )
        offsets = pc.subtract(batch.offsets, batch.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, values, mask=batch.is_null()), b""
        )

    @arrow_udf("binary")
    def concat_udf(batch: pa.Array) -> pa.Array:
        starts = range(0, len(batch), _TEXTS_PER_BATCH)
        return pa.concat_arrays(
            [concat(batch.slice(start, _TEXTS_PER_BATCH)) for start in starts]
        )

    aliased = AliasedFrame(docs, ids=ids_col)
    return aliased.restore(aliased.rows, **{output_col: concat_udf("ids")})


def _build_rank_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    ranks = vocabulary.ranks
    entries = pa.table(
        {"key": list(ranks), "value": pa.array(ranks.values(), pa.int32())}
    )
    return build_hash_table(spark.createDataFrame(entries), len(ranks))


def _encode_word(word: Column, ranks: Column) -> Column:
    """Encode a word's bytes as token ids, skipping merges if the word is already a token."""

    def to_ids(word_bytes: Column, word_rank: Column) -> Column:
        merged_ids = let(
            length(word_bytes) + 1, partial(_merge_with_fold, ranks, word_bytes)
        )
        return if_else(word_rank.isNull(), merged_ids, F.array(word_rank))

    return let(
        word,
        lambda word_bytes: let(find(ranks, word_bytes), partial(to_ids, word_bytes)),
    )


def _merge_with_fold(ranks: Column, word: Column, word_end: Column) -> Column:
    """Apply BPE merges until no adjacent pieces form a token, and return the token ids.

    The state holds one bit-packed integer per piece: the rank, start and end of the pair it forms
    with the next piece. The minimum is therefore the next merge, with ties going to the leftmost
    pair. Positions are 1-based and end positions are exclusive.
    """

    def get_rank(start: Column, end: Column) -> Column:
        return let(substring(word, start, end - start), partial(find, ranks))

    def pack_pair(start: Column, end: Column) -> Column:
        no_rank = lit(_NO_RANK)
        rank = if_else(
            end <= word_end, coalesce(get_rank(start, end), no_rank), no_rank
        )
        bounds = shiftleft(start, _POSITION_BITS).bitwiseOR(end)
        return shiftleft(rank.cast("bigint"), 2 * _POSITION_BITS).bitwiseOR(bounds)

    def get_end(pair: Column) -> Column:
        return pair.bitwiseAND(2**_POSITION_BITS - 1).cast("int")

    def get_start(pair: Column) -> Column:
        return get_end(shiftright(pair, _POSITION_BITS))

    def merge_pair(pairs: Column, best_pair: Column) -> Column:
        """Remove the lowest-ranked pair and extend its two neighbours to cover its bytes."""

        def apply_merge(left: Column, right: Column) -> Column:
            def update_pair(pair: Column, index: Column) -> Column:
                start = get_start(if_else(index == left, pair, best_pair))
                end = get_end(if_else(index == left, best_pair, pair))
                extended = let(
                    start, lambda new_start: let(end, partial(pack_pair, new_start))
                )
                return if_else(index.between(left, right), extended, pair)

            return transform(array_remove(pairs, best_pair), update_pair)

        best_idx = array_position(pairs, best_pair).cast("int") - 1
        merged = let(
            best_idx,
            lambda right: let(right - 1, lambda left: apply_merge(left, right)),
        )
        return if_else(best_pair < _NO_RANK << 2 * _POSITION_BITS, merged, pairs)

    def to_ids(pairs: Column) -> Column:
        def get_piece_id(pair: Column, i: Column) -> Column:
            return get_rank(
                get_start(pair), coalesce(get_start(get(pairs, i + 1)), word_end)
            )

        return transform(pairs, get_piece_id)

    positions = sequence(lit(1), word_end - 1)
    return aggregate(
        positions,
        transform(positions, lambda pos: let(pos + 2, partial(pack_pair, pos))),
        lambda pairs, _: let(array_min(pairs), partial(merge_pair, pairs)),
        to_ids,
    )


def _encode_rare_words(ranks: Column) -> Column:
    """Encode a text's `rare` words and interleave them with its `runs` of precomputed ids."""

    def append_word(run: Column, word: Column) -> Column:
        return if_else(
            word.isNull(), F.array(run), F.array(run, _encode_word(word, ranks))
        )

    return flatten(flatten(zip_with("runs", "rare", append_word)))


def _get_frequent_words(texts_df: DataFrame, pattern: str, max_bytes: int) -> DataFrame:
    """Return the most frequent repeated words, up to a combined size of `max_bytes`."""
    counts_df = texts_df.mapInArrow(
        partial(_count_words, pattern), "word binary, count bigint"
    )
    level = floor(8 * log2(F.sum("count"))).alias("level")
    short_words_df = counts_df.where(length("word") <= _MAX_FOLD_BYTES)
    repeated_df = stage(short_words_df.groupBy("word").agg(level).where("level > 0"))

    min_level = _NO_RANK
    level_sizes = repeated_df.groupBy("level").agg(F.sum(length("word"))).collect()
    for level, size in sorted(level_sizes, reverse=True):
        if (max_bytes := max_bytes - size) >= 0:
            min_level = level
    num_partitions = 2 * texts_df.sparkSession.sparkContext.defaultParallelism
    return (
        repeated_df.where(col("level") >= min_level)
        .select("word")
        .repartition(num_partitions)
    )


def _count_words(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "valid"):
        words = split_words(batch["valid"], pattern)
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.numbers)}
        )


def _look_up_words(
    pattern: str, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with `runs` of precomputed ids and the `rare` words between them."""
    for batch in split_batches(batches, "valid"):
        words = split_words(batch["valid"], pattern)
        ids = _look_up_token_ids(words.distinct, *shared.value).take(words.numbers)
        misses = np.flatnonzero(ids.is_null())
        miss_offsets = misses.searchsorted(words.offsets)
        rare = pa.ListArray.from_arrays(
            miss_offsets, words.distinct.take(words.numbers[misses])
        )

        run_offsets = ids.offsets.take(np.sort(np.concatenate([misses, words.offsets])))
        flat_runs = pa.ListArray.from_arrays(run_offsets, ids.values)
        runs = pa.ListArray.from_arrays(
            miss_offsets + np.arange(len(batch) + 1), flat_runs
        )
        yield batch.drop_columns("valid").append_column("runs", runs).append_column(
            "rare", rare
        )


def _look_up_token_ids(
    words: pa.Array, cache: pa.Table, ranks: Mapping[bytes, int]
) -> pa.ListArray:
    """Return each word's token ids, or null if it must be encoded later by the fold."""
    long_words = words.filter(pc.greater(pc.binary_length(words), _MAX_FOLD_BYTES))
    merged_ids = [_merge_with_heap(ranks, word) for word in long_words.to_pylist()]
    cache_hits = cache.filter(pc.is_in(cache["word"], words))
    lookup = pa.concat_tables(
        [cache_hits, pa.table([long_words, merged_ids], schema=cache.schema)]
    )
    return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))


def _merge_with_heap(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """Apply the same merges as the fold in O(n log n). Pieces are indexed by start offset."""
    if word in ranks:
        return [ranks[word]]
    size, heap = len(word), []
    ends = array("i", range(1, size + 1))
    prev_starts = array("i", range(-1, size))

    def get_pair_rank(start: int) -> int | None:
        has_pair = start >= 0 and 0 < ends[start] < size
        return ranks.get(word[start : ends[ends[start]]]) if has_pair else None

    def push_pair(start: int) -> None:
        if (rank := get_pair_rank(start)) is not None:
            heapq.heappush(heap, rank * size + start)

    for start in range(size):
        push_pair(start)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if get_pair_rank(start) == rank:
            next_start = ends[start]
            ends[start], ends[next_start] = ends[next_start], 0
            prev_starts[ends[start]] = start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
