"""Near-duplicate detection with SimHash, using the pigeonring principle to filter candidates.

Split the 64 bits into a ring of d + 1 segments. If two fingerprints differ in at most d bits, then
from some starting segment, every chain of n segments differs in at most n * d / (d + 1) bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

The first two segments of a chain form the bucket key: the first matches exactly, and the second
differs in at most one bit, so it matches once one of its quarters is masked out. The remaining
segments prune candidate pairs before the full Hamming distance is computed. Oversized buckets are
split on additional bits without losing a match, so no task holds or compares an unbounded group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from starmart.functions.columns import ColumnOrName
from starmart.llm.frames import AliasedFrame, document_key, make_arrow_udf, to_utf8
from starmart.llm.words import shingle_hashes
from starmart.operators.graph import connected_components
from starmart.operators.joins import lookup, unmatched
from starmart.operators.ordering import keep_first
from starmart.scratch import stage

_BITS = 64
_SECOND_SEGMENT_PARTS = 4
_SHINGLES_PER_VOTE = 2**15


@dataclass(frozen=True)
class SegmentRing:
    """Segment layout and chain thresholds for a Hamming distance of at most `max_distance`."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < _BITS // _SECOND_SEGMENT_PARTS:
            raise ValueError("the distance must be from 0 to 15 bits")

    @property
    def size(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def segment(self, index: int) -> range:
        """Return the bit positions of a segment. The index wraps around the ring."""
        index %= self.size
        return range(_BITS * index // self.size, _BITS * (index + 1) // self.size)

    def bucket_masks(self, start: int) -> list[int]:
        """Return bucket masks. A pair with a viable chain from `start` matches under at least one."""
        next_segment = self.segment(start + 1)
        combined_mask = _to_bitmask(self.segment(start)) | _to_bitmask(next_segment)
        parts = (
            next_segment[part::_SECOND_SEGMENT_PARTS]
            for part in range(_SECOND_SEGMENT_PARTS)
        )
        return sorted(
            {
                _to_bitmask(self.segment(start)) | combined_mask & ~_to_bitmask(part)
                for part in parts
            }
        )

    def chains(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (masks by start, distance threshold) for each chain length not covered by buckets."""
        for length in range(3, self.size):
            masks = [
                sum(
                    _to_bitmask(self.segment(start + offset))
                    for offset in range(length)
                )
                for start in range(self.size)
            ]
            yield np.array(masks, np.uint64), length * self.max_distance // self.size


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: a bit is set if it is set in over half of the shingle hashes.

    Null text and text without words have a fingerprint of zero.
    """
    return make_arrow_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )(to_utf8(text))


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket: int = 1024
) -> DataFrame:
    """Build `fingerprint` edges (`a`, `b`) with the same connectivity as all near-duplicate pairs.

    A bucket yields fewer edges than it has members. Buckets larger than `max_bucket` are split,
    which does not affect connectivity.
    """
    if max_bucket < 2 ** (max_distance + 1):
        raise ValueError("max_bucket must be at least 2 ** (max_distance + 1)")
    ring = SegmentRing(max_distance)
    bucket_keys = [
        struct(
            lit(start).alias("start"),
            lit(_to_signed(mask)).cast("bigint").alias("mask"),
        )
        for start in range(ring.size)
        for mask in ring.bucket_masks(start)
    ]
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("*", inline(array(*bucket_keys)))
    )
    return (
        _split_oversized_buckets(members, ring, max_bucket)
        .repartition("start", "mask", "bits")
        .sortWithinPartitions("bits", "mask", "start")
        .mapInArrow(partial(_link_buckets, ring=ring), "a bigint, b bigint")
    )


def label_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its component.

    Texts without words are matched like any others. Rows sharing an id are each labelled by their
    own text. Null ids are ignored for the minimum; a component with only null ids gets null.
    """
    fingerprints = _compute_fingerprints(
        AliasedFrame(docs, id=doc_id, text=text).rows, shingle_words
    )
    # Staging gives this join side its own shuffle, so Spark can split a skewed fingerprint's rows.
    representatives = stage(_find_component_representatives(fingerprints, max_distance))
    return lookup(fingerprints, representatives, ["fingerprint"]).select(
        col("key.id").alias(doc_id),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per component: the first in document order, even if it has duplicates."""
    aliased = AliasedFrame(docs, id=doc_id, text=text)
    representatives = _find_component_representatives(
        _compute_fingerprints(aliased.rows, shingle_words), max_distance
    )
    representative_keys = representatives.select(col("first").alias("key")).distinct()
    non_text_values = struct(*aliased.rows.drop("text").columns).cast("string")
    # An inner join on keys of exactly the same type can reuse the window's shuffle.
    join_key = document_key().cast(representative_keys.schema["key"].dataType)
    keyed_docs = aliased.rows.withColumns(
        {"key": join_key, "tie": xxhash64(non_text_values)}
    )
    return aliased.restore(
        keep_first(keyed_docs, ["key"], ["tie"]).join(representative_keys, "key")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return stage(docs.select(document_key().alias("key"), fingerprint_col))


def _find_component_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the key of the `first` document in its component."""
    components = connected_components(build_spanning_edges(fingerprints, max_distance))
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("owner"))
    members = stage(lookup(min_keys, components, {"fingerprint": "node"}, how="inner"))
    representatives = members.groupBy("leader").agg(F.min("owner").alias("first"))
    assignments = lookup(members, representatives, ["leader"]).select(
        "fingerprint", "first"
    )
    return lookup(min_keys, assignments, ["fingerprint"]).select(
        "fingerprint", coalesce("first", "owner").alias("first")
    )


def _split_oversized_buckets(
    members: DataFrame, ring: SegmentRing, max_bucket: int
) -> DataFrame:
    """Key the members by the `bits` under their `mask`, widening the mask for oversized buckets.

    Such a bucket's varying bits are split into d + 1 submasks, and any near-duplicate pair matches
    on at least one. Members are distinct and fewer bits vary after each pass, so few passes run.
    """
    bucket_cols = ["start", "mask", "bits"]
    finalized_dfs = []
    while True:
        members = members.withColumn("bits", expr("fingerprint & mask"))
        bucket_stats = members.groupBy(*bucket_cols).agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = bucket_stats.where(col("size") > max_bucket)
        oversized = stage(
            oversized.select(
                *bucket_cols, _split_mask("varying", ring.size).alias("hands")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, members)
        finalized_dfs.append(unmatched(members, oversized, bucket_cols))
        exploded = lookup(members, oversized, bucket_cols, how="inner").select(
            "*", explode("hands")
        )
        members = stage(
            exploded.selectExpr("fingerprint", "start", "mask | col AS mask").distinct()
        )


def _split_mask(mask: str, num_submasks: int) -> Column:
    """Distribute the set bits of a mask round-robin across an array of submasks."""
    set_bits = f"filter(sequence(0, {_BITS - 1}), bit -> getbit({mask}, bit) = 1)"
    submask_bits = f"filter({set_bits}, (bit, turn) -> turn % {num_submasks} = hand)"
    submask = (
        f"aggregate({submask_bits}, 0L, (dealt, bit) -> dealt | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {num_submasks - 1}), hand -> {submask})")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Yield edges within sorted buckets, carrying each batch's last bucket over to the next."""
    pending_rows = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in ("fingerprint", "start", "mask", "bits")
        ]
        rows = np.hstack([pending_rows, np.stack(columns)])
        in_last_bucket = (rows[1:] == rows[1:, -1:]).all(axis=0)
        pending_rows = rows[:, in_last_bucket]
        yield _find_bucket_edges(rows[:, ~in_last_bucket], ring)
    yield _find_bucket_edges(pending_rows, ring)


def _find_bucket_edges(rows: np.ndarray, ring: SegmentRing) -> pa.RecordBatch:
    """Find spanning edges by comparing members at offsets 1, 2, ..., vectorized across buckets."""
    fingerprints = np.ascontiguousarray(rows[0]).view(np.uint64)
    starts = rows[1]
    has_next_in_bucket = np.append((rows[1:, 1:] == rows[1:, :-1]).all(axis=0), False)
    nodes, node_indices = np.unique(rows[0], return_inverse=True)
    roots = np.arange(len(nodes))
    chains = list(ring.chains())

    left = np.flatnonzero(has_next_in_bucket)
    offset = 1
    while len(left):
        candidates = left
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, threshold in chains:
            is_viable = (
                np.bitwise_count(diff_bits & masks[starts[candidates]]) <= threshold
            )
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        candidates = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_roots(
            roots, node_indices[candidates], node_indices[candidates + offset]
        )
        left = left[has_next_in_bucket[left + offset]]
        offset = offset + 1

    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair of nodes using union-find with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _to_bitmask(positions: range) -> int:
    return sum(1 << position for position in positions)


def _to_signed(mask: int) -> int:
    return mask - (mask >> (_BITS - 1) << _BITS)
