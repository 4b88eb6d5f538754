import random
import re
from itertools import combinations

import pytest
import xxhash

from starmart.llm import queries, simhash
from starmart.session import default_settings
from tests.compare import assert_rows, create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_prose, read_rows


def _reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    votes = [2 * column.count("1") > len(hashes) for column in zip(*hashes)]
    return sum(vote << bit for bit, vote in enumerate(reversed(votes)))


def _connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def _pairs_within_hamming_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_components_match_brute_force_pairwise_comparison(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents")
    rows = [(row["doc_id"], _reference_simhash(row["text"])) for row in input_rows]
    fingerprints = {value for _, value in rows}
    components = _connected_components(
        fingerprints, _pairs_within_hamming_distance(fingerprints, 3)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in rows
    ]
    assert_rows(queries.simhash_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "distance, max_bucket", [(0, 2), (1, 8), (3, 16), (3, 1024), (6, 128)]
)
def test_preserves_connectivity_in_oversized_buckets_and_across_batches(
    spark, distance, max_bucket
):
    rng, values = random.Random(distance), set()
    for cluster_size in [600] + [4] * 150:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 2))
            values.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints = create_df(
        spark, "fingerprint bigint", [(value,) for value in values] * 2
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = collect_sorted_rows(
            simhash.build_spanning_edges(fingerprints, distance, max_bucket)
        )
    assert _connected_components(values, edges) == _connected_components(
        values, _pairs_within_hamming_distance(values, distance)
    )


def test_every_near_duplicate_pair_shares_a_bucket_and_passes_chain_filter():
    ring = simhash.SegmentRing(3)
    chains = [(masks.tolist(), budget) for masks, budget in ring.chains()]
    masks = [
        (start, mask) for start in range(ring.size) for mask in ring.bucket_masks(start)
    ]
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            not diff_mask & mask
            and all(
                (diff_mask & chain[start]).bit_count() <= budget
                for chain, budget in chains
            )
            for start, mask in masks
        )


def test_keeps_one_row_per_component(spark):
    long_text = generate_prose(1, sentences=400)
    other_text = generate_prose(2)
    rows = [
        (None, long_text),
        (5, long_text + " One more."),
        (7, long_text.upper()),
        (5, other_text),
        (5, other_text),
    ]
    rows += [
        (9, None),
        (8, " "),
        (None, generate_prose(3)),
        *[(doc_id, other_text) for doc_id in range(10, 500)],
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    assert_rows(
        deduplicated_df, [rows[1], (5, other_text), (8, " "), (None, generate_prose(3))]
    )


def test_deduplication_shuffles_texts_once(spark, sample_dir, nothing_is_small):
    plan = get_physical_plan(
        simhash.drop_near_duplicates(queries.read_table(spark, sample_dir, "documents"))
    )
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_labelling_uses_skew_join_for_heavily_duplicated_text(spark, nothing_is_small):
    text_expr = "string(IF(id % 3 = 1, -1, id)) AS text"
    labelled_df = simhash.label_components(
        spark.range(0, 9000, 1, 8).selectExpr("id AS doc_id", text_expr)
    )
    rows = labelled_df.collect()
    assert all(
        row.component_id == (1 if row.doc_id % 3 == 1 else row.doc_id) for row in rows
    )
    assert "SortMergeJoin(skew=true)" in get_physical_plan(labelled_df)
