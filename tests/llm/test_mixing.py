import math
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from starmart.llm import mixing, queries
from tests.compare import assert_rows, create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_document, generate_prose, read_rows


def _compute_expected_targets(sizes):
    """Allocate words by cyclic weights (1, 2, 3), redistributing any excess over 3 epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + position % 3 for position, name in enumerate(names)}
    capped = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights.values()
        )
        shares = {
            name: Fraction(remaining * w, total_weight) for name, w in weights.items()
        }
        over_cap = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
        weights = {name: w for name, w in weights.items() if name not in over_cap}


@pytest.fixture
def docs(spark):
    rows = [
        make_document(n, generate_prose(n, 1 + n % 7), "web" if n % 10 else "books")
        for n in range(300)
    ]
    return create_df(
        spark, DOCUMENTS_SCHEMA, [*rows, make_document(300, generate_prose(0), "spam")]
    )


def test_each_source_meets_its_word_target(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents")
    doc_sizes = [
        (r["doc_id"], r["source"], len((r["text"] or "").encode().split()))
        for r in input_rows
    ]
    sizes, sampled_words = Counter(), Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    targets = _compute_expected_targets(sizes)
    rows = queries.source_mix(spark, corpus_dir).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        doc_sizes
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


@pytest.mark.parametrize("blocks", [[], [1], [0, 3, 0], [16, 16], [700, 1, 0, 299, 35]])
def test_schedule_follows_van_der_corput_sequence(spark, blocks):
    bounds, bits = list(accumulate(blocks)), 11
    points = [int(f"{index:0{bits}b}"[::-1], 2) for index in range(2**bits)]
    expected, counts = [], Counter()
    for slot, point in enumerate(point for point in points if point < sum(blocks)):
        source = bisect_right(bounds, point)
        expected.append((slot, source, counts[source]))
        counts[source] += 1
        assert abs(
            counts[source] - (slot + 1) * blocks[source] / bounds[-1]
        ) <= math.log2(slot + 2)
    assert_rows(mixing.interleave_sources(spark, blocks), expected)


def test_ranks_billions_of_slots_without_shuffle(spark):
    slots = mixing.interleave_sources(spark, [4 * 10**9, 8 * 10**9])
    assert "Exchange" not in get_physical_plan(slots)
    first_rows = slots.take(300)
    assert [row.slot for row in first_rows] == list(range(300))
    blocks = [row.block for row in first_rows if row.source_no == 0]
    assert blocks == list(range(len(blocks))) and abs(len(blocks) - 100) <= 3


def test_packs_pieces_into_fixed_size_blocks_without_gaps(docs, many_slices):
    mix = mixing.plan_mix(docs, {"web": 3, "books": 1}, total=10_010, block_words=50)
    block_sizes = defaultdict(int)
    sources = defaultdict(set)
    doc_offsets = defaultdict(int)
    for piece in mix.pieces().orderBy("slot", "position").collect():
        assert piece.position == block_sizes[piece.slot]
        assert piece.first_word == doc_offsets[piece.doc_id, piece.epoch]
        block_sizes[piece.slot] += piece.words
        doc_offsets[piece.doc_id, piece.epoch] += piece.words
        sources[piece.slot].add(piece.source)
    assert list(block_sizes) == list(range(202))
    assert Counter(block_sizes.values()) == {50: 200, 8: 1, 2: 1}
    assert Counter(map(tuple, sources.values())) == {("web",): 151, ("books",): 51}


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_pieces(df, seed):
        return collect_sorted_rows(
            mixing.plan_mix(df, {"web": 1, "books": 1}, seed=seed).pieces()
        )

    assert (
        collect_pieces(docs, 1)
        == collect_pieces(docs.repartition(7), 1)
        != collect_pieces(docs, 2)
    )


def test_upsampling_repeats_whole_documents(docs):
    mix = mixing.plan_mix(docs, {"web": 3, "books": 1})
    copies = {
        row.doc_id: math.floor(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
    }
    assert set(copies.values()) == {0, 1, 2, 3} and copies[300] == 0
    expected = [row for row in collect_sorted_rows(docs) for _ in range(copies[row[0]])]
    assert_rows(mix.documents().drop("epoch", "slot"), expected)


def test_counts_every_copy_of_heavily_duplicated_row(spark):
    columns = "id % 2 * id AS doc_id", "'a b' AS text", "'web' AS source"
    docs = spark.range(12_000).selectExpr(*columns)
    rows = mixing.plan_mix(docs, {"web": 1}, total=36_000).usage().collect()
    assert Counter(row.taken for row in rows) == {2: 6000, 4: 6000}


def test_caps_targets_and_rejects_negative_weights():
    assert mixing.compute_capped_targets(
        {"a": 5, "b": 0}, {"a": 1, "b": 9}, 100, 2
    ) == {"a": 10, "b": 0}
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_capped_targets({"a": 5}, {"a": -1}, None, 3)
