import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.llm import queries, sharding
from tests.compare import assert_rows, create_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import read_rows


def _jump_consistent_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.fixture
def docs(spark):
    return spark.range(20_000).selectExpr("id AS doc_id", "string(id % 7) AS text")


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.getrandbits(64) - 2**63 for _ in range(2000)],
    ]
    keys_df = create_df(spark, "key bigint", list(zip(keys)))
    result = keys_df.select("key", sharding.jump_hash("key", shards))
    assert_rows(result, [(key, _jump_consistent_hash(key, shards)) for key in keys])


def test_saved_shards_contain_all_rows_in_contiguous_slots(spark, corpus_dir):
    rows = queries.document_shards(spark, corpus_dir).collect()
    input_rows = [
        (r["doc_id"], (r["text"] or "").encode())
        for r in read_rows(corpus_dir, "documents")
    ]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in input_rows
    )
    assert Counter(row[:3] for row in rows) == expected
    slots_by_shard = defaultdict(list)
    shard_by_doc_id = {}
    for row in rows:
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        assert shard_by_doc_id.setdefault(row.doc_id, row.shard) == row.shard
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_resharding_moves_only_proportional_share_to_new_shards(docs):
    moves = sharding.find_shard_moves(docs, 8, 10).collect()
    assert {row.new_shard for row in moves} == {8, 9}
    assert all(
        430 < count < 570 for count in Counter(row.shard for row in moves).values()
    )


def test_slots_do_not_depend_on_partitioning(docs):
    assert collect_sorted_rows(sharding.assign_shards(docs, 3)) == collect_sorted_rows(
        sharding.assign_shards(docs.repartition(5), 3)
    )


def test_slot_assignment_spreads_hot_key_across_partitions(docs):
    skewed_df = docs.selectExpr("bigint(NULL) AS doc_id", "string(doc_id) AS text")
    rows = (
        sharding.assign_shards(skewed_df, 40)
        .select("slot", spark_partition_id())
        .collect()
    )
    assert sorted(slot for slot, _ in rows) == list(range(20_000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4000


def test_slot_assignment_spreads_duplicate_rows_across_partitions(spark, docs):
    duplicates_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, NULL, 7L) AS doc_id", "'same' AS text"
    )
    sharded_df = sharding.assign_shards(docs.union(duplicates_df), 3)
    rows = sharded_df.select(
        "doc_id", "text", "shard", "slot", spark_partition_id()
    ).collect()
    reference_slot_expr = (
        "row_number() OVER (PARTITION BY shard ORDER BY xxhash64(doc_id, text)) - 1"
    )
    expected = sharded_df.selectExpr(
        "doc_id", "text", "shard", reference_slot_expr
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(map(tuple, expected))
    assert max(Counter(row[4] for row in rows if row.doc_id is None).values()) < 5000


def test_plan_has_no_python_or_single_partition_stages(docs):
    plan = get_physical_plan(sharding.assign_shards(docs, 40))
    assert not any(
        word in plan for word in ("Python", "Arrow", "Pandas", "RDD", "SinglePartition")
    )
