import random

import pytest

from starmart.operators import ordering
from tests.compare import assert_rows, create_df, get_physical_plan, collect_sorted_rows

SCHEMA = "key string, place int, note string"
ROWS = [
    ("a", 3, "late"),
    ("a", 1, None),
    (None, 5, "late"),
    (None, 2, "first"),
    ("A", 4, "other"),
]


def test_keep_first_retains_entire_row_and_treats_null_keys_as_equal(spark):
    deduplicated_df = ordering.keep_first(
        create_df(spark, SCHEMA, ROWS), ["key"], ["place"]
    )
    assert_rows(
        deduplicated_df, [("a", 1, None), (None, 2, "first"), ("A", 4, "other")]
    )


def test_keep_first_partially_deduplicates_before_shuffle(spark):
    deduplicated_df = ordering.keep_first(
        create_df(spark, SCHEMA, ROWS), ["key"], ["place"]
    )
    pre_shuffle_plan = get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_dropped_duplicates_reference_retained_row(spark):
    duplicates_df = ordering.get_dropped_duplicates(
        create_df(spark, SCHEMA, ROWS), ["key"], ["place"]
    )
    assert_rows(
        duplicates_df.select("key", "place", "kept.place"), [("a", 3, 1), (None, 5, 2)]
    )


def test_take_ordered_returns_all_rows_when_below_limit(spark):
    head_df = ordering.take_ordered(create_df(spark, SCHEMA, ROWS[:2]), ["place"])
    assert_rows(head_df.select("position", "place"), [(0, 1), (1, 3)])


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_row_numbers_do_not_depend_on_partitioning(spark, many_slices, partitions):
    sort_keys = random.Random(partitions).sample(range(-(10**15), 10**15), 500)
    df = create_df(spark, "place bigint", [(key,) for key in sort_keys]).repartition(
        partitions
    )
    numbered_df = ordering.with_row_number(df, ["place"], "n", start=2**40)
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_rows(
        numbered_df, [(key, n) for n, key in enumerate(sorted(sort_keys), start=2**40)]
    )


def test_range_buckets_are_monotonic_and_balanced(spark):
    df = spark.range(900)
    bucketed_df = df.select("id", ordering.range_bucket(df, "id", 3))
    buckets = [bucket for _, bucket in sorted(collect_sorted_rows(bucketed_df))]
    assert buckets == sorted(buckets)
    assert all(280 <= buckets.count(bucket_id) <= 320 for bucket_id in range(3))
