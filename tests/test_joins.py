import pytest
from pyspark.sql.functions import count

from starmart.errors import MissingColumnError
from starmart.operators import joins, reshape
from tests.compare import assert_rows, create_df, get_physical_plan


@pytest.fixture
def rows(spark):
    return create_df(
        spark, "shop string, city string", [("a", "x"), ("", "y"), (None, "z")]
    )


@pytest.fixture
def table(spark):
    return create_df(
        spark, "name string, city string, id int", [("a", "w", 1), (None, "v", 2)]
    )


def test_lookup_suffixes_conflicting_columns_and_supports_null_safe_join(rows, table):
    joined_df = joins.lookup(rows, table, {"shop": "name"}, match_nulls=True)
    assert joined_df.columns == ["shop", "city_x", "city_y", "id"]
    assert_rows(
        joined_df, [("a", "x", "w", 1), ("", "y", None, None), (None, "z", "v", 2)]
    )


def test_null_join_keys_do_not_match_by_default(rows, table):
    join_keys = {"shop": "name"}
    assert_rows(joins.matched(rows, table, join_keys), [("a", "x")])
    assert_rows(joins.unmatched(rows, table, join_keys), [("", "y"), (None, "z")])
    history_df = table.withColumnRenamed("name", "shop")
    assert_rows(
        joins.anti_join_history(rows, history_df, "shop"), [("", "y"), (None, "z")]
    )


@pytest.mark.parametrize("join", [joins.lookup, joins.matched, joins.unmatched])
def test_skew_join_applies_against_unmaterialized_aggregate(
    spark, nothing_is_small, join
):
    facts_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "uuid() AS pad"
    )
    counts_df = (
        facts_df.where("key < 9000").groupBy("key").agg(count("*").alias("rows"))
    )
    joined_df = join(facts_df, counts_df, ["key"])
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


def test_anti_join_history_does_not_broadcast_large_batch(spark, nothing_is_small):
    new_df = joins.anti_join_history(
        spark.range(48_000, 50_003), spark.range(50_000), "id"
    )
    assert "Broadcast" not in get_physical_plan(new_df)
    assert_rows(new_df, [(50_000,), (50_001,), (50_002,)])


def test_history_is_not_shuffled_for_small_batch(spark):
    history_df = spark.range(10**9).selectExpr("string(id) AS key")
    plan = get_physical_plan(
        joins.anti_join_history(
            create_df(spark, "key string", [("7",)]), history_df, "key"
        )
    )
    assert "LeftSemi, BuildRight" in plan


def test_unknown_column_raises_missing_column_error(rows):
    for transform in (
        reshape.select_columns,
        reshape.drop_columns,
        reshape.rename_columns,
    ):
        with pytest.raises(MissingColumnError, match="town"):
            transform(rows, {"town": "place"})


def test_rename_columns_can_swap_names(rows):
    swapped_df = reshape.rename_columns(rows, {"shop": "city", "city": "shop"})
    assert swapped_df.columns == ["city", "shop"]
