"""Tests for physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest

from starmart.operators import windows
from starmart.plans.reports import by_amount_decile
from starmart.queries import all_queries
from starmart.sources.tables import Table
from tests.compare import get_physical_plan


def _columns_read(plan):
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return {name for schema in read_schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "name, columns",
    [
        ("dim_date", {"row_no", "trans_num", "trans_date_trans_time"}),
        ("uniqueness_audit", {"row_no", "trans_num", "cc_num"}),
        ("check_foreign_keys", {"customer_id", "merchant_id", "date_id"}),
        (
            "fraud_calendar_rollup",
            {"date_id", "amt", "is_fraud", "year", "quarter", "month"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert (
        _columns_read(get_physical_plan(all_queries()[name](spark, sample_dir)))
        == columns
    )


@pytest.mark.parametrize(
    "name", ["explore_summary", "profile_columns", "dependency_audit"]
)
def test_profiling_scans_each_history_file_once(spark, sample_dir, name):
    assert (
        get_physical_plan(all_queries()[name](spark, sample_dir)).count("FileScan") == 2
    )


def test_small_dimensions_are_broadcast_without_shuffling_facts(spark, sample_dir):
    plan = get_physical_plan(all_queries()["fact_transactions"](spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["fact_transactions", "state_category_cube", "csv_rejected_lines"]
)
def test_no_forced_broadcast_of_unbounded_tables(
    spark, sample_dir, nothing_is_small, name
):
    assert "Broadcast" not in get_physical_plan(all_queries()[name](spark, sample_dir))


def test_csv_validation_splits_each_line_once(spark, sample_dir):
    plan = get_physical_plan(all_queries()["csv_rejected_lines"](spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1


def test_key_filter_is_pushed_down_to_upsert_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("id",), "id bigint")
    table.upsert(spark.range(3))
    assert "GreaterThan(id,1)" in get_physical_plan(table.read().where("id > 1"))


@pytest.mark.parametrize(
    "name, first_keys",
    [
        ("weekly_category_spend", ["_groupingexpression", "category"]),
        ("fraud_by_age_gender", ["_groupingexpression", "gender"]),
        ("state_category_cube", ["customer_id", "category"]),
    ],
)
def test_reports_first_shuffle_on_coarse_keys(spark, sample_dir, name, first_keys):
    plan = get_physical_plan(all_queries()[name](spark, sample_dir))
    first_shuffle = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)[-1]
    assert re.findall(r"(\w+)#", first_shuffle) == first_keys


def test_window_without_skew_uses_single_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 100 AS card", "id")
    plan = get_physical_plan(
        windows.apply_window_functions(df, ["card"], ["id"], n=windows.RowNumber())
    )
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


@pytest.fixture
def rows_sliced(monkeypatch):
    """Record the input row count of each `apply_sliced_window_functions` call."""
    counts = []
    original_checkpoint = windows.checkpoint
    monkeypatch.setattr(
        windows,
        "checkpoint",
        lambda df: counts.append(df.count()) or original_checkpoint(df),
    )
    return counts


def test_only_hot_key_is_sliced_across_partitions(spark, many_slices, rows_sliced):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id % 100) AS card", "id")
    numbered_df = windows.apply_window_functions(
        df, ["card"], ["id"], n=windows.RowNumber()
    )
    rows = numbered_df.selectExpr("card", "n", "spark_partition_id() AS task").collect()
    assert rows_sliced == [1000]
    assert max(Counter(row.task for row in rows if row.card == -1).values()) < 200


def test_deciles_rank_only_rows_with_boundary_amounts(spark, rows_sliced):
    df = spark.range(1000).selectExpr(
        "decimal(id div 7) AS amt", "string(id) AS transaction_id", "false AS is_fraud"
    )
    assert [row.transactions for row in by_amount_decile(df).collect()] == [100] * 10
    assert rows_sliced == [143, 8 * 7]
