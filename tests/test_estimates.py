"""Tests that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starmart.model import TRANSACTION_COLUMNS
from starmart.operators import sketches
from starmart.queries import explore, reports
from tests.compare import connect, create_df, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _query_duckdb(data_dir, sql):
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def _non_missing_values(data_dir, column):
    sql = f'SELECT "{column}" FROM txn_test UNION ALL SELECT "{column}" FROM txn_train'
    return [
        value
        for (value,) in _query_duckdb(data_dir, sql)
        if value is not None and value == value
    ]


def _is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_profile(spark, data_dir):
    profile = collect_sorted_rows(explore.approx_distinct_profile(spark, data_dir))
    assert sorted(row[0] for row in profile) == sorted(TRANSACTION_COLUMNS)
    for column, non_missing_count, estimate in profile:
        values = _non_missing_values(data_dir, column)
        assert non_missing_count == len(values)
        assert _is_close(estimate, len(set(values))) if values else estimate == 0


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    columns = {
        f"c{cardinality}": col("id") % cardinality
        for cardinality in (5, 300, 1500, 4000, 200_000)
    }
    df = spark.range(0, 200_000, 1, 1).withColumns(columns)
    profile_df = sketches.profile_cardinality(df, list(columns))
    duplicated_profile_df = sketches.profile_cardinality(
        df.union(df).repartition(7), list(columns)
    )
    estimates = collect_sorted_rows(profile_df.drop("present_values"))
    assert estimates == collect_sorted_rows(
        duplicated_profile_df.drop("present_values")
    )
    assert all(_is_close(estimate, int(name[1:])) for name, estimate in estimates)


def _assert_frequent_items(estimates, values):
    counts = Counter(map(str, values))
    assert all(
        value in estimates for value in counts if counts[value] >= 0.01 * len(values)
    )
    for value, estimate in estimates.items():
        assert counts[value] >= 0.005 * len(values)
        assert abs(estimate - counts[value]) <= max(1, 0.002 * len(values))


def test_approx_frequent_values(spark, data_dir):
    frequent_items = collect_sorted_rows(
        explore.approx_frequent_values(spark, data_dir)
    )
    for column in ("cc_num", "merchant", "city"):
        estimates = {
            value: estimate
            for name, value, estimate in frequent_items
            if name == column
        }
        _assert_frequent_items(estimates, _non_missing_values(data_dir, column))


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 2 = 0 THEN id % 100 WHEN id % 250 = 1 THEN 1 ELSE id END AS v"
    )
    df = spark.range(0, 100_000, 1, 5).selectExpr(value_expr)
    estimates = {
        v: estimate
        for _, v, estimate in collect_sorted_rows(
            sketches.estimate_frequent_values(df, ["v"])
        )
    }
    _assert_frequent_items(estimates, df.toArrow()["v"].to_pylist())


def test_approx_active_customers(spark, data_dir):
    sql = """
        SELECT ['month', 'year', '', 'all'][grouping(year, month) + 1], category, year, month,
               count(*), count(DISTINCT customer_id)
        FROM wh_transactions JOIN wh_date USING (date_id) JOIN wh_merchant USING (merchant_id)
        WHERE customer_id IS NOT NULL
        GROUP BY category, ROLLUP (year, month)
    """
    exact_counts = {row[:-1]: row[-1] for row in _query_duckdb(data_dir, sql)}
    estimates = collect_sorted_rows(reports.approx_active_customers(spark, data_dir))
    assert Counter(row[:-1] for row in estimates) == Counter(exact_counts.keys())
    assert all(_is_close(row[-1], exact_counts[row[:-1]]) for row in estimates)


def test_approx_amount_quantiles(spark, data_dir):
    sql = """
        SELECT category, is_fraud, list(amt ORDER BY amt)
        FROM wh_transactions LEFT JOIN wh_merchant USING (merchant_id)
        GROUP BY ALL
    """
    groups = {
        (category, is_fraud): amounts
        for category, is_fraud, amounts in _query_duckdb(data_dir, sql)
    }
    estimates = collect_sorted_rows(reports.approx_amount_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (25, 50, 75, 95, 99)
    ]
    assert Counter(row[:3] for row in estimates) == Counter(expected_keys)
    for category, is_fraud, percentile, row_count, estimate in estimates:
        amounts = groups[category, is_fraud]
        assert row_count == len(amounts) and estimate in amounts
        assert bisect_left(amounts, estimate) <= (percentile / 100 + 0.005) * row_count
        assert bisect_right(amounts, estimate) >= (percentile / 100 - 0.005) * row_count


def test_percentiles_distinguish_decimals_beyond_double_precision(spark):
    large_amounts = [
        Decimal(9 * 10**17) + Decimal(cents) / 100 for cents in range(1, 101)
    ]
    groups = {
        "huge": large_amounts,
        "mixed": sorted(
            [-x for x in large_amounts] + [Decimal(1)] * 100 + large_amounts
        ),
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    input_df = create_df(spark, "name string, amt decimal(20,2)", rows)
    percentiles = [25, 50, 75, 95, 99]
    assert collect_sorted_rows(
        sketches.estimate_decimal_percentiles(input_df, ["name"], "amt", percentiles)
    ) == [
        (name, p, len(amounts), amounts[p * len(amounts) // 100 - 1])
        for name, amounts in groups.items()
        for p in percentiles
    ]
