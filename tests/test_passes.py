"""Tests for scan counts and edge-case handling in long-running jobs.

All people, cards and merchants here are synthetic test data.
"""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from starmart.errors import ReconciliationError
from starmart.model import EVENT_TIME_COLUMN, StarSchema
from starmart.operators import windows
from starmart.plans import backtest, card_activity, rebuild, star, warehouse
from starmart.queries.dataset import Dataset
from starmart.scratch import stage
from tests.awkward import write_tables
from tests.compare import assert_rows, collect_sorted_rows
from tests.costs import stages_run
from tests.faults import InjectedFailure, stop_after_commit

ROWS, START = 2000, datetime(2020, 3, 7, 12)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a skewed dataset of hourly transactions, 20% of them on a single card."""
    defaults = {
        "first": "Ann",
        "last": "Lee",
        "dob": date(1980, 1, 1),
        "category": "food",
        "amt": 1.0,
    }
    rows = [
        {
            **defaults,
            "row_no": n,
            "trans_num": f"t{n}",
            EVENT_TIME_COLUMN: START + timedelta(hours=n),
            "cc_num": n % 50 if n % 5 else 0,
            "merchant": f"Shop {n % 7}",
            "is_fraud": int(n % 40 == 0),
            "merch_lat": 40.0,
            "merch_long": -80.0,
        }
        for n in range(ROWS)
    ]
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("history"), {"txn_train": rows})
    )


def _count_full_scans(stages):
    return sum(metrics.rows_read // ROWS for metrics in stages)


@pytest.mark.parametrize(
    "card, latitude",
    [
        ("id % 20", "id % 7 * 5"),
        ("CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 40 END", "id % 7 * 5"),
        # The hot key has a null latitude, so one rule receives no hot-key rows.
        ("IF(id % 3 = 0, -1, id % 20)", "IF(id % 3 = 0, NULL, id % 7 * 5)"),
    ],
)
def test_shared_hot_key_split_produces_same_alerts(spark, many_slices, card, latitude):
    input_df = spark.range(400).selectExpr(
        "IF(id % 97 = 0, NULL, concat('t', id % 390)) AS trans_num",
        f"{card} AS cc_num",
        "IF(id % 11 = 0, NULL, 'Acme') AS merchant",
        f"IF(id % 13 = 0, NULL, TIMESTAMP_NTZ '{START}' + id div 8 * INTERVAL 30 SECOND) AS {EVENT_TIME_COLUMN}",
        "IF(id % 17 = 0, double('NaN'), 2.5D) AS amt",
        "nullif(id % 3, 2) AS is_fraud",
        f"double({latitude}) AS merch_lat",
        "0D AS merch_long",
        "0 AS _source",
        "id AS _row",
    )
    staged_df, card_split = card_activity.stage_by_card(input_df)
    expected_alerts = collect_sorted_rows(backtest.generate_alerts(staged_df))
    assert {alert[0] for alert in expected_alerts} == {
        *backtest.RULES,
        backtest.ANY_RULE,
    }
    assert_rows(backtest.generate_alerts(staged_df, card_split), expected_alerts)


def test_hot_key_detection_ignores_null_card_numbers(spark):
    card_expr = "CASE WHEN id < 50 THEN -1 WHEN id < 200 THEN id END AS cc_num"
    input_df = spark.range(1000).selectExpr(
        card_expr, f"TIMESTAMP_NTZ '{START}' AS {EVENT_TIME_COLUMN}"
    )
    staged_df, card_split = card_activity.stage_by_card(input_df)
    assert (staged_df.count(), card_split.ordinary.count()) == (1000, 150)
    assert_rows(card_split.hot.groupBy("cc_num").count(), [(-1, 50)])


def test_window_partition_keys_must_match_split_keys(spark):
    split = windows.stage_hot_key_split(
        spark.range(9).withColumn("card", lit(1)), ["id"], 9
    )
    with pytest.raises(ValueError, match="split by"):
        windows.apply_window_functions(split, ["card"], ["id"], n=windows.RowNumber())


def test_save_star_avoids_extra_scans_and_writes(spark, history, tmp_path):
    cleaned_df = stage(history.cleaned())
    path = str(tmp_path / "star")
    with stages_run(spark) as stages:
        star.save_star(cleaned_df, path)
    # One scan each for customers, merchants and transactions; none for the date dimension.
    assert _count_full_scans(stages) == 3
    saved_row_count = sum(df.count() for df in star.read_build(spark, path))
    assert sum(metrics.rows_written for metrics in stages) == saved_row_count


TIMESTAMP_EDGE_CASES = {
    "no rows": ([], 0),
    "no times": ([("t1", None), (None, None)], 0),
    "late copies": (
        [
            ("t1", START),
            ("t1", datetime(2030, 1, 1)),
            (None, None),
            (None, datetime(1999, 1, 1)),
        ],
        366,
    ),
    "an idle year": (
        [("t1", datetime(2019, 1, 1)), ("t2", datetime(2021, 12, 31, 23, 59))],
        1096,
    ),
}


def _make_history_dataset(spark, data_dir, times):
    rows = [
        {"row_no": n, "trans_num": key, EVENT_TIME_COLUMN: event_time}
        for n, (key, event_time) in enumerate(times)
    ]
    return Dataset(spark, write_tables(data_dir, {"txn_train": rows}))


@pytest.mark.parametrize(
    "times, days", TIMESTAMP_EDGE_CASES.values(), ids=TIMESTAMP_EDGE_CASES
)
def test_save_star_matches_build_star(spark, tmp_path, times, days):
    cleaned_df = _make_history_dataset(spark, tmp_path, times).cleaned()
    path = str(tmp_path / "star")
    star.save_star(cleaned_df, path)
    saved_star = star.read_build(spark, path)
    assert saved_star.date.count() == days
    for saved_df, expected_df in zip(saved_star, star.build_star(cleaned_df)):
        assert saved_df.dtypes == expected_df.dtypes
        assert_rows(saved_df, collect_sorted_rows(expected_df))


def test_interrupted_save_preserves_previous_star_schema(spark, history, tmp_path):
    path = str(tmp_path / "star")
    star.save_star(history.cleaned().where("_row < 3"), path)
    with pytest.raises(InjectedFailure), stop_after_commit("/merchant$"):
        star.save_star(history.cleaned(), path)
    assert [df.count() for df in star.read_build(spark, path)] == [366, 3, 3, 3]
    assert {entry.name for entry in tmp_path.rglob("*") if entry.is_dir()} == {
        "star",
        *StarSchema._fields,
    }


@pytest.mark.parametrize("restarted", [False, True])
@pytest.mark.parametrize(
    "times, days", TIMESTAMP_EDGE_CASES.values(), ids=TIMESTAMP_EDGE_CASES
)
def test_rebuild_populates_date_dimension_and_quarantines_invalid_rows(
    spark, tmp_path, times, days, restarted
):
    paths = _make_history_dataset(spark, tmp_path, times).history_paths()
    warehouse_path = str(tmp_path / "warehouse")
    if restarted:
        with pytest.raises(InjectedFailure), stop_after_commit("/cleaned$"):
            rebuild.rebuild_warehouse(spark, paths, warehouse_path)
    release = rebuild.rebuild_warehouse(spark, paths, warehouse_path)
    assert release.table("date").read().count() == days
    assert_rows(
        release.quarantine("transactions").read().select("transaction_id", "fault"),
        [(key, "not_null" if key else "primary_key") for key in dict(times)],
    )


@pytest.mark.parametrize("key, given", [("customer_id", 41), ("transaction_id", ROWS)])
def test_restarted_rebuild_detects_rows_lost_during_load(
    spark, history, tmp_path, monkeypatch, key, given
):
    with pytest.raises(InjectedFailure), stop_after_commit("builds/.*/transactions$"):
        rebuild.rebuild_warehouse(spark, history.history_paths(), str(tmp_path))
    monkeypatch.setattr(
        warehouse, "unmatched", lambda df, _, on, **__: df.limit(5) if key in on else df
    )
    with pytest.raises(
        ReconciliationError, match=f"{given} distinct rows of .* became 5"
    ):
        rebuild.rebuild_warehouse(spark, history.history_paths(), str(tmp_path))
