"""Boundary tests for reports and rules, checked against hand-computed rows.

All people, cards and misspellings are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starmart.model import EVENT_TIME_COLUMN
from starmart.plans import masking, standardizing
from starmart.queries import all_queries
from starmart.queries.dataset import Dataset
from tests.awkward import write_tables
from tests.compare import assert_rows

START = datetime(2020, 3, 7, 12)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query on the given tables."""
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def _make_history_rows(*transactions):
    """Build transaction rows t0, t1, ... from (offset from START, column overrides) pairs."""
    defaults = {"cc_num": 1, "merchant": "Acme", "amt": 1.0, "is_fraud": 0}
    return [
        {
            "row_no": i,
            "trans_num": f"t{i}",
            EVENT_TIME_COLUMN: START + offset,
            **defaults,
            **overrides,
        }
        for i, (offset, overrides) in enumerate(transactions)
    ]


def _make_fact_rows(*rows):
    defaults = {"amt": Decimal(1), "is_fraud": False}
    return [
        {"transaction_id": f"t{i:02}", **defaults, **row} for i, row in enumerate(rows)
    ]


def test_fraud_episode_continues_across_gap_of_exactly_24_hours(run):
    day, fraud = timedelta(hours=24), {"is_fraud": 1}
    history = _make_history_rows(
        (0 * day, fraud), (day, fraud), (1.5 * day, {}), (2 * day + TICK, fraud)
    )
    episodes = run("fraud_episodes", txn_train=history)
    assert_rows(
        episodes.select("episode_no", "last_time", "transactions"),
        [(1, START + day, 2), (2, START + 2 * day + TICK, 1)],
    )


def test_repeat_charge_window_includes_exactly_300_seconds(run):
    gap = timedelta(seconds=300)
    history = _make_history_rows(
        (0 * gap, {}), (gap, {}), (gap, {"amt": 1.01}), (2 * gap + TICK, {})
    )
    assert_rows(
        run("repeat_charges", txn_train=history), [("t1", 1, "Acme", 1.0, "t0", 300.0)]
    )


def test_purchase_point_lookback_includes_exactly_720_hours_before_fraud(run):
    onset = timedelta(hours=720)
    visit_offsets = [0 * onset, onset - TICK, -TICK, onset]
    history = _make_history_rows(
        *[(offset, {"cc_num": card}) for card, offset in enumerate(visit_offsets)],
        *[
            (onset, {"cc_num": card, "is_fraud": 1, "merchant": "Zed"})
            for card in range(4)
        ],
    )
    assert_rows(run("common_purchase_points", txn_train=history), [("Acme", 4, 2, 0.5)])


def test_amount_deciles_break_ties_by_transaction_id(run):
    amounts = [1, 5, 5, 5, 5, *range(10, 25)]
    facts = _make_fact_rows(
        *[{"amt": Decimal(a), "is_fraud": n in (1, 4)} for n, a in enumerate(amounts)]
    )
    assert_rows(
        run("fraud_by_amount_decile", wh_transactions=facts[::-1]).where("decile <= 4"),
        [
            (1, 1, 5, 2, 1, 1.0),
            (2, 5, 5, 2, 0, 0.5),
            (3, 5, 10, 2, 1, 0.5),
            (4, 11, 12, 2, 0, 0.0),
        ],
    )


def test_iso_week_is_not_split_at_year_boundary(run):
    spend = {
        date(2022, 12, 31): 1,
        date(2023, 1, 1): 2,
        date(2023, 1, 2): 10,
        date(2023, 1, 16): 5,
    }
    weeks = run(
        "weekly_category_spend",
        wh_date=[{"date_id": n, "full_date": day} for n, day in enumerate(spend)],
        wh_transactions=_make_fact_rows(
            *[{"date_id": n, "amt": a} for n, a in enumerate(spend.values())]
        ),
    )
    assert_rows(
        weeks.drop("category"),
        [(2022, 52, 2, 3, 3), (2023, 1, 1, 10, 7), (2023, 3, 1, 5, 5)],
    )


def test_risk_propagates_to_merchant_not_visited_by_victim(run):
    # Merchant 1 starts with all the risk (r = 1). Each iteration updates r to
    # 0.15 + 0.85 * (3 r / 4 + (1 - r) / 2).
    fixed_point = 0.575 / (1 - 0.2125)
    merchant_1_risk = fixed_point + (1 - fixed_point) * 0.2125**9
    edges = [(1, 1, True), (1, 1, False), (2, 1, False), (2, 2, False)]
    facts = _make_fact_rows(
        *[dict(zip(("customer_id", "merchant_id", "is_fraud"), x)) for x in edges]
    )
    risks = run("merchant_risk_rank", wh_transactions=facts)
    assert_rows(risks, [(1, 2, merchant_1_risk), (2, 1, 1 - merchant_1_risk)])


@pytest.mark.parametrize("calendar", [[], [{"full_date": "2015-06-01"}]])
def test_calendar_audit_reports_dates_in_missing_year(run, calendar):
    facts = [
        {"date_id": key}
        for key in (20160229, 20160229, 20161231, 20170229, 7, None, 2**40)
    ]
    audit_df = run("calendar_audit", export_date=calendar, export_transactions=facts)
    assert_rows(
        audit_df.where("year(full_date) != 2015"),
        [
            (date(2016, 2, 29), "absent", None, 2),
            (date(2016, 12, 31), "absent", None, 1),
        ],
    )


def test_backtest_sums_fraud_amount_after_first_alert(run):
    minute = timedelta(minutes=1)
    frauds = [(0, 1.0), (1, 1.0), (2, 4.0), (200, 8.0)]
    history = _make_history_rows(
        *[
            (offset * minute, {"amt": amount, "is_fraud": 1})
            for offset, amount in frauds
        ],
        *[(offset * minute, {"cc_num": 2}) for offset in (0, 1)],
        (minute, {"cc_num": None, "is_fraud": 1}),
    )
    assert_rows(
        run("backtest_fraud_rules", txn_train=history),
        [
            ("card_velocity", 1, 1, 0, 1.0, 0.2, 1, 8),
            ("impossible_travel", 0, 0, 0, None, 0.0, 0, 0),
            ("repeat_charges", 2, 1, 1, 0.5, 0.2, 1, 12),
            ("any_rule", 3, 2, 1, 2 / 3, 0.4, 1, 12),
        ],
    )


def test_standardizes_typos_to_most_frequent_spelling_and_logs_changes(spark, tmp_path):
    names = ["Acme"] * 95 + [" ACME"] * 5 + ["Acm"] * 10 + ["Ac", "Zed", None]
    history = _make_history_rows(*[(TICK, {"merchant": name}) for name in names])
    cleaned_df = Dataset(
        spark, write_tables(tmp_path, {"txn_train": history})
    ).cleaned()
    standardized_df = standardizing.standardize(cleaned_df, str(tmp_path / "out"))
    assert standardized_df.columns == [*cleaned_df.columns, "changed_columns"]
    assert_rows(
        standardized_df.groupBy("merchant", "changed_columns").count(),
        [("Acme", "", 95), ("Acme", "merchant", 16), ("Zed", "", 1), (None, "", 1)],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/changes")).drop("column_name"),
        [(" ACME", "Acme", 5), ("Acm", "Acme", 10), ("Ac", "Acme", 1)],
    )


def test_masking_suppresses_state_then_all_quasi_identifiers_for_rare_profiles(
    spark, tmp_path
):
    cardholder = {
        "cc_num": 9876543210000042,
        "last_name": "Secretname",
        "dob": date(1989, 7, 13),
    }
    profiles = [("F", "NY")] * 5 + [("F", "TX")] * 4 + [("F", "")] + [("M", "NY")] * 4
    customers = [
        {**cardholder, "customer_id": customer_id, "gender": gender, "state": state}
        for customer_id, (gender, state) in enumerate(profiles)
    ]
    warehouse = Dataset(
        spark, write_tables(tmp_path, {"wh_customer": customers})
    ).warehouse()
    masked_df = masking.export_masked(warehouse, str(tmp_path / "out")).customer
    assert_rows(
        masked_df.groupBy(masked_df.columns[1:]).count(),
        [
            ("0042", "F", 1980, "NY", 5),
            ("0042", "F", 1980, None, 5),
            ("0042", None, None, None, 4),
        ],
    )
    exported_csv = "".join(
        file.read_text() for file in (tmp_path / "out").rglob("*.csv")
    )
    assert not any(str(value) in exported_csv for value in cardholder.values())
