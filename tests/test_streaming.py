"""Tests for streaming jobs, including mid-batch failures and restarts from the same directory."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from starmart import storage
from starmart.model import EVENT_TIME_COLUMN
from starmart.queries.dataset import Dataset
from starmart.streaming import alerts
from starmart.streaming.csv_ingest import CsvIngestJob, watch_csv
from starmart.streaming.feed import StarLoadJob, watch_feed
from tests import awkward
from tests.compare import assert_rows
from tests.faults import stop_after_commit

NOON = datetime(2024, 1, 5, 12)
MINUTES_PER_DAY = 24 * 60


def _drain(job, stream_df):
    queries = job.start(stream_df)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def _make_two_batches():
    """Split the edge-case feed into two batches, each in descending feed_no order."""
    feed = sorted(awkward.tables(seed=1)["txn_feed"], key=lambda row: row["feed_no"])
    return feed[:200][::-1], feed[200:][::-1]


def _run_with_interruption(spark, job, input_dir, fail_after_table):
    """Process the edge-case feed in two batches, failing during the second and then restarting."""
    first_batch, second_batch = _make_two_batches()
    input_dir.mkdir()
    awkward.write_table(input_dir / "0.parquet", "txn_feed", first_batch)
    _drain(job, watch_feed(spark, str(input_dir)))
    awkward.write_table(input_dir / "1.parquet", "txn_feed", second_batch)
    commit_pattern = f"/{fail_after_table}/(part=.*/)?commit"
    with pytest.raises(StreamingQueryException), stop_after_commit(commit_pattern):
        _drain(job, watch_feed(spark, str(input_dir)))
    _drain(job, watch_feed(spark, str(input_dir)))


def _run_single_row_batches(spark, job, input_dir, minute_offsets):
    """Run a batch of one fraud row per (event time, arrival time) pair, in minutes after NOON."""
    input_dir.mkdir(exist_ok=True)
    queries = job.start(watch_feed(spark, str(input_dir)))
    try:
        for feed_no, (event_offset, arrival_offset) in enumerate(
            minute_offsets, start=len(list(input_dir.iterdir()))
        ):
            offsets = {EVENT_TIME_COLUMN: event_offset, "received_at": arrival_offset}
            row = {
                name: NOON + timedelta(minutes=minutes)
                for name, minutes in offsets.items()
            }
            row.update(feed_no=feed_no, trans_num=f"t{feed_no}", cc_num=1, is_fraud=1)
            awkward.write_table(input_dir / "_next", "txn_feed", [row])
            (input_dir / "_next").rename(input_dir / f"{feed_no}.parquet")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = alerts.CardSessionsJob(spark, str(tmp_path / "job"))
    _run_single_row_batches(
        spark, job, tmp_path / "inbox", [(0, 0), (60, 60), (30, 900)]
    )
    assert_rows(
        job.result().drop("total_amt"), [(1, NOON, NOON + timedelta(hours=1), 3)]
    )


def test_events_one_day_early_or_late_are_counted(spark, tmp_path):
    job = alerts.HourlyFraudJob(spark, str(tmp_path / "job"))
    minute_offsets = [
        (MINUTES_PER_DAY, 0),
        (0, 0),
        (-MINUTES_PER_DAY, 0),
        (9 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY),
        (9 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY),
    ]
    _run_single_row_batches(spark, job, tmp_path / "inbox", minute_offsets)
    assert_rows(job.result().select("transactions"), [(1,), (1,), (1,), (2,)])


def test_hourly_counts_include_event_backdated_one_week_after_restart(spark, tmp_path):
    job = alerts.HourlyFraudJob(spark, str(tmp_path / "job"))
    _run_single_row_batches(
        spark, job, tmp_path / "inbox", [(7 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY)] * 2
    )
    _run_single_row_batches(spark, job, tmp_path / "inbox", [(0, 0)])
    hourly_df = job.result().select("hour_start", "transactions")
    assert_rows(hourly_df, [(NOON, 1), (NOON + timedelta(days=7), 2)])


def test_week_old_event_completes_burst_spanning_midnight_after_restart(
    spark, tmp_path
):
    job = alerts.CardBurstsJob(spark, str(tmp_path / "job"))
    _run_single_row_batches(
        spark,
        job,
        tmp_path / "inbox",
        [(690, 690), (749, 749), (7 * MINUTES_PER_DAY,) * 2],
    )
    _run_single_row_batches(spark, job, tmp_path / "inbox", [(700, 700)])
    assert_rows(job.result(), [(1, NOON + timedelta(minutes=690), 3, 3)])


@pytest.mark.parametrize("kind", [alerts.CardSessionsJob, alerts.ChargesAfterFraudJob])
def test_listings_and_reads_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind
):
    job = kind(spark, str(tmp_path / "job"))
    accessed_paths = []
    access_counts = []
    list_names = storage.list_names
    parquet = DataFrameReader.parquet
    fold = job.fold

    def instrumented_fold(*args):
        accessed_paths.clear()
        fold(*args)
        access_counts.append(sum("set_aside" not in path for path in accessed_paths))

    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: accessed_paths.append(args[1]) or list_names(*args),
    )
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: accessed_paths.extend(args[1:]) or parquet(*args),
    )
    monkeypatch.setattr(job, "fold", instrumented_fold)
    _run_single_row_batches(
        spark,
        job,
        tmp_path / "inbox",
        [(n * MINUTES_PER_DAY, n * MINUTES_PER_DAY) for n in range(5)],
    )
    assert len(access_counts) == 5 and 0 < access_counts[-1] <= access_counts[1]


def test_existing_transactions_are_read_only_once(spark, awkward_dir, tmp_path):
    existing_rows = [{"transaction_id": "t1"}, {"transaction_id": "t2"}]
    existing_path = awkward.write_table(
        tmp_path / "standing.parquet", "wh_transactions", existing_rows
    )
    star = Dataset(spark, awkward_dir).warehouse()
    job = StarLoadJob(
        star._replace(transactions=spark.read.parquet(existing_path)),
        str(tmp_path / "job"),
    )
    _run_single_row_batches(spark, job, tmp_path / "inbox", [(0, 0)])
    (tmp_path / "standing.parquet").write_text("spoilt on purpose")
    _run_single_row_batches(spark, job, tmp_path / "inbox", [(0, 0)] * 3)
    assert_rows(job.result().select("trans_num"), [("t0",), ("t3",)])


def test_pre_epoch_timestamps_are_not_treated_as_late(spark, tmp_path):
    job = alerts.HourlyFraudJob(spark, str(tmp_path / "job"))
    pre_epoch_offset = -60 * 365 * 24 * 60
    _run_single_row_batches(
        spark, job, tmp_path / "inbox", [(pre_epoch_offset, pre_epoch_offset)] * 2
    )
    hourly_df = job.result().select("hour_start", "transactions")
    assert_rows(hourly_df, [(NOON + timedelta(minutes=pre_epoch_offset), 2)])


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CsvIngestJob(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    # Synthetic input files with one deliberately malformed line.
    (input_dir / "a.csv").write_text(
        f'trans_num,is_fraud,{EVENT_TIME_COLUMN}\nt1,1,{NOON}\n\n"t2,0\n'
    )
    _drain(job, watch_csv(spark, str(input_dir)))
    (input_dir / "b.csv").write_text("channel,trans_num\nweb,t1\n")
    (input_dir / "c.csv").write_text("trans_num\n")
    with pytest.raises(StreamingQueryException), stop_after_commit("/accepted/commit"):
        _drain(job, watch_csv(spark, str(input_dir)))
    _drain(job, watch_csv(spark, str(input_dir)))

    assert_rows(
        job.result().selectExpr("right(file_name, 5)", "* EXCEPT (file_name)"),
        [
            ("a.csv", 1, 1, 1, NOON, NOON),
            ("b.csv", 1, 0, 0, None, None),
            ("c.csv", 0, 0, 0, None, None),
        ],
    )
    accepted_df = job.accepted.read().selectExpr(
        "trans_num", "is_fraud", "extra_columns['channel']"
    )
    assert_rows(accepted_df, [("t1", 1, None), ("t1", None, "web")])
    assert_rows(job.rejected.read().select("line_id", "reason"), [(4, "quoting")])
