"""End-to-end CLI tests, from CSV ingestion to SQL queries."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet

from starmart.cli import main
from starmart.model import EVENT_TIME_COLUMN
from tests.awkward import write_table
from tests.compare import assert_rows
from tests.examples import write_history


def _write_source_csv(parquet_path):
    """Convert a history file to the source CSV format: sorted, with an unnamed index first."""
    table = pyarrow.parquet.read_table(parquet_path).sort_by("row_no")
    indexed_table = table.drop(["row_no"]).add_column(0, "", table["row_no"])
    csv_path = parquet_path.replace(".parquet", ".csv")
    pyarrow.csv.write_csv(indexed_table, csv_path)
    return csv_path


def test_clean_export_load_update_and_query(spark, tmp_path):
    cleaned_path, export_path, warehouse_path, result_path = (
        str(tmp_path / name) for name in "abcd"
    )
    # Synthetic messages: one corrects an amount, the other adds a new card, merchant and year.
    cardholder = {"cc_num": 7, "first": "Bo", "last": "Ng", "dob": date(1990, 1, 1)}
    transaction = {
        **cardholder,
        EVENT_TIME_COLUMN: datetime(2022, 5, 1),
        "merchant": "New",
        "category": "toys",
        "amt": 2.5,
    }
    messages = [
        {**transaction, "feed_no": n, "trans_num": f"t{n}", "is_fraud": 0}
        for n in (1, 7)
    ]
    feed_path = write_table(tmp_path / "feed.parquet", "txn_feed", messages)

    main(["clean", *map(_write_source_csv, write_history(tmp_path)), cleaned_path])
    main(["export", cleaned_path, export_path])
    main(["load", export_path, warehouse_path])
    main(["update", feed_path, warehouse_path])
    main(["compact", warehouse_path])
    statement = """
        SELECT transaction_id, customer_id, first_name, merchant_name, year, amt
        FROM transactions NATURAL JOIN customer NATURAL JOIN merchant NATURAL JOIN date
    """
    main(["--save", result_path, "sql", warehouse_path, statement])

    assert_rows(
        spark.read.parquet(result_path),
        [
            ("t1", 1, "Ann", "Zed, Inc", 2020, Decimal("2.50")),
            ("t2", 2, "Ann", "Acme", 2021, Decimal("1.01")),
            ("t3", 1, "Ann", "Acme", 2020, Decimal("1.01")),
            ("t4", 1, "Ann", "Acme", 2019, Decimal("1.01")),
            ("t7", 3, "Bo", "New", 2022, Decimal("2.50")),
        ],
    )


def test_lists_and_runs_named_queries(spark, sample_dir, capsys):
    main(["queries"])
    main(["query", "profile_shape", sample_dir])
    stdout = capsys.readouterr().out
    assert "fraud_rings" in stdout and "total_columns" in stdout


def test_null_markers_apply_to_all_commands_that_read_history(spark, tmp_path):
    history_dir = tmp_path / "history"
    result_path = str(tmp_path / "answer")
    history_dir.mkdir()
    csv_text = Path(_write_source_csv(write_history(tmp_path)[0])).read_text()
    (history_dir / "1.csv").write_text(csv_text.replace("1.005", "NA", 1))

    main(["--save", result_path, "profile", str(history_dir), "--missing", "NA"])
    amount_profile_df = spark.read.parquet(result_path).where("column_name = 'amt'")
    assert_rows(
        amount_profile_df.select("data_type", "missing_values"), [("double", 1)]
    )
    main(["clean", str(history_dir), result_path, "--missing", "NA"])
    assert_rows(
        spark.read.parquet(result_path).select("amt"), [(None,), (1.005,), (1.005,)]
    )
    main(
        [
            "--save",
            result_path,
            "rebuild",
            str(history_dir),
            str(tmp_path / "warehouse"),
            "--missing",
            "NA",
        ]
    )
    assert_rows(spark.read.parquet(result_path).selectExpr("sum(transactions)"), [(2,)])


def test_diff_reports_changes_between_exports(spark, tmp_path):
    history_paths = write_history(tmp_path)
    cleaned_path = str(tmp_path / "cleaned")
    for name, input_paths in (("old", history_paths[1:]), ("new", history_paths)):
        main(["clean", *input_paths, cleaned_path])
        main(["export", cleaned_path, str(tmp_path / name)])
    main(["diff", *[str(tmp_path / name) for name in ("old", "new", "found")]])

    diff_df = spark.read.parquet(str(tmp_path / "found"))
    assert_rows(
        diff_df.where("row_key IN ('900', '555', '100', 't4')").select(
            diff_df.columns[1:5]
        ),
        [
            ("900", None, "changed", "street"),
            ("555", None, "removed", None),
            ("100", None, "added", None),
            ("t4", None, "renumbered", None),
        ],
    )
    address_change = diff_df.where("row_key = '900'").first()
    assert (
        "7 Old St" in address_change.old_values
        and "9 New St" in address_change.new_values
    )
