from datetime import datetime
from decimal import Decimal
from itertools import pairwise, takewhile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.errors import MissingColumnError, ReconciliationError
from starmart.model import EVENT_TIME_COLUMN, TRANSACTIONS_TABLE, WAREHOUSE_TABLES
from starmart.operators.constraints import conform_to_schema
from starmart.plans import incremental, rebuild, validation, warehouse
from starmart.plans.star import read_export
from starmart.plans.warehouse import Warehouse, load_warehouse
from starmart.queries import steps
from starmart.queries.dataset import Dataset
from starmart.scratch import shared_folder
from starmart.session import default_settings
from tests.awkward import SCHEMAS, write_table
from tests.compare import assert_rows, connect, collect_sorted_rows
from tests.examples import write_history
from tests.faults import InjectedFailure, stop_after_commit

CONTROL_TOTALS = [
    (year, quarter, category, 1, 1, 0, Decimal("1.01"))
    for year, quarter, category in [
        (2019, "Q4", "food"),
        (2020, "Q1", "travel"),
        (2020, "Q4", "travel"),
        (2021, "Q1", "food"),
    ]
]


def _parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def _duckdb_scan(directories):
    patterns = [f"{directory}/*.parquet" for directory in directories]
    return f"read_parquet({patterns}, hive_partitioning = false)"


def _export_with_malformed_ids(spark, export_dir):
    """An export in single files. Its people are made up, and its ids are spoilt on purpose."""
    customer_fields = "7,Ann,Lee,F,1980-01-01,Tester,1 Oak St,Town,NY,1"
    txn_fields = "12:00:00,1.5,0,0,0"
    txn_keys = [
        ("t1", 1),
        ("t2", 2),
        ("t2 ", "02"),
        ("t3", "abc"),
        ("t4", "1.0"),
        ("t5", ""),
    ]
    lines_by_table = {
        "date": ["2020-01-01,20200101,2020,Q1,1,January,1,1,Wednesday"],
        "customer": [
            f"{customer_id},{customer_fields}"
            for customer_id in ("1", "01", "2", "3.0")
        ],
        "merchant": ["1,Acme,food"],
        "transactions": [
            f"{txn_id},{customer_id},1,20200101,{txn_fields}"
            for txn_id, customer_id in txn_keys * 2
        ],
    }
    for name, lines in lines_by_table.items():
        header = ",".join(SCHEMAS[f"export_{name}"])
        (export_dir / f"{name}.csv").write_text("\n".join([header, *lines]))
    return read_export(spark, str(export_dir))


def test_missing_column_uses_default_or_raises(spark, awkward_dir):
    export_df = Dataset(spark, awkward_dir).table("export_transactions")
    flags_df = (
        conform_to_schema(export_df.drop("is_fraud"), TRANSACTIONS_TABLE)
        .select("is_fraud")
        .distinct()
    )
    assert_rows(flags_df, [(False,)])
    with pytest.raises(MissingColumnError, match="amt"):
        conform_to_schema(export_df.drop("amt"), TRANSACTIONS_TABLE)


def test_reload_keeps_all_loaded_rows_and_replaces_previous_release(
    spark, awkward_dir, tmp_path
):
    first_release = load_warehouse(Dataset(spark, awkward_dir).export(), str(tmp_path))
    rejected_df = first_release.quarantine("transactions").read()
    assert rejected_df.columns == [*TRANSACTIONS_TABLE.columns, "fault"]
    assert (
        rejected_df.where(
            "fault = 'type_domain' AND transaction_time = '24:00:00'"
        ).count()
        > 0
    )

    second_release = load_warehouse(first_release.star(), str(tmp_path))

    assert Warehouse.open(spark, str(tmp_path)) == second_release != first_release
    assert_rows(
        second_release.outcomes(),
        collect_sorted_rows(first_release.outcomes().where("outcome = 'loaded'")),
    )
    database = second_release.register()
    for name, spec in WAREHOUSE_TABLES.items():
        describe_rows = spark.sql(f"DESCRIBE {database}.{name}").collect()
        column_rows = takewhile(lambda row: row.col_name, describe_rows)
        expected_ddl = [
            field.spark_ddl.lower().replace("numeric", "decimal")
            for field in spec.fields
        ]
        assert [list(row[:2]) for row in column_rows] == [
            ddl.split()[:2] for ddl in expected_ddl
        ]


def test_loaded_rows_satisfy_duckdb_key_and_not_null_constraints(
    spark, awkward_dir, tmp_path
):
    release = load_warehouse(Dataset(spark, awkward_dir).export(), str(tmp_path))
    with duckdb.connect() as conn:
        for name, spec in WAREHOUSE_TABLES.items():
            conn.execute(spec.standard_ddl)
            conn.execute(
                f"INSERT INTO {name} FROM {_duckdb_scan(release.table(name).compact())}"
            )
        assert conn.sql("FROM transactions").fetchall()
        rejected_scan = _duckdb_scan(release.quarantine("transactions").compact())
        for violation in ("primary_key", "not_null", "foreign_key"):
            query = f"SELECT * EXCLUDE (fault) FROM {rejected_scan} WHERE fault = '{violation}'"
            with pytest.raises(
                (duckdb.ConstraintException, duckdb.ConversionException)
            ):
                conn.execute(f"INSERT INTO transactions {query}")


def test_csv_export_ids_are_compared_numerically(spark, tmp_path):
    release = load_warehouse(
        _export_with_malformed_ids(spark, tmp_path), str(tmp_path / "warehouse")
    )
    outcomes_df = release.outcomes().where("table_name IN ('customer', 'transactions')")
    assert dict(collect_sorted_rows(outcomes_df.drop("table_name"))) == {
        **dict.fromkeys(["1", "01"], "primary_key"),
        **dict.fromkeys(["3.0", "t3", "t4"], "type_domain"),
        **dict.fromkeys(["2", "t2", "t2 ", "t5"], "loaded"),
        "t1": "foreign_key",
    }
    keys_df = spark.sql(
        f"SELECT transaction_id, customer_id FROM {release.register()}.transactions"
    )
    assert_rows(keys_df, [("t2", 2), ("t2 ", 2), ("t5", None)])


def test_malformed_csv_export_ids_are_reported_as_violations(spark, tmp_path):
    export = _export_with_malformed_ids(spark, tmp_path)
    assert_rows(
        validation.count_all_violations(export).where("violations > 0"),
        [
            ("customer", "customer_id", "primary_key", 1),
            ("customer", "customer_id", "type_domain", 1),
            ("transactions", "transaction_id", "primary_key", 6),
            ("transactions", "customer_id", "foreign_key", 4),
            ("transactions", "customer_id", "type_domain", 4),
        ],
    )


def test_export_file_is_split_into_partitions_unless_it_has_multiline_values(
    spark, tmp_path
):
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert (
            _export_with_malformed_ids(
                spark, tmp_path
            ).transactions.rdd.getNumPartitions()
            > 3
        )
        multiline_name = "Acme\n" * 50
        (tmp_path / "merchant.csv").write_text(
            f'merchant_id,merchant_name\n1,"{multiline_name}"\n'
        )
        assert_rows(read_export(spark, str(tmp_path)).merchant, [("1", multiline_name)])


def test_load_that_duplicates_rows_fails_reconciliation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "unmatched", lambda df, *_, **__: df)
    with pytest.raises(
        ReconciliationError, match="4 distinct rows of customer became 7"
    ):
        load_warehouse(
            _export_with_malformed_ids(spark, tmp_path), str(tmp_path / "warehouse")
        )


def test_incremental_update_writes_only_affected_data_and_is_visible_in_sql(
    spark, tmp_path
):
    initial_scratch_dirs = set(
        Path(shared_folder(spark).removeprefix("file:")).glob("starmart-*")
    )
    release = rebuild.rebuild_warehouse(
        spark, write_history(tmp_path), str(tmp_path / "warehouse")
    )
    table = release.table("transactions")
    txn_fields = {EVENT_TIME_COLUMN: datetime(2020, 2, 1), "amt": 2.5, "is_fraud": 0}
    feed_rows = [{**txn_fields, "feed_no": n, "trans_num": f"t{n}"} for n in (1, 7)]
    feed_df = spark.read.parquet(
        write_table(tmp_path / "feed.parquet", "txn_feed", feed_rows)
    )

    def run_and_collect_ids(operation):
        mtimes_before = _parquet_mtimes(table.path)
        operation()
        query = f"SELECT transaction_id FROM {release.register()}.transactions WHERE amt = 2.5"
        assert mtimes_before.items() <= _parquet_mtimes(table.path).items()
        written_df = spark.read.parquet(
            *map(str, _parquet_mtimes(table.path).keys() - mtimes_before)
        )
        return collect_sorted_rows(
            written_df.select("transaction_id")
        ), collect_sorted_rows(spark.sql(query))

    txn_ids = [("t1",), ("t7",)]
    assert (
        run_and_collect_ids(lambda: incremental.append_transactions(release, feed_df))
        == (txn_ids[1:],) * 2
    )
    assert run_and_collect_ids(table.compact) == ([("t3",), ("t7",)], txn_ids[1:])
    assert run_and_collect_ids(
        lambda: incremental.apply_corrections(release, feed_df)
    ) == (txn_ids[:1], txn_ids)
    assert ["part=202012" in path for path in table.contents().changed] == [True]
    assert run_and_collect_ids(table.compact) == (txn_ids[:1], txn_ids)
    assert (
        set(Path(shared_folder(spark).removeprefix("file:")).glob("starmart-*"))
        == initial_scratch_dirs
    )


def test_transaction_files_are_range_partitioned_by_date(
    spark, sample_dir, tmp_path, many_slices
):
    release = load_warehouse(Dataset(spark, sample_dir).export(), str(tmp_path))
    dated_df = release.table("transactions").read().where("date_id IS NOT NULL")
    by_file = dated_df.groupBy("_metadata.file_path")
    date_ranges = sorted(
        collect_sorted_rows(
            by_file.agg(F.min("date_id"), F.max("date_id")).drop("file_path")
        )
    )
    assert len(date_ranges) >= 8 and all(
        start // 100 == end // 100 for start, end in date_ranges
    )
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))


def test_create_tables_preserves_non_null_counts_of_valid_star(spark, sample_dir):
    with connect(sample_dir) as conn:
        expected = [
            (
                name,
                column,
                *conn.sql(f"SELECT count({column}) FROM wh_{name}").fetchall()[0],
            )
            for name, spec in WAREHOUSE_TABLES.items()
            for column in spec.columns
        ]
    profile_df = steps.create_tables(spark, sample_dir)
    assert_rows(
        profile_df.select("table_name", "column_name", "present_values"), expected
    )


def test_interrupted_rebuild_resumes_and_publishes_atomically(spark, tmp_path):
    history = write_history(tmp_path)
    root = str(tmp_path / "warehouse")
    old_release = rebuild.rebuild_warehouse(spark, history[:1], root)
    stage_mtimes = {}
    for failure_point in [
        "builds/.*/cleaned$",
        "builds/.*/merchant$",
        "(?<!quarantine)/customer/commit",
    ]:
        with pytest.raises(InjectedFailure), stop_after_commit(failure_point):
            rebuild.rebuild_warehouse(spark, history, root)
        assert Warehouse.open(spark, root) == old_release
        assert stage_mtimes.items() <= _parquet_mtimes(f"{root}/builds").items()
        stage_mtimes = _parquet_mtimes(f"{root}/builds")

    new_release = rebuild.rebuild_warehouse(spark, history, root)

    assert _parquet_mtimes(f"{root}/builds") == stage_mtimes
    assert rebuild.rebuild_warehouse(spark, history, root) == new_release != old_release
    assert_rows(rebuild.compute_control_totals(new_release), CONTROL_TOTALS)
    assert_rows(rebuild.compute_control_totals(old_release), CONTROL_TOTALS[1:])
    rejected_df = (
        new_release.quarantine("transactions").read().select("transaction_id", "fault")
    )
    assert_rows(rejected_df, [("t5", "foreign_key"), ("t6", "foreign_key")])


def test_rebuild_that_drops_rows_is_not_published(spark, tmp_path, monkeypatch):
    original_fact_table = rebuild.fact_table
    root = str(tmp_path / "warehouse")
    monkeypatch.setattr(
        rebuild, "fact_table", lambda *tables: original_fact_table(*tables).limit(5)
    )
    with pytest.raises(ReconciliationError, match="6 cleaned"):
        rebuild.rebuild_warehouse(spark, write_history(tmp_path), root)
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, root)
