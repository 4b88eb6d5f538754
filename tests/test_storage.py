from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart import scratch, storage
from starmart.session import run_concurrently
from starmart.sources.parquet import read_parquet, write_once, write_parquet
from starmart.sources.tables import Table
from tests.compare import assert_rows, create_df
from tests.faults import InjectedFailure, stop_after_commit

SCHEMA = "id int, note string"


def test_write_parquet_can_overwrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "out")
    write_parquet(write_parquet(spark.range(3), path).where("id > 0"), path)
    assert_rows(spark.read.parquet(path), [(1,), (2,)])


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_parquet(spark.range(1), path)
    with pytest.raises(InterruptedError), storage.replacing(
        spark, path
    ) as staging_path:
        spark.range(5).write.parquet(staging_path)
        raise InterruptedError
    assert_rows(spark.read.parquet(path), [(0,)])


@pytest.mark.parametrize("step", ["/_ready-", "/_replaced-"])
def test_interrupted_swap_is_recovered(spark, tmp_path, step):
    path = str(tmp_path / "out")
    write_parquet(spark.range(1), path)
    with pytest.raises(InjectedFailure), stop_after_commit(step):
        write_parquet(spark.range(5, 6), path)
    assert_rows(read_parquet(spark, path), [(5,)])
    with pytest.raises(InjectedFailure), stop_after_commit(step):
        write_parquet(spark.range(6, 7), path)
    assert_rows(write_parquet(spark.range(7, 8), path), [(7,)])


def test_write_parquet_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_write_once_skips_completed_stage(spark, tmp_path):
    write_once(spark, str(tmp_path / "stage"), lambda: spark.range(1))
    assert_rows(write_once(spark, str(tmp_path / "stage"), pytest.fail), [(0,)])


def test_table_applies_commits_in_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("id",))
    table.replace(create_df(spark, SCHEMA, [(9, "replaced")]))
    table.replace(create_df(spark, SCHEMA, [(1, "old"), (2, "old"), (None, "old")]))
    snapshot_df = table.read()
    table.append(create_df(spark, SCHEMA, [(3, "added"), (4, "added")]))
    table.upsert(create_df(spark, SCHEMA, [(1, "new"), (3, "new"), (None, "new")]))
    deleted_keys_df = create_df(spark, "id int", [(1,), (2,)])
    table.upsert(create_df(spark, SCHEMA, [(1, "newest")]), withdrawn=deleted_keys_df)

    expected = [(1, "newest"), (3, "new"), (4, "added"), (None, "new")]
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(*table.compact()), expected)
    assert_rows(table.read(), expected)
    assert_rows(snapshot_df, [(1, "old"), (2, "old"), (None, "old")])


def test_batch_append_is_idempotent_across_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), schema=SCHEMA)
    assert_rows(table.read(), [])
    for batch_id in (0, 0, 1):
        table.append(create_df(spark, SCHEMA, [(batch_id, "row")]), batch_id)
    table.compact()
    for batch_id in (1, 2):
        table.append(create_df(spark, SCHEMA, [(batch_id, "row")]), batch_id)
    assert_rows(table.read(), [(0, "row"), (1, "row"), (2, "row")])


def test_retry_completes_batch_interrupted_between_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), ("id",), SCHEMA, partition="id div 10")
    table.append(create_df(spark, SCHEMA, [(1, "old"), (11, "old"), (21, "old")]), 0)
    updates_df = create_df(spark, SCHEMA, [(1, "new"), (11, "new")])
    with pytest.raises(InjectedFailure), stop_after_commit("-upsert"):
        table.upsert(updates_df, 1)
    assert_rows(table.read([0, 2], before=1), [(1, "old"), (21, "old")])
    assert_rows(table.upsert(updates_df, 1), [(1, "new"), (11, "new")])
    for df in (table.read(), spark.sql(table.as_sql(table.contents()))):
        assert_rows(df, [(1, "new"), (11, "new"), (21, "old")])


def test_scratch_dir_is_created_in_shared_dir_and_removed_on_scope_exit(spark):
    unscoped_dir = scratch.scratch_folder(spark, "test")
    with scratch.scratch_scope():
        [scoped_dir] = run_concurrently(
            spark, lambda name: scratch.scratch_folder(spark, name), ["test"]
        )
        assert Path(scoped_dir).parent == Path(scratch.shared_folder(spark))
    assert storage.exists(spark, unscoped_dir) and not storage.exists(spark, scoped_dir)


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
