"""Merge-on-read Parquet tables stored as immutable commit folders.

Each commit is a folder such as `commit=0000000007-append`, published by an atomic rename. Write
cost is proportional to the rows changed, and readers never see a partial commit. A partitioned
table has a folder of commits per day or month, so these guarantees apply per partition, and jobs
list or rewrite only the partitions they need. Concurrent writers are not supported.
"""

from collections.abc import Container, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starmart import storage

_PART_PREFIX = "part="
_COMMIT_PREFIX = "commit="
# Labels of commits that contain a full snapshot of a table or partition.
_SNAPSHOT_LABELS = ("snapshot", "compacted")


class Commit(NamedTuple):
    """A numbered commit folder; `label` is the commit type."""

    number: int
    label: str
    path: str


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List the completed commits under `folder`, oldest first."""
    commits = []
    for name in storage.list_names(spark, folder):
        if name.startswith(_COMMIT_PREFIX):
            number, _, label = name.removeprefix(_COMMIT_PREFIX).partition("-")
            commits.append(Commit(int(number), label, f"{folder}/{name}"))
    return commits


def atomic_commit(
    spark: SparkSession, folder: str, label: str
) -> AbstractContextManager[str]:
    """Yield a staging path that becomes the next commit if the block succeeds."""
    return storage.creating(spark, _commit_path(spark, folder, label))


def _commit_path(
    spark: SparkSession, folder: str, label: str, number: int | None = None
) -> str:
    if number is None:
        number = max(
            (commit.number + 1 for commit in list_commits(spark, folder)), default=0
        )
    return f"{folder}/{_COMMIT_PREFIX}{number:010d}-{label}"


class CommitPaths(NamedTuple):
    """A table's current commit paths. Only `changed` paths need to be merged with `upserts`."""

    settled: list[str]
    changed: list[str]
    upserts: list[str]


@dataclass(frozen=True)
class Table:
    """A table consisting of its latest snapshot and all subsequent appends and upserts.

    `key` is the merge key for upserts. If `schema` is set, a table without commits reads as empty.
    `partition` is an integer SQL expression that must be equal for all versions of a row. Partition
    snapshots are range-partitioned into files by `cluster_by`. Every write returns the committed
    rows. Writes with a `batch_id` are idempotent, so a micro-batch can be retried.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    schema: str | None = None
    partition: str | None = None
    cluster_by: Sequence[str] = ()

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table or, if it is partitioned, only the partitions present in `df`."""
        return self._write(df, "snapshot", batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows. Their keys must never have existed in the table."""
        return self._write(df, "append", batch_id)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        """Insert or update the rows of `df` by key, and delete the `withdrawn` rows."""
        changes = df.withColumn("_live", lit(True))
        if withdrawn is not None:
            tombstones = withdrawn.withColumn("_live", lit(False))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(changes, "upsert", batch_id).where("_live").drop("_live")

    def read(
        self, partitions: Container[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows; later commits do not change the result.

        `partitions` selects the partitions to read. `before` is an exclusive batch ID upper bound.
        """
        unchanged, changed, upserts = self.contents(partitions, before)
        if not (unchanged or changed or self.schema):
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = (
            self.schema
            or self.spark.read.parquet([*unchanged, *changed][0]).schema.toDDL()
        )

        def read_commits(paths: list[str], read_schema: str = schema) -> DataFrame:
            scan = self.spark.read.schema(read_schema).parquet(*paths)
            return scan if paths else scan.limit(0)

        unchanged_df = read_commits(unchanged)
        if not upserts:
            return unchanged_df
        return self.spark.sql(
            self._merge_sql(unchanged_df.columns),
            settled=unchanged_df,
            changed=read_commits(changed),
            upserts=read_commits(upserts, f"{schema}, _live boolean").select(
                "*", "_metadata.file_path"
            ),
        )

    def as_sql(self, commit_paths: CommitPaths) -> str:
        """Build a SQL query that reads `commit_paths`, which must include a non-upsert commit."""
        unchanged, changed, upserts = commit_paths

        def build_subquery(paths: list[str], columns: str = "*") -> str:
            scan = f"SELECT {columns} FROM parquet.`{self.pattern(paths or unchanged or changed)}`"
            return f"({scan})" if paths else f"({scan} LIMIT 0)"

        if not upserts:
            return build_subquery(unchanged)
        return self._merge_sql(self.read().columns).format(
            settled=build_subquery(unchanged),
            changed=build_subquery(changed),
            upserts=build_subquery(upserts, "*, _metadata.file_path"),
        )

    def contents(
        self, partitions: Container[int] | None = None, before: int | None = None
    ) -> CommitPaths:
        """Return the paths of the commits that `read` scans."""
        paths = CommitPaths([], [], [])
        for folder in self._folders(partitions).values():
            commits = _list_current_commits(self.spark, folder, before)
            upsert_paths = [
                commit.path for commit in commits if commit.label == "upsert"
            ]
            base_paths = [commit.path for commit in commits if commit.label != "upsert"]
            (paths.changed if upsert_paths else paths.settled).extend(base_paths)
            paths.upserts.extend(upsert_paths)
        return paths

    def pattern(self, paths: Sequence[str]) -> str:
        """Build a single absolute glob that matches the given commit paths."""
        names = ",".join(path.removeprefix(f"{self.path}/") for path in paths)
        root = storage.qualify_path(self.spark, self.path)
        return f"{root}/{{{names}}}" if len(paths) > 1 else f"{root}/{names}"

    def compact(self) -> list[str]:
        """Compact each partition's commits into one snapshot, and return the snapshot paths.

        A compacted commit reuses the last commit's number to avoid colliding with later batch IDs.
        """
        for partition, folder in self._folders().items():
            commits = _list_current_commits(self.spark, folder)
            if commits and commits[-1].label not in _SNAPSHOT_LABELS:
                df = self.read([partition])
                path = _commit_path(self.spark, folder, "compacted", commits[-1].number)
                _write_commit(
                    df.orderBy(*self.cluster_by) if self.cluster_by else df, path
                )
        if not (snapshot_paths := self.contents().settled):
            raise FileNotFoundError(f"there is no table at {self.path}")
        return snapshot_paths

    def _folders(
        self, partitions: Container[int] | None = None
    ) -> dict[int | None, str]:
        if not self.partition:
            return {None: self.path}
        folders = {
            int(name.removeprefix(_PART_PREFIX)): f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name.startswith(_PART_PREFIX)
        }
        return {
            part: path
            for part, path in folders.items()
            if partitions is None or part in partitions
        }

    def _merge_sql(self, columns: Sequence[str]) -> str:
        select_list = ", ".join(f"`{name}`" for name in columns)
        key = ", ".join(self.key)
        join_condition = " AND ".join(
            f"earlier.{name} <=> later.{name}" for name in self.key
        )
        latest_first = "split_part(file_path, '/', -2) DESC, _live DESC"
        rank = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY {latest_first}) AS _rank"
        )
        return f"""
            SELECT {select_list} FROM {{settled}}
            UNION ALL
            SELECT {select_list} FROM {{changed}} earlier ANTI JOIN {{upserts}} later ON {join_condition}
            UNION ALL
            SELECT {select_list} FROM (SELECT *, {rank} FROM {{upserts}}) WHERE _rank = 1 AND _live
        """

    def _write(self, df: DataFrame, label: str, batch_id: int | None) -> DataFrame:
        if self.partition:
            paths = self._write_partitions(df, label, batch_id)
        else:
            paths = [
                _write_commit(df, _commit_path(self.spark, self.path, label, batch_id))
            ]
        return self.spark.read.schema(df.schema).parquet(*paths)

    def _write_partitions(
        self, df: DataFrame, label: str, batch_id: int | None
    ) -> list[str]:
        """Stage all partitions in one job, then commit each unless it already has this batch."""
        partitioned_df = df.withColumn("part", expr(self.partition))
        if self.cluster_by and label in _SNAPSHOT_LABELS:
            partitioned_df = partitioned_df.orderBy("part", *self.cluster_by)
        else:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        staging_folder = storage.TemporaryFolder(self.spark, self.path, "_draft")
        paths = []
        try:
            staging_path = f"{staging_folder.path}/rows"
            partitioned_df.write.partitionBy("part").parquet(staging_path)
            names = storage.list_names(self.spark, staging_path)
            for name in (name for name in names if name.startswith(_PART_PREFIX)):
                paths.append(
                    _commit_path(self.spark, f"{self.path}/{name}", label, batch_id)
                )
                if not storage.exists(self.spark, paths[-1]):
                    storage.make_folder(self.spark, f"{self.path}/{name}")
                    storage.rename(self.spark, f"{staging_path}/{name}", paths[-1])
        finally:
            staging_folder.remove()
        if not (self.schema or self._folders()):
            # Write an empty file to persist the schema.
            folder = f"{self.path}/{_PART_PREFIX}0"
            _write_commit(
                df.limit(0), _commit_path(self.spark, folder, label, batch_id)
            )
        return paths


def _list_current_commits(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[Commit]:
    commits = [
        c for c in list_commits(spark, folder) if before is None or c.number < before
    ]
    commits.sort(key=lambda commit: (commit.number, commit.label == "compacted"))
    snapshot_indexes = [
        i for i, commit in enumerate(commits) if commit.label in _SNAPSHOT_LABELS
    ]
    return commits[max(snapshot_indexes, default=0) :]


def _write_commit(df: DataFrame, path: str) -> str:
    if storage.exists(df.sparkSession, path):
        # A streaming query commits its state only if the batch is evaluated, so use the noop sink.
        df.write.format("noop").mode("append").save()
    else:
        with storage.creating(df.sparkSession, path) as staging_path:
            df.write.parquet(staging_path)
    return path
