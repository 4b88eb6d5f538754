"""Load a star schema into the warehouse: four typed tables with enforced constraints.

A warehouse directory contains numbered releases. A full load writes a new release to a staging
path and publishes it with a single rename, so readers never see tables from different loads.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart import storage
from starmart.errors import ReconciliationError
from starmart.functions.numbers import sum_money
from starmart.model import (
    DIMENSION_TABLES,
    TRANSACTIONS_TABLE,
    WAREHOUSE_TABLES,
    StarSchema,
)
from starmart.operators import constraints
from starmart.operators.constraints import TableSpec
from starmart.operators.joins import lookup, unmatched
from starmart.operators.reshape import union_all
from starmart.scratch import scratch_scope, stage_and_count
from starmart.session import run_concurrently
from starmart.sources.tables import Table, list_commits, atomic_commit


@dataclass(frozen=True)
class Warehouse:
    """A single warehouse release: the four tables and their quarantined rows."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the latest release. The instance stays pinned to it if a newer one is published."""
        releases = list_commits(spark, root)
        if not releases:
            raise FileNotFoundError(f"no warehouse has been published at {root}")
        return cls(spark, releases[-1].path)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, root: str, **tables: DataFrame
    ) -> "Warehouse":
        """Publish tables without validation. They must already satisfy the constraints."""
        with atomic_commit(spark, root, "copy") as staging_path:
            release = cls(spark, staging_path)
            run_concurrently(
                spark, lambda name: release.table(name).replace(tables[name]), tables
            )
        return cls.open(spark, root)

    def table(self, name: str) -> Table:
        """Return the named table: date, customer, merchant or transactions."""
        spec = WAREHOUSE_TABLES[name]
        path = f"{self.path}/{name}"
        return Table(
            self.spark, path, (spec.key,), None, spec.partition, spec.cluster_by
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for `name`: rejected rows as received, with their `fault`."""
        return Table(self.spark, f"{self.path}/quarantine/{name}")

    def star(self) -> StarSchema:
        """Read the current contents of the four tables."""
        # Updates write dimensions first, so read them last to preserve referential integrity.
        return StarSchema(
            **{name: self.table(name).read() for name in reversed(WAREHOUSE_TABLES)}
        )

    def outcomes(self) -> DataFrame:
        """Return the key and outcome (`loaded` or the rejection reason) of every row."""

        def get_table_outcomes(spec: TableSpec) -> DataFrame:
            loaded = self.table(spec.name).read().withColumn("fault", lit("loaded"))
            return union_all(
                df.selectExpr(
                    f"'{spec.name}' AS table_name",
                    f"string({spec.key}) AS row_key",
                    "fault AS outcome",
                )
                for df in (loaded, self.quarantine(spec.name).read())
            )

        return union_all(
            run_concurrently(self.spark, get_table_outcomes, WAREHOUSE_TABLES.values())
        )

    def register(self, prefix: str = "starmart") -> str:
        """Register the tables in the SQL catalog and return the database name.

        No data is written: each table is registered as an external table over its current
        directories, or as a view if it has uncompacted upserts. Each snapshot of each release gets
        its own database, so a query never mixes versions.
        """
        root = storage.qualify_path(self.spark, self.path)
        contents = {
            name: self.table(name).contents() for name in reversed(WAREHOUSE_TABLES)
        }
        database = (
            f"{prefix}_{hashlib.sha256(f'{root} {contents}'.encode()).hexdigest()[:12]}"
        )
        database_path = f"{root}/catalog/{database}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{home}}",
            home=database_path,
        )

        def register_table(spec: TableSpec) -> None:
            table = self.table(spec.name)
            name = f"IF NOT EXISTS {database}.{spec.name}"
            if contents[spec.name].upserts:
                self.spark.sql(
                    f"CREATE VIEW {name} AS {table.as_sql(contents[spec.name])}"
                )
                return
            # A release from `copy_of` may store ids as BIGINT where a narrower type is declared.
            bigint_columns = {
                name for name, dtype in table.read().dtypes if dtype == "bigint"
            }
            fields = [
                replace(f, sql_type="BIGINT") if f.name in bigint_columns else f
                for f in spec.fields
            ]
            self.spark.sql(
                f"CREATE TABLE {name} ({', '.join(field.spark_ddl for field in fields)})"
                " USING parquet OPTIONS (path {location})",
                location=table.pattern(contents[spec.name].settled),
            )

        run_concurrently(self.spark, register_table, WAREHOUSE_TABLES.values())
        return database


class TableLoadResult(NamedTuple):
    """A loaded table's rows, with its loaded and quarantined row counts read back from storage."""

    rows: DataFrame
    loaded: int
    rejected: int


def load_warehouse(star: StarSchema, root: str) -> Warehouse:
    """Validate a star schema and publish it as a new release, quarantining invalid rows."""
    spark = star.transactions.sparkSession
    with atomic_commit(spark, root, "load") as staging_path:
        load_release(star, Warehouse(spark, staging_path))
    return Warehouse.open(spark, root)


@scratch_scope()
def load_release(
    star: StarSchema,
    release: Warehouse,
    *,
    from_build: bool = False,
    sizes: Mapping[str, int] | None = None,
) -> TableLoadResult:
    """Validate every row, then write invalid rows to quarantine and valid rows to their table.

    Identical rows are deduplicated, and conflicting rows that share a key are all rejected.
    Dimensions load first, and a transaction that references a rejected member is also rejected.
    Raises `ReconciliationError` unless every row is either loaded or rejected. With `from_build`,
    `star` is assumed to be materialized with unique keys, so staging and duplicate checks are
    skipped, as is the input count if `sizes` provides each table's row count.
    Returns the load result for the transactions table.
    """

    def load_table(spec: TableSpec, parents: dict[str, DataFrame]) -> TableLoadResult:
        source = constraints.align_columns(getattr(star, spec.name), spec)
        if from_build:
            input_count = sizes[spec.name] if sizes else source.count()
        else:
            source, input_count = stage_and_count(source.distinct())
        flagged = constraints.flag_invalid_values(source, spec)
        if not from_build:
            flagged = constraints.flag_duplicate_keys(flagged, spec)
        invalid = constraints.flag_orphans(flagged, spec, parents).where(
            "fault IS NOT NULL"
        )
        rejected = release.quarantine(spec.name).replace(invalid)
        # Valid rows have unique keys, so an anti join on the rejected keys selects exactly those rows.
        rejected_keys = rejected.select(spec.key).distinct()
        valid = unmatched(source, rejected_keys, [spec.key], match_nulls=True)
        loaded = release.table(spec.name).replace(constraints.cast_columns(valid, spec))
        outcomes = union_all([loaded.select(), rejected.select("fault")])
        written_count, rejected_count = outcomes.agg(count("*"), count("fault")).first()
        if written_count != input_count:
            raise ReconciliationError(
                f"{input_count} distinct rows of {spec.name} became {written_count}"
            )
        return TableLoadResult(loaded, written_count - rejected_count, rejected_count)

    dimensions = run_concurrently(
        release.spark,
        lambda spec: (spec.name, load_table(spec, {}).rows),
        DIMENSION_TABLES,
    )
    return load_table(TRANSACTIONS_TABLE, dict(dimensions))


def compute_rejection_impact(release: Warehouse) -> DataFrame:
    """Return the count and total amount of rejected transactions per missing dimension member.

    `fault` is the member's rejection reason, or `absent` if it was not in the source. A transaction
    with two missing members counts under both. Fix the members with the most transactions first.
    """
    orphans = release.quarantine("transactions").read().where("fault = 'foreign_key'")
    orphans = constraints.cast_columns(orphans.drop("fault"), TRANSACTIONS_TABLE)

    def compute_dimension_impact(id_column: str, name: str) -> DataFrame:
        rejected_totals = orphans.groupBy(
            col(id_column).cast("bigint").alias("member_id")
        ).agg(count("*").alias("transactions"), sum_money("amt").alias("total_amt"))
        missing_members = unmatched(
            rejected_totals.dropna(),
            release.table(name).read(),
            {"member_id": id_column},
        )
        rejection_reasons = (
            release.quarantine(name)
            .read()
            .groupBy(col(id_column).try_cast("bigint").alias("member_id"))
            .agg(F.min("fault").alias("fault"))
        )
        with_reasons = lookup(missing_members, rejection_reasons, ["member_id"]).fillna(
            {"fault": "absent"}
        )
        return with_reasons.select(lit(name).alias("dimension"), "*")

    return union_all(
        compute_dimension_impact(*foreign_key)
        for foreign_key in TRANSACTIONS_TABLE.foreign_keys.items()
    )
