"""Readers for the tables in a data directory, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from starmart.functions.columns import ColumnOrName
from starmart.model import INPUT_ORDER, StarSchema
from starmart.plans.cleaning import clean, combine
from starmart.session import run_concurrently

# The history files, in input order.
HISTORY_TABLES = ("txn_test", "txn_train")


def source_name(source_index: ColumnOrName = "_source") -> Column:
    """Map a source index to the name of its history file."""
    return get(lit(list(HISTORY_TABLES)), source_index)


@dataclass(frozen=True)
class Dataset:
    """Reader for the history, feed, CSV lines, production warehouse (wh_) and export (export_)."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""
        return self.spark.read.parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple tables concurrently."""
        return run_concurrently(self.spark, self.table, names)

    def history_paths(self) -> list[str]:
        """Return the history file paths in input order."""
        return [self.path(name) for name in HISTORY_TABLES]

    def combined(self) -> DataFrame:
        """Return the union of the history files, including the input-order columns."""
        return combine(self.tables(*HISTORY_TABLES))

    def raw(self) -> DataFrame:
        """Return the union of the history files, without the input-order columns."""
        return self.combined().drop(*INPUT_ORDER)

    def cleaned(self) -> DataFrame:
        """Return the first history row per transaction, including the input-order columns."""
        return clean(self.combined())

    def warehouse(self, *dimensions: str) -> StarSchema:
        """Read the production fact table and the given dimensions (all by default)."""
        table_names = (
            (*dimensions, "transactions") if dimensions else StarSchema._fields
        )
        return StarSchema(
            **dict(
                zip(table_names, self.tables(*[f"wh_{name}" for name in table_names]))
            )
        )

    def export(self) -> StarSchema:
        """Read the unvalidated star schema export."""
        return StarSchema(
            *self.tables(*[f"export_{name}" for name in StarSchema._fields])
        )
