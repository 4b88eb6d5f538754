"""End-to-end pipeline from raw history files to a validated, published warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from starmart.errors import ReconciliationError
from starmart.model import (
    CUSTOMERS,
    INPUT_ORDER,
    MERCHANTS,
    EVENT_TIME_COLUMN,
    StarSchema,
)
from starmart.operators.dimensions import build_calendar_between, year_range_aggregates
from starmart.operators.reshape import union_all
from starmart.plans.cleaning import CsvOptions, clean, read_history
from starmart.plans.star import fact_table
from starmart.plans.warehouse import TableLoadResult, Warehouse, load_release
from starmart.scratch import scratch_scope
from starmart.session import run_concurrently
from starmart.sources.parquet import write_once_with_metrics
from starmart.sources.tables import list_commits, atomic_commit


@scratch_scope()
def rebuild_warehouse(
    spark: SparkSession,
    input_paths: Sequence[str],
    root: str,
    csv: CsvOptions = CsvOptions(),
) -> Warehouse:
    """Clean the history, build the star schema and publish it as the warehouse's next release.

    Stage outputs are saved under `root/builds`, in a directory named after the input fingerprint.
    A restart therefore reuses completed stages, while changed input triggers a new build.
    """
    fingerprint = _fingerprint_inputs(spark, input_paths, csv)
    releases = list_commits(spark, root)
    if not releases or releases[-1].label != fingerprint:
        build_path = f"{root}/builds/{fingerprint}"
        cleaned, metrics = write_once_with_metrics(
            spark,
            f"{build_path}/cleaned",
            lambda: clean(read_history(spark, input_paths, csv)),
            _row_count(),
            *year_range_aggregates(EVENT_TIME_COLUMN),
        )
        star, row_counts = _materialize_star(cleaned, metrics, build_path)
        with atomic_commit(spark, root, fingerprint) as staging_path:
            load_result = load_release(
                star, Warehouse(spark, staging_path), from_build=True, sizes=row_counts
            )
            _reconcile_row_counts(metrics["rows"], load_result)
    return Warehouse.open(spark, root)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute totals per year, quarter and category, as seen by a SQL client of the warehouse."""
    database = warehouse.register()
    return warehouse.spark.sql(f"""
        SELECT int(year) AS year, string(quarter) AS quarter, string(category) AS category,
               count(*) AS transactions,
               count(DISTINCT customer_id) AS customers,
               count_if(is_fraud) AS fraud_transactions,
               sum(amt) AS total_amt
        FROM {database}.transactions
        JOIN {database}.date USING (date_id)
        JOIN {database}.merchant USING (merchant_id)
        GROUP BY ALL
        """)


def _fingerprint_inputs(
    spark: SparkSession, paths: Sequence[str], csv: CsvOptions
) -> str:
    """Hash the input files' order, paths, sizes and modification times, plus the CSV options."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_hashes_df = union_all(
        reader.load(path).selectExpr(
            f"xxhash64({index}, path, length, modificationTime) AS state"
        )
        for index, path in enumerate(paths)
    )
    return file_hashes_df.select(
        F.hex(xxhash64(bit_xor("state"), lit(repr(csv))))
    ).first()[0]


def _materialize_star(
    cleaned: DataFrame, year_range: Mapping[str, int | None], build_path: str
) -> tuple[StarSchema, dict[str, int]]:
    """Materialize the four star schema tables and return them with their row counts."""
    spark, row_counts = cleaned.sparkSession, {}

    def materialize_table(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        table_df, metrics = write_once_with_metrics(
            spark, f"{build_path}/{name}", builder, _row_count()
        )
        row_counts[name] = metrics["rows"]
        return table_df

    builders = {
        "date": lambda: build_calendar_between(
            spark, year_range["first_year"], year_range["last_year"]
        ),
        "customer": lambda: CUSTOMERS.build(cleaned, INPUT_ORDER),
        "merchant": lambda: MERCHANTS.build(cleaned, INPUT_ORDER),
    }
    date_df, customer_df, merchant_df = run_concurrently(
        spark, lambda name: materialize_table(name, builders[name]), builders
    )
    transactions_df = materialize_table(
        "transactions", lambda: fact_table(cleaned, customer_df, merchant_df)
    )
    return StarSchema(date_df, customer_df, merchant_df, transactions_df), row_counts


def _row_count() -> Column:
    return count("*").alias("rows")


def _reconcile_row_counts(expected_count: int, load_result: TableLoadResult) -> None:
    _, loaded_count, rejected_count = load_result
    if loaded_count + rejected_count != expected_count:
        raise ReconciliationError(
            f"{expected_count} cleaned transactions became {loaded_count} loaded and {rejected_count} rejected ones"
        )
