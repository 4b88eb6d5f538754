"""Build the star schema from the cleaned table: date, customer, merchant and transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart import storage
from starmart.errors import ReconciliationError
from starmart.functions.columns import alias_columns
from starmart.functions.dates import date_key, time_of_day, date_key_to_year
from starmart.functions.numbers import to_money, sum_money, total
from starmart.model import (
    CUSTOMERS,
    CARDHOLDER_COLUMNS,
    INPUT_ORDER,
    MEASURE_COLUMNS,
    MERCHANTS,
    EVENT_TIME_COLUMN,
    TRANSACTION_TYPES,
    TRANSACTIONS_TABLE,
    StarSchema,
)
from starmart.operators.dimensions import (
    Dimension,
    build_calendar,
    build_calendar_between,
)
from starmart.operators.joins import lookup
from starmart.operators.ordering import get_dropped_duplicates
from starmart.operators.reshape import select_columns, union_all
from starmart.scratch import checkpoint, scratch_scope, stage
from starmart.session import run_concurrently
from starmart.sources.csv_files import (
    has_line_breaks,
    is_csv_path,
    read_csv,
    read_written_csv,
    write_csv,
)
from starmart.sources.parquet import read_parquet, write_parquet

FACT_COLUMNS = (
    "trans_num",
    *TRANSACTIONS_TABLE.foreign_keys,
    "trans_time",
    *MEASURE_COLUMNS,
)
FACT_INPUTS = (
    "trans_num",
    EVENT_TIME_COLUMN,
    *CUSTOMERS.keys,
    *MERCHANTS.keys,
    *MEASURE_COLUMNS,
)

_BUILD_TYPES = {
    **TRANSACTION_TYPES,
    **dict.fromkeys(("customer_id", "merchant_id"), "bigint"),
    **dict.fromkeys(("date_id", "year", "month", "week", "day"), "int"),
    "full_date": "date",
}


def split_time(rows: DataFrame) -> DataFrame:
    """Derive `date_id` and `trans_time` from the event time; both are null if it is null."""
    return rows.withColumns(
        {
            "date_id": date_key(EVENT_TIME_COLUMN),
            "trans_time": time_of_day(EVENT_TIME_COLUMN),
        }
    )


def attach_ids(rows: DataFrame, customer: DataFrame, merchant: DataFrame) -> DataFrame:
    """Add the customer and merchant surrogate keys to each transaction."""
    return CUSTOMERS.attach_id(MERCHANTS.attach_id(rows, merchant), customer)


def with_customer(cleaned: DataFrame) -> DataFrame:
    """Join each transaction's cardholder attributes (_x) to its customer id and attributes (_y)."""
    projected = stage(
        select_columns(
            cleaned, ["trans_num", "cc_num", *CARDHOLDER_COLUMNS, *INPUT_ORDER]
        )
    )
    joined = lookup(
        projected,
        stage(CUSTOMERS.build(projected, INPUT_ORDER)),
        ["cc_num"],
        match_nulls=True,
    )
    attribute_columns = [
        name + suffix for suffix in ("_x", "_y") for name in CARDHOLDER_COLUMNS
    ]
    return select_columns(
        joined, ["trans_num", "cc_num", "customer_id", *attribute_columns]
    )


def fact_table(
    cleaned: DataFrame, customer: DataFrame, merchant: DataFrame
) -> DataFrame:
    """Return one row per transaction, with surrogate keys in place of natural keys."""
    with_ids = attach_ids(select_columns(cleaned, FACT_INPUTS), customer, merchant)
    return select_columns(split_time(with_ids), FACT_COLUMNS)


def build_star(
    cleaned: DataFrame,
    customer_dimension: Dimension = CUSTOMERS,
    folder: str | None = None,
) -> StarSchema:
    """Build all four tables. `cleaned` is scanned several times, so it should be materialized.

    The customer and merchant dimensions are written to `folder` if given, and staged otherwise.
    This gives Spark accurate size statistics, so it avoids shuffling the transactions as long as
    a dimension is small enough to broadcast.
    """
    dimensions = {"customer": customer_dimension, "merchant": MERCHANTS}

    def materialize_dimension(name: str) -> DataFrame:
        dimension = dimensions[name].build(cleaned, INPUT_ORDER)
        return (
            write_parquet(dimension, f"{folder}/{name}") if folder else stage(dimension)
        )

    customer, merchant = run_concurrently(
        cleaned.sparkSession, materialize_dimension, dimensions
    )
    return StarSchema(
        build_calendar(cleaned, EVENT_TIME_COLUMN),
        customer,
        merchant,
        fact_table(cleaned, customer, merchant),
    )


def build_minimal_star(cleaned: DataFrame) -> StarSchema:
    """Build a star schema with no customer attributes. `cleaned` need not be materialized."""
    projected = stage(select_columns(cleaned, [*FACT_INPUTS, *INPUT_ORDER]))
    return build_star(projected, CUSTOMERS.keys_only())


@scratch_scope()
def save_star(cleaned: DataFrame, output_path: str) -> None:
    """Build the star schema and write it as four Parquet directories, replacing existing output.

    The date dimension's year range is observed during the fact table write to avoid an extra scan.
    """
    spark = cleaned.sparkSession
    year_range = Observation()
    first_year = date_key_to_year(F.min("date_id"))
    last_year = date_key_to_year(F.max("date_id"))
    with storage.replacing(spark, output_path) as staging_path:
        facts = build_star(cleaned, folder=staging_path).transactions
        facts = facts.observe(
            year_range, first_year.alias("first_year"), last_year.alias("last_year")
        )
        facts.write.parquet(f"{staging_path}/transactions")
        build_calendar_between(spark, **year_range.get).write.parquet(
            f"{staging_path}/date"
        )


@scratch_scope()
def export_star(spark: SparkSession, cleaned_path: str, output_path: str) -> StarSchema:
    """Export a cleaned table's star schema as four CSV directories and read them back."""
    return write_export(build_star(read_parquet(spark, cleaned_path)), output_path)


def write_export(star: StarSchema, output_path: str) -> StarSchema:
    """Write four CSV directories, replacing any previous export as a unit, and read them back."""
    spark = star.transactions.sparkSession
    tables = star._asdict()
    with storage.replacing(spark, output_path) as staging_path:
        run_concurrently(
            spark,
            lambda name: write_csv(tables[name], f"{staging_path}/{name}"),
            tables,
        )
    return StarSchema(
        *[
            read_written_csv(spark, f"{output_path}/{name}", table.schema.toDDL())
            for name, table in tables.items()
        ]
    )


def read_export(
    spark: SparkSession, folder: str, *, multiline: bool | None = None
) -> StarSchema:
    """Read a CSV export from any producer (`<table>` or `<table>.csv`) as unvalidated strings.

    Files are split across tasks unless values contain line breaks. If `multiline` is None, each
    table is scanned to detect them.
    """
    entries = storage.list_names(spark, storage.finish_swap(spark, folder))

    def read_table(name: str) -> DataFrame:
        path = f"{folder}/{name if name in entries else name + '.csv'}"
        is_multiline = has_line_breaks(spark, path) if multiline is None else multiline
        return read_csv(spark, path, infer=False, multiline=is_multiline)

    return StarSchema(*run_concurrently(spark, read_table, StarSchema._fields))


def read_build(spark: SparkSession, folder: str) -> StarSchema:
    """Read a star schema from Parquet or CSV, casting CSV columns to the types a build produces."""
    if not is_csv_path(spark, f"{storage.finish_swap(spark, folder)}/transactions*"):
        return StarSchema(
            *[spark.read.parquet(f"{folder}/{name}") for name in StarSchema._fields]
        )
    return StarSchema(
        *[
            table.select(
                [col(c).cast(_BUILD_TYPES.get(c, "string")) for c in table.columns]
            )
            for table in read_export(spark, folder)
        ]
    )


def with_dimensions(
    rows: DataFrame, star: StarSchema, **attributes: Sequence[str]
) -> DataFrame:
    """Left join dimension attributes, e.g. `date=["year"]`. Null or unmatched ids yield nulls."""
    for id_column, name in TRANSACTIONS_TABLE.foreign_keys.items():
        if name in attributes:
            dimension = getattr(star, name).select(id_column, *attributes[name])
            rows = lookup(rows, dimension, [id_column])
    return rows


def reconcile(combined: DataFrame, star: StarSchema) -> DataFrame:
    """Reconcile row counts and amounts per category: raw must equal dropped duplicates plus facts.

    Raises `ReconciliationError` if a category does not balance.
    """
    raw = combined.select("trans_num", "category", "amt", *INPUT_ORDER)
    sources = {
        "raw": raw,
        "dropped": get_dropped_duplicates(raw, ["trans_num"], INPUT_ORDER),
        "star": with_dimensions(star.transactions, star, merchant=["category"]),
    }
    unioned = union_all(
        df.select(
            "category",
            lit(1).alias(f"{source}_rows"),
            to_money("amt").alias(f"{source}_amt"),
        )
        for source, df in sources.items()
    )
    aggs = {}
    for source in sources:
        aggs[f"{source}_rows"] = total(f"{source}_rows")
        aggs[f"{source}_amt"] = sum_money(f"{source}_amt")
    category_totals = checkpoint(unioned.groupBy("category").agg(*alias_columns(aggs)))

    mismatches = category_totals.where(
        "raw_rows != dropped_rows + star_rows OR raw_amt != dropped_amt + star_amt"
    )
    if example := mismatches.first():
        raise ReconciliationError(
            f"{mismatches.count()} categories do not balance, for example {example.asDict()}"
        )
    return category_totals
