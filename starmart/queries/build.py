"""Queries that build the cleaned table, star schema and warehouse from the history files."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import (
    CUSTOMERS,
    INPUT_ORDER,
    MERCHANTS,
    EVENT_TIME_COLUMN,
    TRANSACTION_COLUMNS,
)
from starmart.operators.dimensions import build_calendar
from starmart.operators.reshape import select_columns
from starmart.plans import (
    cleaning,
    masking,
    rebuild,
    reports,
    standardizing,
    star,
    star_diff,
    warehouse,
)
from starmart.queries.dataset import HISTORY_TABLES, Dataset
from starmart.scratch import scratch_folder, stage
from starmart.session import run_concurrently


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to the first row per transaction, then save and return it."""
    output_path = f"{scratch_folder(spark, 'clean')}/cleaned"
    cleaned_df = cleaning.clean_history(
        spark, Dataset(spark, data_dir).history_paths(), output_path
    )
    return select_columns(cleaned_df, TRANSACTION_COLUMNS)


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct spelling variants and typos, save the table with a change log, and return it."""
    output_path = f"{scratch_folder(spark, 'clean')}/standardized"
    standardized_df = standardizing.standardize(
        stage(Dataset(spark, data_dir).cleaned()), output_path
    )
    keyed_df = MERCHANTS.attach_id(
        standardized_df, stage(MERCHANTS.build(standardized_df, INPUT_ORDER))
    )
    standardized_columns = standardizing.SPELLING_VARIANT_COLUMNS
    return select_columns(
        keyed_df, ["trans_num", *standardized_columns, "changed_columns", "merchant_id"]
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the full years spanned by the cleaned transactions."""
    return build_calendar(Dataset(spark, data_dir).cleaned(), EVENT_TIME_COLUMN)


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension, with one ID per (merchant, category) in first-seen order."""
    return MERCHANTS.build(Dataset(spark, data_dir).cleaned(), INPUT_ORDER)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each card's first row, with IDs in first-seen order."""
    return CUSTOMERS.build(Dataset(spark, data_dir).cleaned(), INPUT_ORDER)


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with a date key, time of day, and customer and merchant keys."""
    return star.build_minimal_star(Dataset(spark, data_dir).cleaned()).transactions


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as CSV and return the exported facts joined to their dimensions."""
    scratch_dir = scratch_folder(spark, "export")
    cleaning.clean_history(
        spark, Dataset(spark, data_dir).history_paths(), f"{scratch_dir}/cleaned"
    )
    exported_star = star.export_star(
        spark, f"{scratch_dir}/cleaned", f"{scratch_dir}/star"
    )
    customer_columns = ["cc_num", "last", "dob", "street"]
    merchant_columns = ["merchant_name", "category"]
    joined_df = star.with_dimensions(
        exported_star.transactions,
        exported_star,
        date=["full_date"],
        customer=customer_columns,
        merchant=merchant_columns,
    )
    fact_columns = [
        "trans_num",
        "customer_id",
        "merchant_id",
        "full_date",
        "trans_time",
        "amt",
        "is_fraud",
    ]
    return select_columns(
        joined_df, [*fact_columns, *customer_columns, *merchant_columns]
    )


def export_masked_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse with PII masked and return its customers with their totals."""
    output_path = f"{scratch_folder(spark, 'export')}/masked"
    masked_star = masking.export_masked(
        Dataset(spark, data_dir).warehouse(), output_path
    )
    return reports.with_customer_totals(masked_star)


def diff_star_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff star builds without and with the newer history file, distinguishing re-keyed rows."""
    scratch_dir = scratch_folder(spark, "builds")
    history_dfs = Dataset(spark, data_dir).tables(*HISTORY_TABLES)
    inputs_by_path = {
        f"{scratch_dir}/old": history_dfs[1:],
        f"{scratch_dir}/new": history_dfs,
    }

    def build_and_save_star(path: str) -> None:
        star.save_star(
            stage(cleaning.clean(cleaning.combine(inputs_by_path[path]))), path
        )

    run_concurrently(spark, build_and_save_star, inputs_by_path)
    diff_df = star_diff.diff_builds(
        spark, *inputs_by_path, f"{scratch_dir}/differences"
    )
    return diff_df.drop("old_values", "new_values")


def reconcile_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw counts and amounts per category against the facts plus dropped duplicates."""
    combined_df = Dataset(spark, data_dir).combined()
    return star.reconcile(
        combined_df, star.build_minimal_star(cleaning.clean(combined_df))
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unvalidated export with constraints enforced and return each row's outcome."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    loaded_warehouse = warehouse.load_warehouse(
        Dataset(spark, data_dir).export(), warehouse_dir
    )
    loaded_warehouse.register()
    return loaded_warehouse.outcomes()


def rejection_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and count the rejected transactions per missing dimension member."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    loaded_warehouse = warehouse.load_warehouse(
        Dataset(spark, data_dir).export(), warehouse_dir
    )
    return warehouse.compute_rejection_impact(loaded_warehouse)


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the history files and return its control totals."""
    input_paths = Dataset(spark, data_dir).history_paths()
    warehouse_dir = scratch_folder(spark, "warehouse")
    return rebuild.compute_control_totals(
        rebuild.rebuild_warehouse(spark, input_paths, warehouse_dir)
    )
