"""Validate a star schema export against the warehouse constraints before it is loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    expr,
    greatest,
    lit,
    when,
)

from starmart.functions.columns import concat_matching_names
from starmart.functions.dates import calendar_attributes, date_key, date_key_to_date
from starmart.model import DATE_TABLE, TRANSACTIONS_TABLE, WAREHOUSE_TABLES, StarSchema
from starmart.operators import constraints
from starmart.operators.constraints import VALUE_RULES, TableSpec
from starmart.operators.dimensions import generate_dates, get_year_range
from starmart.operators.joins import lookup, unmatched
from starmart.operators.reshape import union_all
from starmart.scratch import stage


def count_all_violations(star: StarSchema) -> DataFrame:
    """Count the violations of every constraint: table_name, column_name, rule, violations."""
    return union_all(
        [
            count_primary_key_violations(star),
            count_foreign_key_violations(star),
            count_value_violations(star),
        ]
    )


def count_primary_key_violations(star: StarSchema) -> DataFrame:
    """Count each table's rows whose primary key is null or duplicates an earlier row's."""
    return union_all(
        constraints.count_key_violations(*table) for table in _align_tables(star)
    )


def count_foreign_key_violations(star: StarSchema) -> DataFrame:
    """Count the transactions that reference a missing customer, merchant or date."""
    return constraints.count_orphans(
        star.transactions, TRANSACTIONS_TABLE, star._asdict()
    )


def count_value_violations(
    star: StarSchema, rules: Sequence[str] = VALUE_RULES
) -> DataFrame:
    """Count the values that are missing, too long or invalid for their data type."""
    return union_all(
        constraints.count_value_violations(*table, rules)
        for table in _align_tables(star)
    )


def find_unmatched_keys(star: StarSchema) -> DataFrame:
    """List the keys found only in the fact table (orphan) or only in a dimension (unused)."""
    key_usage = constraints.count_key_usage(
        star.transactions, TRANSACTIONS_TABLE, star._asdict()
    )
    dimension_labels = [
        when(col("column_name") == column, name)
        for column, name in TRANSACTIONS_TABLE.foreign_keys.items()
    ]
    return key_usage.where("parent_rows = 0 OR child_rows = 0").select(
        coalesce(*dimension_labels).alias("dimension"),
        col("value").alias("member_id"),
        expr("IF(parent_rows = 0, 'orphan', 'unused')").alias("problem"),
        greatest("parent_rows", "child_rows").alias("row_count"),
    )


def find_calendar_errors(star: StarSchema) -> DataFrame:
    """List the calendar dates that are missing (absent) or have incorrect attributes (wrong).

    The date dimension must cover each year it spans in full, plus every transaction date.
    `wrong_columns` lists the attributes inconsistent with `full_date`, which no declared constraint
    catches, and `transactions` counts the transactions on that date. Rows without a parseable date
    are left to the other checks.
    """
    calendar = constraints.conform_to_schema(star.date, DATE_TABLE).where(
        "full_date IS NOT NULL"
    )
    mismatch_conditions = {
        name: ~equal_null(name, expected)
        for name, expected in calendar_attributes("full_date").items()
    }
    checked = calendar.select(
        "full_date",
        lit("wrong").alias("problem"),
        concat_matching_names(mismatch_conditions).alias("wrong_columns"),
    )
    grouped_by_date = star.transactions.groupBy(
        col("date_id").try_cast("int").alias("date_id")
    )
    daily_counts = stage(grouped_by_date.agg(count("*").alias("transactions")))
    transaction_dates = daily_counts.select(
        date_key_to_date("date_id").alias("full_date")
    ).dropna()
    expected = (
        generate_dates(get_year_range(calendar, "full_date"))
        .union(transaction_dates)
        .distinct()
    )
    missing_dates = unmatched(expected, calendar, ["full_date"])
    inconsistent_dates = checked.where("wrong_columns != ''").distinct()
    errors = union_all(
        [inconsistent_dates, missing_dates.withColumn("problem", lit("absent"))]
    )
    errors_with_counts = lookup(
        errors.withColumn("date_id", date_key("full_date")), daily_counts, ["date_id"]
    )
    return errors_with_counts.drop("date_id").fillna({"transactions": 0})


def _align_tables(star: StarSchema) -> list[tuple[DataFrame, TableSpec]]:
    return [
        (constraints.align_columns(getattr(star, name), spec), spec)
        for name, spec in WAREHOUSE_TABLES.items()
    ]
