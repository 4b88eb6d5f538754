"""Reporting queries on the production warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import reports, segments, summaries
from starmart.queries.dataset import Dataset
from starmart.scratch import scratch_folder


def fraud_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and fraud by month, quarter and year, with a grand total."""
    return reports.calendar_rollup(Dataset(spark, data_dir).warehouse("date"))


def state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend, fraud and customers by state and category, with all subtotals."""
    return reports.state_category_cube(
        Dataset(spark, data_dir).warehouse("customer", "merchant")
    )


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud by weekday and hour."""
    return reports.by_weekday_and_hour(Dataset(spark, data_dir).warehouse("date"))


def fraud_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend and fraud by cardholder gender and ten-year age bucket."""
    return reports.by_age_and_gender(
        Dataset(spark, data_dir).warehouse("date", "customer")
    )


def fraud_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much fraud an amount threshold at each decile would detect."""
    return reports.by_amount_decile(Dataset(spark, data_dir).table("wh_transactions"))


def fraud_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and fraud on a one-degree grid, smoothing the rate over adjacent cells."""
    return reports.location_grid(Dataset(spark, data_dir).table("wh_transactions"))


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants by fraud loss in each category."""
    return reports.top_fraud_merchants(Dataset(spark, data_dir).warehouse("merchant"))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, rolling seven-day fraud rate and year-to-date losses per calendar day."""
    return reports.daily_trend(Dataset(spark, data_dir).warehouse("date"))


def weekly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per category and ISO week, with the week-over-week change."""
    return reports.weekly_category_spend(
        Dataset(spark, data_dir).warehouse("date", "merchant")
    )


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's activity, spend, fraud and top category."""
    return reports.customer_summary(Dataset(spark, data_dir).warehouse())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, value and diversity."""
    return segments.segment_customers(Dataset(spark, data_dir).table("wh_transactions"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per category and period from stored monthly sketches."""
    sketches_path = f"{scratch_folder(spark, 'sketches')}/months"
    star = Dataset(spark, data_dir).warehouse("date", "merchant")
    return summaries.estimate_active_customers(
        summaries.store_customer_sketches(star, sketches_path)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category for legitimate and for fraudulent transactions."""
    return reports.amount_percentiles(Dataset(spark, data_dir).warehouse("merchant"))
