"""Spend and fraud reports over a loaded star schema.

Reports that need only one id pre-aggregate transactions by that id before joining its dimension.
A pair of ids is nearly unique, so pre-aggregating would not help; those reports join first and
group by low-cardinality keys. Either way, map-side aggregation handles skewed cards and merchants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
    substring,
    try_divide,
    unix_date,
    weekofyear,
    when,
    year,
)

from starmart.functions import dates
from starmart.functions.columns import ColumnOrName
from starmart.functions.geo import is_valid_coordinate
from starmart.functions.numbers import MONEY_TOTAL_TYPE, sum_money, total
from starmart.functions.text import parse_time
from starmart.model import StarSchema
from starmart.operators.joins import lookup
from starmart.operators.ordering import top_per_group
from starmart.operators.quantiles import nearest_rank_quantile, rank_values
from starmart.operators.sketches import estimate_decimal_percentiles
from starmart.operators.windows import (
    GroupSum,
    RowNumber,
    RunningSum,
    apply_sliced_window_functions,
)
from starmart.plans.star import with_dimensions
from starmart.scratch import stage

TOTAL_COLUMNS = ("transactions", "fraud_transactions", "total_amt", "fraud_amt")


def grain_label(**grouping_ids: int) -> Column:
    """Map grouping ids to grain names. An id has one bit per grouping column, set if rolled up."""
    labels = [
        when(F.grouping_id() == grouping_id, name)
        for name, grouping_id in grouping_ids.items()
    ]
    return coalesce(*labels).alias("grain")


def calendar_rollup(star: StarSchema) -> DataFrame:
    """Return totals by month, with subtotals by quarter and year and a grand total."""
    period_columns = ["year", "quarter", "month"]
    return (
        with_dimensions(
            _aggregate_totals_by(star.transactions, "date_id"),
            star,
            date=period_columns,
        )
        .withColumns({name: col(name).cast("int") for name in ("year", "month")})
        .rollup(*period_columns)
        .agg(
            grain_label(month=0b000, quarter=0b001, year=0b011, all=0b111),
            *_rollup_aggs(),
        )
        .select(
            "grain", *period_columns, *TOTAL_COLUMNS, _fraud_rate().alias("fraud_rate")
        )
    )


def state_category_cube(star: StarSchema) -> DataFrame:
    """Return totals and distinct customers by cardholder state and category, with all subtotals."""
    enriched = with_dimensions(star.transactions, star, merchant=["category"])
    return (
        with_dimensions(
            _aggregate_totals_by(enriched, "customer_id", "category"),
            star,
            customer=["state"],
        )
        .cube("state", "category")
        .agg(
            grain_label(state_category=0b00, state=0b01, category=0b10, all=0b11),
            *_rollup_aggs(),
            count_distinct("customer_id").alias("customers"),
        )
        .select("grain", "state", "category", *TOTAL_COLUMNS, "customers")
    )


def by_weekday_and_hour(star: StarSchema) -> DataFrame:
    """Return totals by day of week and hour of day."""
    hour = (
        substring(parse_time("transaction_time"), 1, 2).cast("int").alias("hour_of_day")
    )
    return (
        with_dimensions(
            _aggregate_totals_by(star.transactions, "date_id", hour),
            star,
            date=["day_name"],
        )
        .groupBy("day_name", "hour_of_day")
        .agg(*_rollup_aggs())
        .withColumn("fraud_rate", _fraud_rate())
    )


def by_age_and_gender(star: StarSchema, band_years: int = 10) -> DataFrame:
    """Return totals by cardholder gender and age band as of the transaction date."""
    enriched = with_dimensions(
        star.transactions, star, customer=["dob", "gender"], date=["full_date"]
    )
    age = dates.age_on("full_date", "dob")
    band_totals = _aggregate_totals_by(
        enriched, (age - age % band_years).alias("age_band"), "gender"
    )
    return band_totals.withColumn("fraud_rate", _fraud_rate())


def by_amount_decile(transactions: DataFrame) -> DataFrame:
    """Return counts per amount decile, with the share of all fraud in that decile or above.

    Transactions are pre-aggregated by amount. Only amounts that span a decile boundary (at most
    nine) have their rows ranked individually, with `transaction_id` as the tiebreaker.
    """

    def decile_for_rank(rank_expr: str) -> Column:
        return expr(f"int(10 * ({rank_expr}) div size) + 1 AS decile")

    count_columns = ["transactions", "fraud_transactions"]
    window_functions = {
        "through": RunningSum("transactions"),
        "size": GroupSum("transactions"),
    }
    per_amount = stage(
        _aggregate_totals_by(transactions, "amt").select("amt", *count_columns)
    )
    cumulative = stage(
        apply_sliced_window_functions(per_amount, [], ["amt"], **window_functions)
    )
    spans_boundary = decile_for_rank("through - transactions") != decile_for_rank(
        "through - 1"
    )

    boundary_amounts = cumulative.where(spans_boundary).selectExpr(
        "amt", "through - transactions AS before", "size"
    )
    projected = transactions.selectExpr(
        "amt",
        "transaction_id",
        "1 AS transactions",
        "int(is_fraud) AS fraud_transactions",
    )
    boundary_rows = lookup(projected, broadcast(boundary_amounts), ["amt"], how="inner")
    ranked = apply_sliced_window_functions(
        boundary_rows, ["amt"], ["transaction_id"], place=RowNumber()
    )
    interior_amounts = cumulative.where(~spans_boundary).select(
        decile_for_rank("through - 1"), "amt", *count_columns
    )
    deciles = (
        interior_amounts.union(
            ranked.select(decile_for_rank("before + place - 1"), "amt", *count_columns)
        )
        .groupBy("decile")
        .agg(
            F.min("amt").alias("min_amt"),
            F.max("amt").alias("max_amt"),
            *[total(name).alias(name) for name in count_columns],
        )
    )
    fraud_count = F.sum("fraud_transactions")
    descending_window = Window.orderBy(desc("decile"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capture_rate = try_divide(
        fraud_count.over(descending_window), fraud_count.over(unbounded_window)
    )
    return deciles.withColumn("fraud_caught", capture_rate)


def location_grid(transactions: DataFrame) -> DataFrame:
    """Return totals per one-degree grid cell, with the fraud rate of its 3x3 neighbourhood."""
    cells = _aggregate_totals_by(
        transactions.where(is_valid_coordinate("merch_lat", "merch_long")),
        floor("merch_lat").cast("int").alias("lat_cell"),
        floor("merch_long").cast("int").alias("long_cell"),
    )
    # Explode each cell's totals over its 3x3 neighbourhood; empty cells are dropped afterwards.
    offsets = explode(lit([-1, 0, 1]))
    exploded = cells.withColumn("north", offsets).withColumn("east", offsets)
    target_cell = [
        expr("lat_cell + north AS lat_cell"),
        expr("long_cell + east AS long_cell"),
    ]
    cell_aggs = [
        expr(f"max({n}) FILTER (WHERE north = 0 AND east = 0)").alias(n)
        for n in TOTAL_COLUMNS
    ]
    area_rate = F.sum("fraud_transactions") / F.sum("transactions")
    return (
        exploded.groupBy(*target_cell)
        .agg(*cell_aggs, area_rate.alias("area_fraud_rate"))
        .where("transactions IS NOT NULL")
    )


def top_fraud_merchants(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by fraud losses in each category."""
    totals_with_fraud = _aggregate_totals_by(star.transactions, "merchant_id").where(
        "fraud_transactions > 0"
    )
    merchants = lookup(totals_with_fraud, star.merchant, ["merchant_id"], how="inner")
    order_by = [desc("fraud_amt"), "merchant_id"]
    return top_per_group(merchants, ["category"], order_by, top_n, "position").select(
        "category",
        "position",
        "merchant_id",
        "merchant_name",
        "transactions",
        "fraud_transactions",
        "fraud_amt",
    )


def daily_trend(star: StarSchema) -> DataFrame:
    """Return totals per calendar day, with a rolling 7-day fraud rate and year-to-date losses."""
    daily_totals = (
        lookup(
            star.date, _aggregate_totals_by(star.transactions, "date_id"), ["date_id"]
        )
        .groupBy("full_date")
        .agg(*_rollup_aggs())
    )
    # The window is partitioned by year, so copy each year's last six days into the next as lookback.
    partition_years = array_distinct(
        array(year("full_date"), year(date_add("full_date", 6)))
    )
    in_partition_year = col("year") == year("full_date")
    year_window = Window.partitionBy("year").orderBy(unix_date("full_date"))
    rolling_window = year_window.rangeBetween(-6, 0)
    rolling_rate = try_divide(
        F.sum("fraud_transactions").over(rolling_window),
        F.sum("transactions").over(rolling_window),
    )
    ytd_losses = (
        F.sum(when(in_partition_year, col("fraud_amt")))
        .over(year_window)
        .cast(MONEY_TOTAL_TYPE)
    )
    return (
        daily_totals.withColumn("year", explode(partition_years))
        .withColumns({"fraud_rate_7d": rolling_rate, "fraud_amt_ytd": ytd_losses})
        .where(in_partition_year)
        .drop("year")
    )


def weekly_category_spend(star: StarSchema) -> DataFrame:
    """Return spend per category and ISO week, with the week-over-week change."""
    enriched = with_dimensions(
        star.transactions, star, date=["full_date"], merchant=["category"]
    )
    week_start = dates.week_start("full_date").alias("monday")
    weekly_totals = _aggregate_totals_by(
        enriched.where("full_date IS NOT NULL"), week_start, "category"
    )
    previous_week = (
        Window.partitionBy("category").orderBy(unix_date("monday")).rangeBetween(-7, -7)
    )
    change = col("total_amt") - coalesce(F.max("total_amt").over(previous_week), lit(0))
    return weekly_totals.select(
        dates.iso_year("monday").alias("iso_year"),
        weekofyear("monday").alias("iso_week"),
        "category",
        "transactions",
        "total_amt",
        change.cast(MONEY_TOTAL_TYPE).alias("change_amt"),
    )


def with_customer_totals(star: StarSchema) -> DataFrame:
    """Return every customer with their transaction count and total amount."""
    totals = _aggregate_totals_by(star.transactions, "customer_id").drop(
        "fraud_transactions", "fraud_amt"
    )
    joined = lookup(star.customer, totals, ["customer_id"])
    return joined.fillna(0, ["transactions", "total_amt"])


def customer_summary(star: StarSchema) -> DataFrame:
    """Return each customer's totals, distinct merchant count, active period and top category."""
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    per_merchant = (
        with_dimensions(star.transactions, star, date=["full_date"])
        .withColumns({"first_date": col("full_date"), "last_date": col("full_date")})
        .groupBy("customer_id", "merchant_id")
        .agg(*_total_aggs(), *date_range_aggs)
    )
    per_category = (
        with_dimensions(per_merchant, star, merchant=["category"])
        .groupBy("customer_id", "category")
        .agg(*_rollup_aggs(), count("merchant_id").alias("merchants"), *date_range_aggs)
    )
    category_sort_key = when(
        isnotnull("category"), struct(-col("transactions"), "category")
    )
    return (
        lookup(star.customer.select("customer_id"), per_category, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            *_rollup_aggs(),
            total("merchants").alias("merchants"),
            *date_range_aggs,
            min_by("category", category_sort_key).alias("top_category"),
        )
    )


def amount_outliers(
    transactions: DataFrame, min_rows: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return transactions whose amount exceeds their customer's Q3 + `iqr_multiplier` * IQR."""
    quartiles = (
        rank_values(
            transactions.where("customer_id IS NOT NULL"), ["customer_id"], "amt"
        )
        .where(col("group_size") >= min_rows)
        .groupBy("customer_id")
        .agg(
            nearest_rank_quantile(0.25).alias("q1"),
            nearest_rank_quantile(0.75).alias("q3"),
        )
    )
    projected = transactions.select("transaction_id", "customer_id", "amt", "is_fraud")
    with_quartiles = lookup(projected, stage(quartiles), ["customer_id"], how="inner")
    return with_quartiles.where(f"amt > q3 + {iqr_multiplier} * (q3 - q1)")


def amount_percentiles(star: StarSchema) -> DataFrame:
    """Estimate amount percentiles per category, separately for legitimate and fraudulent rows."""
    enriched = with_dimensions(star.transactions, star, merchant=["category"])
    estimates = estimate_decimal_percentiles(
        enriched, ["category", "is_fraud"], "amt", [25, 50, 75, 95, 99]
    )
    return estimates.withColumnsRenamed(
        {"rows": "transactions", "estimate": "amt_estimate"}
    )


def _total_aggs() -> list[Column]:
    return [
        count("*").alias("transactions"),
        count_if("is_fraud").alias("fraud_transactions"),
        sum_money("amt").alias("total_amt"),
        sum_money(expr("IF(is_fraud, amt, NULL)")).alias("fraud_amt"),
    ]


def _aggregate_totals_by(transactions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return transactions.groupBy(*keys).agg(*_total_aggs())


def _rollup_aggs() -> list[Column]:
    return [
        total("transactions").alias("transactions"),
        total("fraud_transactions").alias("fraud_transactions"),
        sum_money("total_amt").alias("total_amt"),
        sum_money("fraud_amt").alias("fraud_amt"),
    ]


def _fraud_rate() -> Column:
    return try_divide("fraud_transactions", "transactions")
