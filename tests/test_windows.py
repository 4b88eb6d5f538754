"""Compare skew-resistant operators to native windows and brute force when a key spans partitions."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from starmart.operators import windows
from starmart.operators.profiling import profile_numeric_columns
from starmart.operators.quantiles import compress_for_quantiles
from starmart.operators.sessions import sessionize
from starmart.operators.trailing import TrailingSum, with_trailing_sums
from tests.compare import assert_rows, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")

NOON = datetime(2020, 3, 7, 12)


def _skewed_rows(spark):
    rng = random.Random(2)
    keys = ["hot"] * 12 + [None] * 6 + list("abcdef")
    rows = [
        (rng.choice(keys), n, rng.choice([None, None, -4, 1, n])) for n in range(800)
    ]
    return create_df(
        spark, "key string, place int, value int", rng.sample(rows, len(rows))
    )


def test_window_functions_match_native_spark_windows(spark):
    df = _skewed_rows(spark)
    window_spec = Window.partitionBy("key").orderBy("place")
    pairs = {
        "number": (windows.RowNumber(), row_number().over(window_spec)),
        "so_far": (windows.RunningSum("value"), F.sum("value").over(window_spec)),
        "in_all": (
            windows.GroupSum("value"),
            F.sum("value").over(Window.partitionBy("key")),
        ),
        "peak": (windows.RunningMax("value"), F.max("value").over(window_spec)),
        "before": (windows.Lag("value"), lag(struct("value")).over(window_spec)),
        "after": (windows.Lead("value"), lead(struct("value")).over(window_spec)),
    }
    result_df = windows.apply_window_functions(
        df, ["key"], ["place"], **{name: pair[0] for name, pair in pairs.items()}
    )
    assert_rows(
        result_df,
        collect_sorted_rows(
            df.withColumns({name: pair[1] for name, pair in pairs.items()})
        ),
    )


def test_hot_key_is_spread_across_partitions(spark):
    numbered_df = windows.apply_window_functions(
        _skewed_rows(spark), ["key"], ["place"], n=windows.RowNumber()
    )
    partition_sizes = collect_sorted_rows(
        numbered_df.groupBy(spark_partition_id()).agg(count("n"))
    )
    assert max(size for _, size in partition_sizes) <= 800 / 8 * 1.3


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_trailing_sums_match_brute_force(spark, hot_share):
    rng, hour = random.Random(3), timedelta(hours=1)
    rows = [
        (
            None if rng.random() < hot_share else rng.randrange(20),
            NOON
            + timedelta(minutes=20 * rng.randrange(60), microseconds=rng.randrange(2)),
            rng.randrange(-5, 50),
        )
        for _ in range(400)
    ]

    def get_window_values(key, window_end, duration):
        return [
            v
            for k, t, v in rows
            if k == key and window_end - duration < t <= window_end
        ]

    result_df = with_trailing_sums(
        create_df(spark, "key int, moment timestamp_ntz, value int", rows),
        ["key"],
        "moment",
        count=TrailingSum(lit(1), hour),
        total=TrailingSum(col("value"), 5 * hour),
    )
    assert_rows(
        result_df,
        [
            (
                k,
                t,
                v,
                len(get_window_values(k, t, hour)),
                sum(get_window_values(k, t, 5 * hour)),
            )
            for k, t, v in rows
        ],
    )


def test_quartiles_remain_exact_after_compression(spark):
    values = np.random.default_rng(4).lognormal(size=30_002)
    df = create_df(
        spark, "x double", [(value,) for value in values.tolist()]
    ).repartition(7)
    assert compress_for_quantiles(df, [0.25, 0.5, 0.75]).distinct().count() < 1000
    quartiles_df = profile_numeric_columns(df, ["x"]).select("p25", "p50", "p75")
    assert_rows(quartiles_df, [tuple(np.quantile(values, [0.25, 0.5, 0.75]).tolist())])


def test_nested_interval_does_not_end_session(spark):
    minute_ranges = [(0, 200), (10, 20), (230, 230), (261, 261)]
    intervals = [
        (1, *[NOON + timedelta(minutes=m) for m in bounds]) for bounds in minute_ranges
    ]
    input_df = create_df(
        spark, "key int, first_time timestamp_ntz, last_time timestamp_ntz", intervals
    )
    sessions_df = sessionize(input_df, ["key"], timedelta(minutes=30), "n")
    assert_rows(
        sessions_df, [(*interval, n) for interval, n in zip(intervals, [1, 1, 1, 2])]
    )
