import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import isnotnull, lit

from starmart.functions import dates, geo, numbers, text
from tests.awkward import INF, NAN
from tests.compare import assert_rows, create_df, collect_sorted_rows


def test_preserves_timestamp_in_dst_gap(spark):
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 999999)
    result_df = create_df(spark, "t timestamp_ntz", [(timestamp,), (None,)]).select(
        dates.date_key("t"),
        dates.time_of_day("t"),
        dates.from_micros(dates.to_micros("t")),
    )
    assert_rows(result_df, [(20200308, "02:30:00", timestamp), (None, None, None)])


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    dates_df = create_df(
        spark, "d date", [(date(2021, 1, 1),), (date(2019, 12, 30),), (None,)]
    )
    assert_rows(
        dates_df.select(*dates.calendar_attributes("d").values(), dates.iso_year("d")),
        [
            (20210101, 2021, "Q1", 1, "January", 53, 1, "Friday", 2020),
            (20191230, 2019, "Q4", 12, "December", 1, 30, "Monday", 2020),
            (None,) * 9,
        ],
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected_ages = {date(2010, 2, 28): 9, date(2010, 3, 1): 10, date(2012, 2, 29): 12}
    expected_ages[date(2000, 2, 28)] = None
    dates_df = create_df(spark, "d date", [(day,) for day in expected_ages])
    assert_rows(
        dates_df.select("d", dates.age_on("d", lit(date(2000, 2, 29)))),
        list(expected_ages.items()),
    )


def test_to_money_rounds_shortest_decimal_representation(spark):
    rng = random.Random(1)
    amounts = [1.005, -1.005, 2.675, 0.004, 9.999999999999999e17, 2.0**53, 2.0**59]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randrange(19) for _ in range(2000)]
    expected = [
        (a, Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)
        for a in amounts
    ]
    expected += [(amount, None) for amount in (1e18, -1e300, NAN, INF, None)]
    input_df = create_df(spark, "amt double", [row[:1] for row in expected])
    assert_rows(input_df.select("amt", numbers.to_money("amt")), expected)


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        (
            "bigint",
            ["-7", "007", str(2**63 - 1)],
            ["+1", " 1", "1.0", "1\n", "٣", str(2**63), ""],
        ),
        (
            "double",
            ["1", "-1.5", "2E-3", "1e+3"],
            ["1.", ".5", "1d", "Infinity", "NaN", "0x1"],
        ),
        (
            "date",
            ["2024-02-29"],
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29 00:00:00"],
        ),
        (
            "timestamp_ntz",
            ["2020-03-08 02:30:00", "2020-01-01 23:59:59.123456"],
            [
                "2020-01-01T10:00:00",
                "2020-01-01 24:00:00",
                "2020-01-01 10:00:00Z",
                "2020-01-01",
            ],
        ),
    ],
)
def test_parse_as_enforces_strict_formats(spark, data_type, good, bad):
    input_df = create_df(spark, "v string", [(value,) for value in good + bad])
    valid_df = input_df.where(isnotnull(text.parse_as("v", data_type)))
    assert_rows(valid_df, [(value,) for value in good])


def test_distance_between_antipodes_is_half_earth_circumference(spark):
    coordinates_df = create_df(
        spark, "a double, b double, c double, d double", [(12.3, 10.0, -12.3, -170.0)]
    )
    [(distance,)] = collect_sorted_rows(coordinates_df.select(geo.distance_km(*"abcd")))
    assert distance == pytest.approx(20015.09, abs=0.01)
