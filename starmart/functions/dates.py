"""Date and time expressions for DATE and TIMESTAMP_NTZ columns.

All expressions are independent of the session time zone, so hours or days skipped in local time
(such as DST gaps) are handled normally. This rules out `date_format` and `unix_timestamp`.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_sub,
    dayofmonth,
    expr,
    extract,
    floor,
    get,
    lit,
    lpad,
    make_date,
    month,
    quarter,
    split,
    weekday,
    weekofyear,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column

# English names: months in calendar order, days in ISO weekday order.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def as_timestamp(value: ColumnOrName) -> Column:
    """Cast a date, timestamp or ISO string to TIMESTAMP_NTZ, returning null if invalid."""
    return as_column(value).try_cast("timestamp_ntz")


def date_key(date: ColumnOrName) -> Column:
    """Return the integer yyyyMMdd key for a date or timestamp, e.g. 20200229."""
    return F.year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_key_to_year(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return floor(as_column(key) / 10000).cast("int")


def date_key_to_date(key: ColumnOrName) -> Column:
    """Convert a date key to a date, returning null if invalid."""
    digits = lpad(as_column(key).cast("string"), 8, "0")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(as_column(key).between(10101, 99991231), iso_date.try_cast("date"))


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the time as HH:mm:ss, truncating fractional seconds."""
    # Looking up zero-padded digits costs a third as much as formatting the timestamp.
    digits = split(lit(" ".join(f"{number:02}" for number in range(60))), " ")
    hour, minute, second = (
        get(digits, part(timestamp)) for part in (F.hour, F.minute, F.second)
    )
    return concat(hour, lit(":"), minute, lit(":"), second)


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the given year."""
    return make_date(year, lit(1), lit(1))


def year_end(year: ColumnOrName) -> Column:
    """Return 31 December of the given year."""
    return make_date(year, lit(12), lit(31))


def quarter_label(date: ColumnOrName) -> Column:
    """Return the quarter label, Q1 to Q4."""
    return concat(lit("Q"), quarter(date).cast("string"))


def month_name(date: ColumnOrName) -> Column:
    """Return the full English month name."""
    return get(lit(MONTH_NAMES), month(date) - 1)


def day_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return get(lit(DAY_NAMES), weekday(date))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the date's ISO week."""
    return date_sub(date, weekday(date))


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO week-numbering year."""
    return extract(lit("YEAROFWEEK"), date)


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return date dimension attributes. `week` is the ISO week; `year` is the calendar year."""
    return {
        "date_id": date_key(date),
        "year": F.year(date),
        "quarter": quarter_label(date),
        "month": month(date),
        "month_name": month_name(date),
        "week": weekofyear(date),
        "day": dayofmonth(date),
        "day_name": day_name(date),
    }


def age_on(as_of_date: ColumnOrName, birth_date: ColumnOrName) -> Column:
    """Return the age in completed years, or null before the birth date.

    In non-leap years, a 29 February birthday is treated as 1 March.
    """
    key_diff = date_key(as_of_date) - date_key(birth_date)
    return when(key_diff >= 0, date_key_to_year(key_diff))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the epoch to a TIMESTAMP_NTZ. Inverse of `to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds between two TIMESTAMP_NTZ values, including fractions."""
    return (to_micros(end) - to_micros(start)) / 1e6
