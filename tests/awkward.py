"""Generate a small dataset covering the edge cases that the tables' constraints allow.

All people, cards and corrupted lines are synthetic. Values are drawn from short lists so that
ties, duplicates and exact boundary values are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.model import (
    FEED_TYPES,
    EVENT_TIME_COLUMN,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "money": pa.decimal128(20, 2),
    "degrees": pa.decimal128(9, 6),
}


def _parse_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


SCHEMAS = {
    "txn_test": {"row_no": "bigint", **dict(reversed(TRANSACTION_TYPES.items()))},
    "txn_train": {"row_no": "bigint", **TRANSACTION_TYPES},
    "txn_feed": FEED_TYPES,
    "txn_csv_lines": _parse_types("line_id bigint, file_name string, raw_line string"),
    "wh_date": _parse_types(
        "date_id bigint, full_date date, year smallint, quarter string, month smallint,"
        "month_name string, week smallint, day smallint, day_name string"
    ),
    "wh_customer": _parse_types(
        "customer_id bigint, cc_num bigint, first_name string, last_name string, gender string,"
        "job string, dob date, street string, city string, state string, zip int"
    ),
    "wh_merchant": _parse_types(
        "merchant_id bigint, merchant_name string, category string"
    ),
    "wh_transactions": _parse_types(
        "transaction_id string, customer_id bigint, merchant_id bigint, date_id bigint,"
        "transaction_time string, amt money, is_fraud boolean, merch_lat degrees,"
        "merch_long degrees"
    ),
    "export_date": _parse_types(
        "full_date string, date_id bigint, year bigint, quarter string, month bigint,"
        "month_name string, week bigint, day bigint, day_name string"
    ),
    "export_customer": _parse_types(
        "customer_id bigint, cc_num bigint, first string, last string, gender string, dob string,"
        "job string, street string, city string, state string, zip bigint"
    ),
    "export_merchant": _parse_types(
        "merchant_id bigint, merchant_name string, category string"
    ),
    "export_transactions": _parse_types(
        "trans_num string, customer_id bigint, merchant_id bigint, date_id bigint,"
        "trans_time string, amt double, is_fraud bigint, merch_lat double, merch_long double"
    ),
}

# Consecutive 19-digit numbers that become indistinguishable if cast to double.
_CARDS = [9_000_000_000_000_000_001 + n for n in range(14)]
_MERCHANTS = [
    "Acme",
    "Acme",
    "Acme",
    "Café Zoë",
    "Café Zoë",
    "Zed, Inc",
    "Shop 😀",
    "Kiosk",
]
_EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "acme",
        " Acme  ",
        "Acm",
        "Acmme",
        "Bcme",
        "Cafe\u0301 Zoe\u0308",
        "CAFÉ  ZOË",
    ],
    *[
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "\ttab",
        "#1",
        "NA",
    ],
    *["\uffff", "😀", "x" * 3000, "x" * 2999, "pad" + " " * 120, "ZZ\n"],
]
_EDGE_CASE_DOUBLES = [
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    1.005,
    -2.675,
    90.0,
    -180.0,
    999.9999995,
    1000.0,
]
_EDGE_CASE_VALUES = {
    "string": _EDGE_CASE_TEXTS,
    "double": _EDGE_CASE_DOUBLES,
    "bigint": [-1, 0, 2, 99999, 100000, 2**31, -(2**31), 2**63 - 1, -(2**63)],
    "date": [date(2000, 2, 29), date(2090, 1, 1), date(1500, 3, 1)],
    "timestamp_ntz": [datetime(2017, 12, 31, 23, 59, 59, 999999), datetime(2021, 1, 1)],
}
_EDGE_CASE_AMOUNTS = [
    1e18,
    9.999999999999999e17,
    2.82879384806159e17,
    -1e19,
    0.004,
    1e-7,
]
# Start of the daylight saving gap in New York, when clocks jump from 02:00 to 03:00.
_START = datetime(2020, 3, 8, 2)


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "txn_test": _generate_history(rng, 200),
        "txn_train": _generate_history(rng, 400),
        "txn_feed": _generate_feed(rng, 400),
        "txn_csv_lines": _generate_csv_lines(rng),
        **_generate_warehouse(rng),
        **_generate_export(rng),
    }


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to Parquet using the named table's schema; missing columns are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[name].items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path, write_statistics=False)
    return str(path)


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to `folder`; tables missing from `rows_by_table` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def _inject_edge_cases(
    rng: random.Random, row: dict, column_types: dict[str, str], rate: float
) -> dict:
    return {
        name: (
            rng.choice([None, rng.choice(_EDGE_CASE_VALUES[column_types[name]])])
            if rng.random() < rate
            else value
        )
        for name, value in row.items()
    }


def _generate_transaction(rng: random.Random, rate: float = 0.06) -> dict:
    card_index = 0 if rng.random() < 0.33 else rng.randrange(len(_CARDS))
    offset = timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 2, 4, 30, 31]),
        minutes=rng.choice([0, 0, 5, 15, 30, 60, 90, 150]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    values = [
        *[
            _START + offset,
            _CARDS[card_index],
            rng.choice(_MERCHANTS),
            rng.choice(["food", "travel"]),
        ],
        rng.choice([9.99, 9.99, 20.5, -4.0, 310.255] * 12 + _EDGE_CASE_AMOUNTS),
        *[
            f"First{card_index}",
            f"Last{card_index}",
            "FM"[card_index % 2],
            rng.choice(["1 Oak St"] * 5 + ["2 Elm"]),
        ],
        *[
            "Springfield",
            "ZZ",
            1000 + card_index,
            40.5,
            -75.25,
            1200,
            "Tester",
            date(1980, 1, 1 + card_index),
        ],
        "t0" if rng.random() < 0.1 else f"t{rng.randrange(1500)}",
        *[
            1583632800,
            rng.choice([40.6, 40.7, 41.9, -33.0]),
            rng.choice([-75.3, -74.0, 151.2]),
        ],
        int(rng.random() < 0.15),
    ]
    return _inject_edge_cases(
        rng, dict(zip(TRANSACTION_COLUMNS, values)), TRANSACTION_TYPES, rate
    )


def _generate_history(rng: random.Random, count: int) -> list[dict]:
    rows = [_generate_transaction(rng) for _ in range(count)]
    rows += rng.sample(rows, 10)
    row_numbers = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 5000), len(rows) - 2)]
    return [{"row_no": row_no, **row} for row_no, row in zip(row_numbers, rows)]


def _generate_feed(rng: random.Random, count: int) -> list[dict]:
    """Generate feed messages with redeliveries. Arrival times are not monotonic in `feed_no`."""
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        day,
        -day,
        day + microsecond,
        -day - microsecond,
        90 * day,
        *[day / 100] * 12,
    ]
    rows = []
    for feed_no in rng.sample(range(2**60, 2**60 + 10**6), count):
        row = _generate_transaction(rng)
        received_at = (row[EVENT_TIME_COLUMN] or _START) + rng.choice(delays)
        rows.append({"feed_no": feed_no, "received_at": received_at, **row})
    return rows + rng.choices(rows, k=30)


def _format_csv_field(rng: random.Random, value) -> str:
    edge_cases = [
        "+1",
        "1.",
        ".5",
        " 1",
        "1e3",
        "1E-2",
        "٣",
        "9223372036854775808",
        "007",
        "-0",
    ]
    edge_cases += [
        "2023-02-29",
        "2024-02-29",
        "2024-1-1",
        "2024-01-01 24:00:00",
        "0000-01-01",
    ]
    edge_cases += [
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00.1234567",
        "N/A",
        "null",
        "1\n",
    ]
    text = "" if value is None else str(value)
    if rng.random() < 0.01:
        text = rng.choice(edge_cases)
    if "," in text or '"' in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    standard_columns = list(TRANSACTION_COLUMNS)
    columns_by_file = {
        "usual.csv": ["", *standard_columns],
        "shuffled.csv": rng.sample(standard_columns, len(standard_columns)),
        "no flag.csv": standard_columns[:-1],
        "_extra/ü.csv": ["channel", "AMT", *standard_columns, "", "channel"],
        "repeated.csv": ["amt", "trans_num", "amt", "is_fraud"],
        "": ["trans_num"],
    }
    headers = [(name, ",".join(columns)) for name, columns in columns_by_file.items()]
    headers += [
        ("only header.csv", '"amt","dob"'),
        ("blank.csv", ""),
        ("broken.csv", 'a,"b'),
    ]
    lines = [
        ("blank.csv", "1"),
        ("broken.csv", "1,2"),
        ("broken.csv", 'x"'),
        *headers[:2],
    ]
    for name, columns in columns_by_file.items():
        for _ in range(50):
            row = _generate_transaction(rng, rate=0.03)
            line = ",".join(
                _format_csv_field(rng, row.get(column, "web")) for column in columns
            )
            malformed_lines = [
                "",
                line[: len(line) // 2],
                line + ",",
                '"' + line,
                line + '""',
            ]
            lines.append(
                (name, rng.choice(malformed_lines) if rng.random() < 0.15 else line)
            )
    rng.shuffle(lines)
    rows = [
        {"line_id": 3 * index - 9, "file_name": name, "raw_line": line}
        for index, (name, line) in enumerate(headers + lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_calendar(rng: random.Random) -> list[dict]:
    days = [
        date(2020, 12, 20) + timedelta(days=n) for n in range(75) if rng.random() < 0.9
    ]
    return [
        {
            "date_id": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "year": day.year,
            "quarter": f"Q{(day.month + 2) // 3}",
            "month": day.month,
            "month_name": f"{day:%B}",
            "week": day.isocalendar().week,
            "day": day.day,
            "day_name": f"{day:%A}",
        }
        for day in days
    ]


def _rows(name: str, rows: list[list]) -> list[dict]:
    return [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]


def _generate_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    days = _generate_calendar(rng)
    days.append({**days[3], "date_id": 7})
    customers = [
        [
            *[3 * n - 5, choice(_CARDS[:8]) if n < 10 else 1000 + rng.randrange(150)],
            *[
                choice(["Ann", " ann", "ANN ", "Bo", "Éa", "éA", " "]),
                choice(["Lee", "LEE", "Ng", ""]),
            ],
            *[choice(["F", "M", "", None]), choice(["Tester", None])],
            choice(
                [
                    date(1980, 2, 29),
                    date(2001, 3, 1),
                    date(1991, 1, 5),
                    date(2021, 1, 15),
                ]
            ),
            *[choice(["1 Oak St", "1 OAK ST ", "2 Elm", "", None]), "Springfield"],
            *[choice(["ZZ", "zz", "YY", None]), choice([1, 2, None])],
        ]
        for n in range(60)
    ]
    merchants = [
        [
            2 * n - 5,
            choice(_MERCHANTS[:5]),
            choice(["food", "food", "food", "Food", "", "😀", "\uffff"]),
        ]
        for n in range(45)
    ]
    amounts = ["5.00", "5.00", "7.25", "8.10", "-3.50", "0.00", "90.00"] * 9
    amounts += ["999999999999999999.99", "-123456789012345678.91"]
    coordinates = [
        None,
        *map(Decimal, ["-90", "90", "-0.000001", "0.5", "1", "-180", "180.000001"]),
    ]
    transactions = [
        [
            f"t{3 * n}",
            choice(
                [
                    1,
                    1,
                    1,
                    None,
                    9999,
                    4,
                    7,
                    *[3 * rng.randrange(50) - 5 for _ in range(3)],
                ]
            ),
            choice([1, None, 9999, *[2 * rng.randrange(40) - 5 for _ in range(9)]]),
            choice([None, 7, 5, *[choice(days)["date_id"] for _ in range(9)]]),
            choice(
                [
                    "00:00:00",
                    "02:30:00",
                    "23:59:59",
                    "24:00:00",
                    "7:05:09",
                    "12:00:00\n",
                    "",
                ]
            ),
            *[
                Decimal(choice(amounts)),
                rng.random() < 0.15,
                choice(coordinates),
                choice(coordinates),
            ],
        ]
        for n in range(450)
    ]
    return {
        "wh_date": days,
        "wh_customer": _rows("wh_customer", customers),
        "wh_merchant": _rows("wh_merchant", merchants),
        "wh_transactions": _rows("wh_transactions", transactions),
    }


def _generate_export(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    days = [
        {**day, "full_date": str(day["full_date"])} for day in _generate_calendar(rng)
    ]
    birth_dates = ["1980-02-29"] * 12 + [
        "1981-02-29",
        "1980-2-9",
        " 1980-02-29",
        "1980-02-29 00:00:00",
    ]
    customers = [
        [
            n,
            choice(_CARDS),
            "Ann",
            "Lee",
            "F  ",
            choice(birth_dates),
            "Tester",
            "1 Oak St",
            "Town",
            "😀😀",
            1,
        ]
        for n in range(40)
    ]
    times = ["02:30:00"] * 12 + ["24:00:00", "7:05:09", "12:00:00.5", "12:60:00"]
    transactions = [
        [
            *[f"t{rng.randrange(1500)}", rng.randrange(42), rng.randrange(22)],
            *[
                choice(days)["date_id"],
                choice(times),
                choice([1.005] * 40 + _EDGE_CASE_AMOUNTS),
                choice([0, 1]),
            ],
            *[choice([40.1234565, 999.9999994]), -75.5],
        ]
        for _ in range(300)
    ]
    base_tables = {
        "export_date": days,
        "export_customer": _rows("export_customer", customers),
        "export_merchant": _rows(
            "export_merchant", [[n, "Acme", "food"] for n in range(20)]
        ),
        "export_transactions": _rows("export_transactions", transactions),
    }
    corrupted_tables = {
        name: [_inject_edge_cases(rng, row, SCHEMAS[name], 0.04) for row in rows]
        for name, rows in base_tables.items()
    }
    return {name: rows + rng.sample(rows, 5) for name, rows in corrupted_tables.items()}
