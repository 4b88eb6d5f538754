"""A transaction history small enough to verify by hand. All people and cards are synthetic."""

from datetime import date, datetime
from pathlib import Path

from starmart.model import EVENT_TIME_COLUMN
from tests.awkward import write_table

_VARYING_COLUMNS = (
    "row_no",
    "trans_num",
    EVENT_TIME_COLUMN,
    "cc_num",
    "merchant",
    "category",
    "street",
)
_CONSTANT_VALUES = {
    "first": "Ann",
    "last": "Lee",
    "dob": date(1980, 1, 1),
    "amt": 1.005,
    "is_fraud": 0,
}
_FILES = {
    "txn_test": [
        (0, "t1", "2020-12-31 23:59:59", 900, "Zed, Inc", "travel", "9 New St"),
        (1, "t2", "2021-01-01 00:00:00", 100, "Acme", "food", "1 Oak St"),
        (2, "t3", "2020-02-29 12:00:00", 900, "Acme", "travel", "8 Mid St"),
    ],
    "txn_train": [
        (0, "t2", "2018-06-01 08:00:00", 555, "Ghost", "misc", "5 Lost St"),
        (1, "t4", "2019-12-30 07:05:09", 900, "Acme", "food", "7 Old St"),
        (2, "t5", "2020-03-08 02:30:00", None, None, "food", "3 Elm St"),
        (3, "t6", "2020-07-04 10:00:00", None, None, "food", "4 Ash St"),
    ],
}


def write_history(folder: Path) -> list[str]:
    """Write both history files as Parquet and return their paths in input order."""
    paths = []
    for name, values in _FILES.items():
        rows = [
            {**_CONSTANT_VALUES, **dict(zip(_VARYING_COLUMNS, row))}
            for row in reversed(values)
        ]
        rows = [
            {**row, EVENT_TIME_COLUMN: datetime.fromisoformat(row[EVENT_TIME_COLUMN])}
            for row in rows
        ]
        paths.append(write_table(folder / f"{name}.parquet", name, rows))
    return paths
