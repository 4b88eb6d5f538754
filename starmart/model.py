"""The card transaction data model: source schema, dimensions and warehouse tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.operators.constraints import Field, TableSpec
from starmart.operators.dimensions import Dimension

EVENT_TIME_COLUMN = "trans_date_trans_time"

# Source transaction columns and their types, in the usual order.
TRANSACTION_TYPES = {
    EVENT_TIME_COLUMN: "timestamp_ntz",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "bigint",
    "home_lat": "double",
    "home_long": "double",
    "city_pop": "bigint",
    "job": "string",
    "dob": "date",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "bigint",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
FEED_TYPES = {"feed_no": "bigint", "received_at": "timestamp_ntz", **TRANSACTION_TYPES}

ADDRESS_COLUMNS = ("street", "city", "state", "zip")
CARDHOLDER_COLUMNS = ("first", "last", "gender", "dob", "job", *ADDRESS_COLUMNS)
MEASURE_COLUMNS = ("amt", "is_fraud", "merch_lat", "merch_long")
CATEGORICAL_COLUMNS = ("merchant", "category", "gender", "city", "state", "is_fraud")

# A row's input position: file index, then position within the file. This determines which
# duplicate transaction is kept and which surrogate key a dimension member gets.
INPUT_ORDER = ("_source", "_row")

CUSTOMERS = Dimension("customer_id", {"cc_num": "cc_num"}, CARDHOLDER_COLUMNS)
MERCHANTS = Dimension(
    "merchant_id", {"merchant": "merchant_name", "category": "category"}
)


class StarSchema(NamedTuple):
    """The tables of a star schema, dimensions first. A job can omit tables it does not use."""

    date: DataFrame | None = None
    customer: DataFrame | None = None
    merchant: DataFrame | None = None
    transactions: DataFrame | None = None


# Warehouse table schemas and constraints.
DATE_TABLE = TableSpec(
    "date",
    [
        Field("date_id", "INT", primary_key=True),
        Field("full_date", "DATE", not_null=True),
        Field("year", "SMALLINT", not_null=True),
        Field("quarter", "CHAR(2)", not_null=True),
        Field("month", "SMALLINT", not_null=True),
        Field("month_name", "VARCHAR(12)", not_null=True),
        Field("week", "SMALLINT", not_null=True),
        Field("day", "SMALLINT", not_null=True),
        Field("day_name", "VARCHAR(9)", not_null=True),
    ],
)
CUSTOMER_TABLE = TableSpec(
    "customer",
    [
        Field("customer_id", "INT", primary_key=True),
        Field("cc_num", "BIGINT", not_null=True),
        Field("first_name", "VARCHAR(50)", not_null=True, exported_as="first"),
        Field("last_name", "VARCHAR(50)", not_null=True, exported_as="last"),
        Field("gender", "CHAR(1)"),
        Field("job", "VARCHAR(100)"),
        Field("dob", "DATE", not_null=True),
        Field("street", "VARCHAR(100)"),
        Field("city", "VARCHAR(100)"),
        Field("state", "CHAR(2)"),
        Field("zip", "INT"),
    ],
)
MERCHANT_TABLE = TableSpec(
    "merchant",
    [
        Field("merchant_id", "INT", primary_key=True),
        Field("merchant_name", "VARCHAR(100)", not_null=True),
        Field("category", "VARCHAR(50)", not_null=True),
    ],
)
TRANSACTIONS_TABLE = TableSpec(
    "transactions",
    [
        Field("transaction_id", "CHAR(32)", primary_key=True, exported_as="trans_num"),
        Field("customer_id", "INT", references="customer"),
        Field("merchant_id", "INT", references="merchant"),
        Field("date_id", "INT", references="date"),
        Field("transaction_time", "TIME", not_null=True, exported_as="trans_time"),
        Field("amt", "NUMERIC(20,2)", not_null=True),
        Field("is_fraud", "BOOLEAN", not_null=True, default="FALSE"),
        Field("merch_lat", "NUMERIC(9,6)"),
        Field("merch_long", "NUMERIC(9,6)"),
    ],
    # Partition by month so that merging a correction rewrites only that month.
    partition="nvl(date_id div 100, 0)",
    # Lets date filters skip most files. Including the key lets a high-volume day span several.
    cluster_by=("date_id", "transaction_id"),
)
DIMENSION_TABLES = (DATE_TABLE, CUSTOMER_TABLE, MERCHANT_TABLE)
WAREHOUSE_TABLES = {spec.name: spec for spec in (*DIMENSION_TABLES, TRANSACTIONS_TABLE)}
