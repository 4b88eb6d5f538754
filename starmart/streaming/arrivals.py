"""Streaming deduplication that keeps the first message for each key.

`dropDuplicates` keeps an arbitrary duplicate within a batch and shuffles all rows of a hot key to
one task. Here the state is a running count per key, which is partially aggregated before the
shuffle. A key is new if its batch count equals its running count, and its first message is the one
with the lowest `feed_no`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from starmart.functions.columns import ColumnOrName, as_column


def count_arrivals(
    stream: DataFrame, key: ColumnOrName, seen_keys: DataFrame | None = None
) -> DataFrame:
    """Union the messages with the running count per key, for a query in update mode.

    `seen_keys` is an optional stream of keys to treat as already seen.
    """
    messages = stream.select(as_column(key).alias("key"), struct("*").alias("message"))
    keys = (
        messages.select("key")
        if seen_keys is None
        else messages.select("key").union(seen_keys)
    )
    counts = keys.groupBy("key").agg(count("*").alias("ever"))
    return messages.unionByName(counts, allowMissingColumns=True)


def get_first_arrivals(batch: DataFrame) -> DataFrame:
    """Return the first message per key within a `count_arrivals` batch.

    `copies` is the key's message count in the batch. `is_new` marks keys not seen before.
    """
    first_per_key = batch.groupBy("key").agg(
        min_by("message", "message.feed_no").alias("message"),
        count("message").alias("copies"),
        (count("message") == F.max("ever")).alias("is_new"),
    )
    return first_per_key.select("message.*", "copies", "is_new")


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Return the first message for each previously unseen key in a `count_arrivals` batch."""
    return get_first_arrivals(batch).where("is_new").drop("copies", "is_new")
