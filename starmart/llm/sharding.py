"""Document sharding by jump consistent hashing, using only built-in SQL functions.

A document's shard depends only on its key and the shard count, so no lookup table is needed. Adding
shards moves only the rows assigned to the new shards (Lamping and Veach, "A fast, minimal
memory, consistent hash algorithm", 2014).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart import storage
from starmart.functions.columns import ColumnOrName, as_column
from starmart.llm.frames import AliasedFrame, let
from starmart.llm.offsets import with_offsets

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_HALF = 2**32 - 1

# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: ColumnOrName, num_shards: int) -> Column:
    """Return the zero-based shard that the published algorithm assigns to a non-null 64-bit key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be from 1 to 2 ** 31 - 1")

    def make_state(seed: Column, shard: Column, next_shard: Column) -> Column:
        fields = {"seed": seed, "shard": shard, "following": next_shard}
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def jump(state: Column, _: Column) -> Column:
        def advance_state(seed: Column) -> Column:
            jump_factor = 2.0**31 / (shiftrightunsigned(seed, 33) + 1)
            return make_state(
                seed, state["following"], floor((state["following"] + 1) * jump_factor)
            )

        return when(
            state["following"] < num_shards,
            let(_next_seed(state["seed"]), advance_state),
        ).otherwise(state)

    iterations = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    initial_state = make_state(as_column(key), lit(0), lit(0))
    return aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Return the shard for any key, including null, based on its string value and not its type."""
    return jump_hash(xxhash64(as_column(key).cast("string")), num_shards)


def assign_shards(
    docs: DataFrame, num_shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add each row's `shard` and its `slot` within it: zero-based, contiguous and in hash order.

    Rows with the same key, including null, share a shard, and duplicate rows get adjacent slots.
    The text only breaks ties. A hot key's rows are numbered across many tasks, even if identical.
    """
    aliased = AliasedFrame(docs, key=key, text=text)
    sharded_docs = aliased.rows.withColumn("shard", shard_for_key("key", num_shards))
    row_counts = dict(sharded_docs.groupBy("shard").count().collect())
    shard_sizes = [row_counts.get(shard, 0) for shard in range(num_shards)]
    indexed_docs = with_offsets(
        sharded_docs, "shard", shard_sizes, xxhash64("key", "text"), ["key"], lit(1)
    )
    return aliased.restore(indexed_docs, shard="shard", slot="offset")


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write the result of `assign_shards` as Parquet partitioned by `shard`, and read it back.

    The write is atomic. Rows within each file are sorted by `slot`.
    """
    spark = sharded_docs.sparkSession
    with storage.replacing(spark, path) as staging_path:
        sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)
    return read_shards(spark, path, sharded_docs.schema)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read saved shards. Filters on `shard` benefit from partition pruning."""
    return spark.read.schema(schema).parquet(path)


def find_shard_moves(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from `shard` to `new_shard` when the shard count changes."""
    aliased = AliasedFrame(docs, key=key)
    assignments = aliased.restore(
        aliased.rows,
        shard=shard_for_key("key", num_shards),
        new_shard=shard_for_key("key", new_num_shards),
    )
    return assignments.where("shard != new_shard")


def _next_seed(seed: Column) -> Column:
    """Compute (seed * multiplier + 1) mod 2^64 in 32-bit halves to avoid SQL overflow errors."""
    # A signed low half keeps its product with any 32-bit number within 63 bits.
    multiplier_low = (_MULTIPLIER + 2**31) % 2**32 - 2**31
    multiplier_high = (_MULTIPLIER - multiplier_low) >> 32
    high = shiftrightunsigned(seed, 32)
    low = seed.bitwiseAND(_LOW_HALF)
    result_low = low * multiplier_low + 1
    result_high = (
        shiftright(result_low, 32)
        + (high * multiplier_low).bitwiseAND(_LOW_HALF)
        + low * multiplier_high
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_HALF))
