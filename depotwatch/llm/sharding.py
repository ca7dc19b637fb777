"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark built-in functions.

The shard depends only on the key and the shard count, so there is no hash ring or lookup table to maintain.
Growing from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from depotwatch.llm.columns import let, unused_column_name

RANGES_PER_PARTITION = 64

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
LCG_MULTIPLIER = 2862933555777941757

_LOW_32_MASK = (1 << 32) - 1


def key_hash(key: Column | str) -> Column:
    """Hash a key of any type to 64 bits. Keys are hashed as strings, so widening int to long moves no rows."""
    return xxhash64((col(key) if isinstance(key, str) else key).cast("string"))


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit ``seed`` to a shard from 0 to ``num_shards`` - 1.

    A seed takes about ln(num_shards) jumps on average and ``num_shards`` in the worst case. Spark expressions cannot
    exit a loop early, so jumps run in batches of 1, 2, 4 and so on, and batches are skipped once the shard is final.
    """
    if not 1 <= num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        def update_state(rng_state: Column) -> Column:
            stride = lit(float(1 << 31)) / (shiftright(rng_state["high"], 1) + 1)
            return _jump_state_struct(
                rng_state, state["next"], floor((state["next"] + 1) * stride)
            )

        return when(
            state["next"] < num_shards, let(_advance_lcg(state["random"]), update_state)
        ).otherwise(state)

    def run_jumps(state: Column, num_jumps: Column) -> Column:
        return when(
            state["next"] < num_shards,
            aggregate(sequence(lit(1), num_jumps), state, jump),
        ).otherwise(state)

    zero = lit(0).cast("bigint")
    initial_state = _jump_state_struct(
        _uint64_struct(shiftrightunsigned(seed, 32), seed), zero, zero
    )
    batch_sizes = array(*[lit(1 << power) for power in range(num_shards.bit_length())])
    return aggregate(batch_sizes, initial_state, run_jumps)["shard"].cast("int")


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` based on each row's ``key``, and a ``slot``: a contiguous, zero-based index within the shard.

    Rows with equal keys, including null, share a shard. Slots are ordered by a hash of ``id_col``, which shuffles
    each shard deterministically; duplicate ids get adjacent slots. To avoid sending a whole shard through one task,
    rows are numbered within ranges of that hash and then offset by the cumulative size of the preceding ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (
        RANGES_PER_PARTITION
        * num_partitions
        // min(num_shards, RANGES_PER_PARTITION // 4)
    ).bit_length()
    sort_key = xxhash64(lit("slot"), col(id_col).cast("string"))
    range_col = unused_column_name(df)
    sharded = df.withColumns(
        {
            range_col: shiftright(sort_key, 64 - range_bits),
            "shard": jump_hash(key_hash(key), num_shards),
        }
    )

    shard_window = Window.partitionBy("shard").orderBy(range_col)
    range_sizes = sharded.groupBy("shard", range_col).count()
    offsets = range_sizes.select(
        "shard",
        range_col,
        (F.sum("count").over(shard_window) - col("count")).alias("slot"),
    )
    range_window = Window.partitionBy("shard", range_col).orderBy(sort_key, id_col)
    with_offsets = sharded.drop("slot").join(offsets, ["shard", range_col])
    return with_offsets.withColumn(
        "slot", col("slot") + row_number().over(range_window) - 1
    ).drop(range_col)


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their ``shard`` and ``new_shard``."""
    seed = key_hash(key)
    assignments = df.withColumns(
        {
            "shard": jump_hash(seed, num_shards),
            "new_shard": jump_hash(seed, new_num_shards),
        }
    )
    return assignments.filter(col("shard") != col("new_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory per shard. Each file holds consecutive slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(path, partitionBy="shard")


def _advance_lcg(rng_state: Column) -> Column:
    """Compute ``(rng_state * LCG_MULTIPLIER + 1) % 2**64`` on 32-bit halves, because ANSI mode raises on overflow."""
    multiplier_high, low_factor = divmod(LCG_MULTIPLIER + (1 << 31), 1 << 32)
    # Using a signed low half keeps its products below 2**63.
    high_factor = lit(multiplier_high)
    low_factor = lit(low_factor - (1 << 31))
    low = rng_state["low"] * low_factor + 1
    cross_terms = (rng_state["high"] * low_factor).bitwiseAND(_LOW_32_MASK) + rng_state[
        "low"
    ] * high_factor
    return _uint64_struct(cross_terms + shiftright(low, 32), low)


def _uint64_struct(high: Column, low: Column) -> Column:
    return struct(
        high.bitwiseAND(_LOW_32_MASK).alias("high"),
        low.bitwiseAND(_LOW_32_MASK).alias("low"),
    )


def _jump_state_struct(rng_state: Column, shard: Column, next_shard: Column) -> Column:
    return struct(
        rng_state.alias("random"), shard.alias("shard"), next_shard.alias("next")
    )
