"""Deterministic shuffling and sharding in Spark SQL, using a Feistel permutation of row numbers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.tables import other_columns, stored

FEISTEL_ROUNDS = 8
# Low bits of monotonically_increasing_id() that hold the row offset; the rest hold the partition id.
_PLACE_BITS = 33


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous zero-based position within the shard.

    Rows are numbered in `key` order and the numbers are permuted. Dividing by `n_shards` gives the
    slot (quotient) and the shard (remainder), so shard sizes differ by at most one row. The result
    depends on the data and the seed, not on the input partitioning.

    Null keys sort first. Ties on `key` are broken by a hash of all columns, and duplicate rows each
    get their own slot. Text passes through unchanged, whether null, empty or long. Empty input
    gives empty output. Existing `shard` or `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row = F.struct(*other_columns(df, ["shard", "slot"]))
    numbered_df, n_rows = _add_row_numbers(
        df.select(F.col(key).alias("key"), row.alias("row"))
    )
    position = permute_index(F.col("number"), n_rows, seed)
    return numbered_df.select("row", position.alias("position")).selectExpr(
        "row.*",
        f"int(position % {n_shards}) AS shard",
        f"position DIV {n_shards} AS slot",
    )


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map an index in [0, `size`) to its position in a seeded permutation of that range.

    The Feistel network permutes a nearly square grid of at least `size` cells. Out-of-range results
    are encrypted again until they are back in range (cycle walking). No out-of-range cell is
    visited twice, so the number of such cells bounds the number of steps.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(-(-size // height), 1)

    def apply_round(cell: Column, round_index: Column) -> Column:
        left = F.call_function("div", cell, F.lit(width))
        right = cell % width
        mask = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_index, right), F.lit(height)
        )
        return right * height + (left + mask) % height

    def encrypt(cell: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), cell, apply_round
        )

    def cycle_walk(cell: Column, _: Column) -> Column:
        return F.when(cell < size, cell).otherwise(encrypt(cell))

    permuted = encrypt(index.cast("long"))
    walk_steps = F.array_repeat(F.lit(True), height * width - size)
    return F.when(permuted < size, permuted).otherwise(
        F.aggregate(walk_steps, permuted, cycle_walk)
    )


def _add_row_numbers(keyed_df: DataFrame) -> tuple[DataFrame, int]:
    """Add zero-based row numbers using one range sort and broadcast per-partition offsets."""
    # Spark cannot hash map columns directly, so rows containing them are serialized to JSON.
    has_map = "map<" in keyed_df.schema["row"].dataType.simpleString()
    sorted_df = keyed_df.sort("key", F.xxhash64(F.to_json("row") if has_map else "row"))
    # Range partition bounds are sampled, so materialize the ids before anything depends on them.
    indexed_df = stored(
        sorted_df.select("row", F.monotonically_increasing_id().alias("id")), "sorted"
    )
    indexed_df = indexed_df.withColumn("part", F.shiftright("id", _PLACE_BITS))

    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.zeroifnull(F.sum("count").over(preceding_window)) - F.shiftleft(
        "part", _PLACE_BITS
    )
    offsets_df = (
        indexed_df.groupBy("part").count().select("part", offset.alias("shift"))
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "part").selectExpr(
        "row", "id + shift AS number"
    )
    return numbered_df, indexed_df.count()
