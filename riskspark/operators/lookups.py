"""Skew-aware joins against lookup tables that have one row per join key."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import quoted

MAX_BROADCAST_BYTES = 64 * 2**20
# A join key is salted once its row count exceeds this fraction of an average task's rows.
MAX_TASK_SHARE = 0.25

_HASH_ENTRY_BYTES = 64


def estimate_lookup_bytes(key_col: str) -> Column:
    """Return an aggregate estimating the size of a hash table from string keys to a few numbers."""
    return F.expr(
        f"zeroifnull(sum(zeroifnull(2 * octet_length({key_col})) + {_HASH_ENTRY_BYTES}))"
    )


def join_lookup(
    df: DataFrame,
    column: str,
    lookup_df: DataFrame,
    lookup_key: str,
    n_bytes: int | None = None,
) -> DataFrame:
    """Left join `lookup_df` on null-safe equality of `column` and the string column `lookup_key`.

    A small lookup table is broadcast to avoid shuffling `df`; a larger one uses a salted shuffle
    join. Pass `n_bytes` if the result of `estimate_lookup_bytes` is already known.
    """
    if n_bytes is None:
        n_bytes = lookup_df.agg(estimate_lookup_bytes(lookup_key)).first()[0]
    join_key = F.expr(f"string({quoted(column)})")
    lookup_df = lookup_df.withColumnRenamed(lookup_key, "_key")
    if n_bytes > MAX_BROADCAST_BYTES:
        return _salted_join(df, join_key, lookup_df, n_bytes)
    return df.join(
        F.broadcast(lookup_df), join_key.eqNullSafe(F.col("_key")), "left"
    ).drop("_key")


def join_outcomes(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `defaulted` by a many-to-one join on customer, dropping rows without an outcome."""
    return join_lookup(df, "customer_id", outcomes, "customer_id").filter(
        "defaulted IS NOT NULL"
    )


def _salted_join(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, n_bytes: int
) -> DataFrame:
    """Left join after salting hot keys and replicating their lookup rows once per salt."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A frequent-items sketch finds hot keys in one scan and returns at most `n_slices` results.
    n_slices = round(n_partitions / MAX_TASK_SHARE)
    max_tracked = min(max(10_000, 8 * n_slices), 1_000_000)
    sketch_sql = f"approx_top_k(hashed, {min(n_slices, max_tracked)}, {max_tracked})"
    hashes = df.select(F.hash(join_key).alias("hashed"))
    top_hashes, n_rows = hashes.selectExpr(sketch_sql, "count(*)").first()
    # Group hot key hashes by salt count, a power of two that grows with the key's row count.
    hot_keys = defaultdict(list)
    for key_hash, count in top_hashes:
        if n_key_slices := count * n_slices // n_rows:
            hot_keys[2 << n_key_slices.bit_length()].append(key_hash)

    def salt_count(key: Column) -> Column:
        return F.coalesce(
            *[F.when(F.hash(key).isin(keys), n) for n, keys in hot_keys.items()],
            F.lit(1),
        )

    # Avoid a random salt: a recomputed task must send each row to the same partition as before.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % salt_count(join_key))
    all_salts = F.sequence(F.lit(0), salt_count(F.col("_key")) - 1)
    replicated_df = lookup_df.withColumn("_copy", F.explode(all_salts))
    strategy = (
        "shuffle_hash" if n_bytes / n_partitions <= MAX_BROADCAST_BYTES else "merge"
    )
    condition = join_key.eqNullSafe(F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return salted_df.join(replicated_df.hint(strategy), condition, "left").drop(
        "_key", "_salt", "_copy"
    )
