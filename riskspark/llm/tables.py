"""Helpers to materialize DataFrames so they survive executor loss, and to select rows and columns."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.numbers import quoted
from riskspark.session import configured
from riskspark.sources import files

# Keys are ids and digests of at most 72 bytes, so a broadcast stays under about 64 MB.
MAX_BROADCAST_KEYS = 500_000
# Smaller than Spark's 64 and 128 MB defaults, as each read or write task buffers several copies.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_ROW_GROUP_BYTES = 16 * 2**20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a new Parquet table in the shared directory and read it back."""
    spark = df.sparkSession
    path = files.new_run_dir(spark, purpose)
    with configured(spark, _SMALL_BATCH_CONF):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def other_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    """Return the column names not in `exclude` (case-insensitive), quoted for `select`."""
    excluded_names = {name.lower() for name in exclude}
    return [quoted(name) for name in df.columns if name.lower() not in excluded_names]


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with a null-safe match on all columns of `keys_df`."""
    return _join_on_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys_df`."""
    return _join_on_keys(df, keys_df, "left_anti")


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Count `keys_df` and join on it, broadcasting it if small to avoid shuffling the text."""
    strategy = "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "merge"
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("rows").join(
        keys_df.hint(strategy).alias("keys"), reduce(and_, conditions), how
    )
