"""DataFrame helpers for partitioning, caching and controlling query execution."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from riskspark.sources.files import get_shared_dir

# Iterative fits incur task overhead on every pass, so each task needs enough rows to amortise it.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 1_000_000
_TARGET_TASK_COUNT = 64


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def compute_task_count(n_rows: int) -> int:
    """Return the number of tasks per pass of an iterative fit, independent of cluster size."""
    preferred_count = min(n_rows // MIN_ROWS_PER_TASK, _TARGET_TASK_COUNT)
    return max(1, preferred_count, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def repartition_by_key(rows: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Hash-partition and sort by a unique `key` to get balanced, deterministic partitions."""
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)


@contextmanager
def cached_for_iteration(rows: DataFrame, key: str, n_rows: int) -> Iterator[DataFrame]:
    """Repartition by `key` and cache. Lineage is kept, so Spark can recompute lost partitions."""
    cached_df = repartition_by_key(rows, key, compute_task_count(n_rows)).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan before costly parsing; large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected column's expression into every filter it pushes down, but does not
    push a filter below the generator that produces its columns.
    """
    struct_col = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(struct_col)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_literal_rows(records: Sequence[dict], schema: str) -> Column:
    """Return a generator expression that repeats each input row for each of a few literal records.

    The records are constant-folded into one array, so plans that differ only in these values reuse
    the same generated code.
    """
    return F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>"))


def get_columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def summarise_columns(
    df: DataFrame, summaries: Sequence[dict[str, Column]]
) -> DataFrame:
    """Compute several summaries in one scan and return a row for each, even if `df` is empty."""
    structs = [
        F.named_struct(
            *[arg for name, value in summary.items() for arg in (F.lit(name), value)]
        )
        for summary in summaries
    ]
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))
