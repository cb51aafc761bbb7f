"""Job outputs: tables, models and run histories, stored by name in an output directory.

A rerun writes to a new directory under `_staged` and publishes it with a rename once complete, so
a failed run leaves the last successful output in place. Replaced outputs are archived under
`_replaced`. Unregistered paths are never modified: a job fails rather than overwrite them.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.sources import files

KIND_COLUMN = "kind"
QUARANTINE = "quarantine"


def write_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a Parquet table and return its stored rows."""
    with _staged_overwrite(df.sparkSession, output, name) as staging_dir:
        df.write.parquet(staging_dir)
    return _read_back(df, files.join(output, name))


def overwrite_partitions(
    df: DataFrame, output: str, name: str, partition_col: str
) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the full table."""
    spark = df.sparkSession
    staging_dir = staging_path(output)
    _register_output(spark, output, name)
    df.write.partitionBy(partition_col).parquet(staging_dir)
    files.make_dir(spark, files.join(output, name))
    for partition in files.list_dir(spark, staging_dir):
        _publish(
            spark,
            files.join(staging_dir, partition),
            output,
            files.join(name, partition),
        )
    return _read_back(df, files.join(output, name))


def with_kind(df: DataFrame, accepted_kind: str) -> DataFrame:
    """Add the `kind` partition column, routing rows with a rejection `reason` to quarantine."""
    kind = F.when(F.isnull("reason"), accepted_kind).otherwise(QUARANTINE)
    return df.withColumn(KIND_COLUMN, kind)


def write_with_quarantine(
    df: DataFrame, output: str, name: str, accepted_kind: str
) -> DataFrame:
    """Write sound rows to `name/kind=<accepted_kind>` and the rest to `name/kind=quarantine`.

    One write fills both folders, so the input is parsed once, needs no cache, and the two folders
    always stem from the same run. Returns the stored rows of both, with their `kind`.
    """
    routed_df = with_kind(df, accepted_kind)
    with _staged_overwrite(df.sparkSession, output, name) as staging_dir:
        routed_df.write.partitionBy(KIND_COLUMN).parquet(staging_dir)
    return _read_back(routed_df, files.join(output, name))


def read_with_quarantine(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    """Read the accepted and quarantine partitions, including the `kind` column."""
    return spark.read.schema(f"{schema}, {KIND_COLUMN} string").parquet(
        files.join(output, name)
    )


def filter_by_kind(stored_df: DataFrame, kind: str) -> DataFrame:
    """Return the rows of one `kind` partition; partition pruning skips the other."""
    return stored_df.filter(F.col(KIND_COLUMN) == kind).drop(KIND_COLUMN)


def append_run_history(
    df: DataFrame, output: str, name: str = "run_history"
) -> DataFrame:
    """Append rows as a new `run_id` partition and return them. Run IDs sort chronologically."""
    path = files.join(output, name, f"run_id={_generate_run_id()}")
    df.write.parquet(path)
    return _read_back(df, path)


def save_model(model: MLWritable, output: str, name: str) -> str:
    """Save a fitted model and return the path to load it from."""
    writer = model.write()
    with _staged_overwrite(writer.sparkSession, output, name) as staging_dir:
        writer.save(staging_dir)
    return files.join(output, name)


def staging_path(output: str) -> str:
    """Return a unique staging path, hidden from readers of `output` and publishable by rename."""
    return files.join(output, "_staged", _generate_run_id())


@contextmanager
def _staged_overwrite(spark: SparkSession, output: str, name: str) -> Iterator[str]:
    """Yield a staging path and publish it as `name` if the block succeeds."""
    _register_output(spark, output, name)
    staging_dir = staging_path(output)
    yield staging_dir
    _publish(spark, staging_dir, output, name)


def _publish(spark: SparkSession, staging_dir: str, output: str, name: str) -> None:
    target_path = files.join(output, name)
    if not files.exists(spark, target_path):
        files.move(spark, staging_dir, target_path)
        return
    backup_path = files.join(output, "_replaced", name, _generate_run_id())
    files.move(spark, target_path, backup_path)
    try:
        files.move(spark, staging_dir, target_path)
    except Exception:
        files.move(spark, backup_path, target_path)
        raise


def _register_output(spark: SparkSession, output: str, name: str) -> None:
    """Register `name` under `_outputs` as an output that a rerun may overwrite."""
    path = files.join(output, name)
    marker_path = files.join(output, "_outputs", name)
    if not files.exists(spark, marker_path):
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} is in the way and is not the output of an earlier run"
            )
        files.make_dir(spark, marker_path)


def _generate_run_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
