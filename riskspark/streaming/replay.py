"""Replay stored data through a streaming job in batches, stopping the query after each one.

This backfills the job's tables from historical data and exercises recovery: each batch is
processed by a new query that resumes from the checkpoint alone.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark.operators.frames import ensure_min_parallelism
from riskspark.sources import csv_exports, files
from riskspark.streaming.sinks import StreamConfig

REPLAY_BATCHES = 3

QueryStarter = Callable[[StreamConfig], StreamingQuery]


def write_replay_batches(df: DataFrame, output_dir: str) -> list[str]:
    """Write to a new directory partitioned by `wave`; return the partition paths in batch order."""
    # Small row groups let all cores read a batch in parallel even if it has few files.
    writer = ensure_min_parallelism(df).write.option("parquet.block.size", 8 * 2**20)
    writer.partitionBy("wave").parquet(output_dir)
    paths = [
        files.join(output_dir, name)
        for name in files.list_dir(df.sparkSession, output_dir)
    ]
    return sorted(paths, key=lambda path: int(path.rpartition("=")[2]))


def replay_table(
    source_df: DataFrame, work_dir: str, starters: Sequence[QueryStarter]
) -> str:
    """Replay a Parquet scan in storage order, as one equal-sized batch per query starter.

    Files are ordered by name. `work_dir` must be new. Returns the job's output directory.
    """
    indexed_df = source_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    file_row_counts = sorted(indexed_df.groupBy("_file").count().collect())
    n_rows = sum(row_count for _, row_count in file_row_counts)
    bounds = [n_rows * i // len(starters) for i in range(1, len(starters))]
    file = F.col("_file")
    row = F.col("_row")
    batch_id = F.lit(0)
    offset = 0
    for path, row_count in file_row_counts:
        for bound in bounds:
            if offset <= bound < offset + row_count:
                batch_id += (
                    (file > path) | ((file == path) & (row >= bound - offset))
                ).cast("int")
        offset += row_count
    batched_df = indexed_df.select(*source_df.columns, batch_id.alias("wave"))
    write_replay_batches(batched_df, files.join(work_dir, "staged"))
    return _replay(source_df.sparkSession, work_dir, starters)


def replay_exports(
    lines_df: DataFrame, work_dir: str, starters: Sequence[QueryStarter]
) -> str:
    """Rebuild CSV export files from their lines and replay one batch of files per query starter."""
    spark = lines_df.sparkSession
    names_path = csv_exports.FILE_NAMES
    staging_dir = csv_exports.lay_out_files(
        lines_df, files.join(work_dir, "staged"), waves=len(starters)
    )
    files.move(
        spark,
        files.join(staging_dir, names_path),
        files.join(work_dir, "inbox", names_path),
    )
    return _replay(spark, work_dir, starters)


def _replay(
    spark: SparkSession, work_dir: str, starters: Sequence[QueryStarter]
) -> str:
    """Move each staged batch into the inbox with a single rename and run a query to completion."""
    stream = StreamConfig(
        spark,
        files.join(work_dir, "inbox"),
        files.join(work_dir, "output"),
        catch_up=True,
    )
    files.make_dir(spark, stream.inbox)
    for batch_id, start_query in enumerate(starters):
        batch_dir = files.join(work_dir, "staged", f"wave={batch_id}")
        if files.exists(spark, batch_dir):
            files.move(spark, batch_dir, files.join(stream.inbox, f"wave={batch_id}"))
        query = start_query(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return stream.output
