"""Configuration and table sinks for streaming queries.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
number of keys and is stored on disk in RocksDB. Micro-batch size is limited at the source.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from riskspark.session import configured
from riskspark.sources import files, outputs
from riskspark.sources.keyed_table import KeyedTable
from riskspark.sources.requests import request_parsing_context

BATCH_BYTES_PER_CORE = 256 * 2**20

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Input directory, output directory and trigger mode of a streaming job.

    With `catch_up`, the job processes the files already in `inbox` and then stops (`availableNow`).
    """

    spark: SparkSession
    inbox: str
    output: str
    catch_up: bool = False

    def reader(self) -> DataStreamReader:
        """Return a rate-limited reader. The default `maxFileAge` would skip files a week late."""
        batch_bytes = BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )

    def append_with_quarantine(
        self, df: DataFrame, name: str, accepted_kind: str
    ) -> StreamingQuery:
        """Append to `name/kind=<accepted_kind>` and `name/kind=quarantine`, in one commit.

        Read them through the folder `name`, whose log hides the files of unfinished batches.
        """
        writer = outputs.with_kind(df, accepted_kind).writeStream.partitionBy(
            outputs.KIND_COLUMN
        )
        return self._start(
            writer.format("parquet").option("path", files.join(self.output, name))
        )

    def upsert(self, updates_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the aggregates updated by each micro-batch. Rerunning a batch is idempotent."""
        return self.each_batch(updates_df, "update", table.upsert)

    def each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its name."""
        writer = df.writeStream.outputMode(output_mode)
        return self._start(
            writer.foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
            )
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", files.join(self.output, "checkpoint")
        )
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        # These settings are fixed when a query first starts. Session values override the defaults.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        defaults = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": parallelism}
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        with configured(self.spark, settings), request_parsing_context(self.spark):
            return writer.start()
