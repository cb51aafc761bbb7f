"""Streaming ingestion of CSV exports from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskspark.jobs.ingest import TRANSACTIONS, loaded_transactions
from riskspark.sources import csv_exports, outputs
from riskspark.streaming.sinks import StreamConfig


def start_loading(
    stream: StreamConfig, header: str = csv_exports.STANDARD_HEADER
) -> StreamingQuery:
    """Load each file once, into `loaded/kind=transactions` and `loaded/kind=quarantine`."""
    with csv_exports.many_small_files(stream.spark):
        lines_df = csv_exports.read_lines(
            stream.spark, stream.inbox, header, stream.reader()
        )
        parsed_df = csv_exports.to_store(lines_df, header)
        return stream.append_with_quarantine(parsed_df, "loaded", TRANSACTIONS)


def transactions(spark: SparkSession, output: str) -> DataFrame:
    """Read the parsed transactions committed by `start_loading`."""
    stored_df = outputs.read_with_quarantine(
        spark, output, "loaded", csv_exports.STORED_SCHEMA
    )
    return loaded_transactions(stored_df)
