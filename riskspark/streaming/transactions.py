"""Streaming jobs for transactions. Duplicate and late rows are counted, and state never expires."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark.functions.numbers import finite_or_default
from riskspark.functions.times import hour_start
from riskspark.operators import woe
from riskspark.operators.decisions import DECISION_SCHEMA, with_decision
from riskspark.operators.features import aggregate_customer_totals
from riskspark.operators.models import RiskModel
from riskspark.sources import files
from riskspark.sources.keyed_table import KeyedTable
from riskspark.sources.tables import SCHEMAS
from riskspark.streaming.sinks import StreamConfig


def start_customer_scores(stream: StreamConfig, model: RiskModel) -> StreamingQuery:
    """Rescore the customers in each micro-batch. State holds running totals, not transactions."""
    scored_df = with_decision(
        model.transform(aggregate_customer_totals(_read_transaction_stream(stream)))
    )
    return stream.upsert(scored_df, customer_scores(stream.spark, stream.output))


def customer_scores(spark: SparkSession, output: str) -> KeyedTable:
    rfm_schema = "recency bigint, frequency bigint, monetary double"
    schema = f"customer_id string, {rfm_schema}, {DECISION_SCHEMA}"
    return KeyedTable(
        spark, files.join(output, "customer_scores"), schema, ["customer_id"]
    )


def start_hourly_fraud(stream: StreamConfig) -> StreamingQuery:
    """Maintain hourly count, total amount and fraud percentage. Late rows update their own hour."""
    hourly_df = (
        _read_transaction_stream(stream)
        .filter("ts IS NOT NULL")
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            F.zeroifnull(F.sum(finite_or_default("amount"))).alias("total_amount"),
            (100 * F.avg("fraud")).alias("fraud_pct"),
        )
    )
    return stream.upsert(hourly_df, hourly_fraud(stream.spark, stream.output))


def hourly_fraud(spark: SparkSession, output: str) -> KeyedTable:
    schema = "hour_start timestamp_ntz, n bigint, total_amount double, fraud_pct double"
    return KeyedTable(spark, files.join(output, "hourly_fraud"), schema, ["hour_start"])


def start_fraud_weights(
    stream: StreamConfig, columns: Sequence[str] = ("category", "channel")
) -> StreamingQuery:
    """Publish weight of evidence (WoE) values for the fraud label after each micro-batch.

    Every weight depends on the overall class totals, so the table is overwritten, not upserted.
    """
    table = fraud_weights(stream.spark, stream.output)

    def publish_weights(counts_df: DataFrame, batch_name: str) -> None:
        counts_df.persist()
        try:
            totals = woe.class_totals(counts_df).select("n_good", "n_bad").first() or (
                0,
                0,
            )
            table.replace(woe.with_weights(counts_df, *totals), batch_name)
        finally:
            counts_df.unpersist()

    running_counts_df = woe.class_counts(
        _read_transaction_stream(stream), columns, "fraud"
    )
    return stream.each_batch(running_counts_df, "complete", publish_weights)


def fraud_weights(spark: SparkSession, output: str) -> KeyedTable:
    counts_schema = "feature string, category string, n_good bigint, n_bad bigint"
    schema = f"{counts_schema}, woe double, iv_part double"
    return KeyedTable(
        spark, files.join(output, "fraud_weights"), schema, ["feature", "category"]
    )


def _read_transaction_stream(stream: StreamConfig) -> DataFrame:
    return stream.reader().schema(SCHEMAS["txns"]).parquet(stream.inbox)
