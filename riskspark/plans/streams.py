"""Queries that replay a table through a streaming job and return the job's persisted output.

The job is stopped after each input batch and restarted from its checkpoint for the next.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark.operators import features
from riskspark.operators.decisions import DECISION
from riskspark.plans.inputs import load_live_model, load_model_versions
from riskspark.sources.files import new_run_dir
from riskspark.sources.outputs import filter_by_kind
from riskspark.sources.tables import read_table
from riskspark.streaming import exports, requests, transactions
from riskspark.streaming.replay import (
    REPLAY_BATCHES,
    QueryStarter,
    replay_exports,
    replay_table,
)
from riskspark.streaming.sinks import StreamConfig


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision or rejection per request, even with late or duplicate deliveries."""
    start = partial(requests.start_answering, model=load_live_model(spark, data_dir))
    responses_df = requests.answers(
        spark, _replay_requests(spark, data_dir, [start] * REPLAY_BATCHES)
    )
    return responses_df.select("request_id", "reason", "customer_id", *DECISION)


def stream_model_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream with the oldest model, upgrading to the latest for the final batch."""

    def start(config: StreamConfig, model_index: int) -> StreamingQuery:
        return requests.start_answering(
            config, load_model_versions(spark, data_dir)[model_index]
        )

    starts = [partial(start, model_index=0)] * (REPLAY_BATCHES - 1) + [
        partial(start, model_index=-1)
    ]
    responses_df = requests.answers(spark, _replay_requests(spark, data_dir, starts))
    decisions_df = filter_by_kind(responses_df, "decisions")
    return decisions_df.select("request_id", "customer_id", "model_version", *DECISION)


def stream_latest_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision for each customer's latest accepted request."""
    start = partial(
        requests.start_latest_decisions, model=load_live_model(spark, data_dir)
    )
    output_dir = _replay_requests(spark, data_dir, [start] * REPLAY_BATCHES)
    return requests.latest_decisions(spark, output_dir).read()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of approvals, reviews, declines and each rejection reason."""
    start = partial(
        requests.start_daily_outcomes, model=load_live_model(spark, data_dir)
    )
    output_dir = _replay_requests(spark, data_dir, [start] * REPLAY_BATCHES)
    return requests.daily_outcomes(spark, output_dir).read()


def stream_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features and decision, updated as transactions arrive."""
    start = partial(
        transactions.start_customer_scores, model=load_live_model(spark, data_dir)
    )
    output_dir = _replay_transactions(
        spark, data_dir, list(features.INPUT_COLUMNS), start
    )
    return transactions.customer_scores(spark, output_dir).read()


def stream_hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly transaction count, total amount and fraud rate, including late data."""
    columns = ["amount", "ts", "fraud"]
    output_dir = _replay_transactions(
        spark, data_dir, columns, transactions.start_hourly_fraud
    )
    return transactions.hourly_fraud(spark, output_dir).read()


def stream_fraud_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fraud weight of evidence (WoE) for each category and channel."""
    columns = ["category", "channel", "fraud"]
    output_dir = _replay_transactions(
        spark, data_dir, columns, transactions.start_fraud_weights
    )
    return transactions.fraud_weights(spark, output_dir).read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and aggregate the records by file and date."""
    lines_df = read_table(spark, data_dir, "txn_csv_lines")
    output_dir = replay_exports(
        lines_df, new_run_dir(spark, "replay"), [exports.start_loading] * REPLAY_BATCHES
    )
    by_file_and_date = exports.transactions(spark, output_dir).groupBy(
        "file_name", F.expr("date(ts) AS txn_date")
    )
    return by_file_and_date.agg(
        F.count("*").alias("n_records"),
        F.zeroifnull(F.sum("amount")).alias("total_amount"),
        F.count_if(F.col("fraud") == 1).alias("n_fraud"),
    )


def _replay_requests(
    spark: SparkSession, data_dir: str, starts: list[QueryStarter]
) -> str:
    requests_df = read_table(spark, data_dir, "score_requests")
    return replay_table(requests_df, new_run_dir(spark, "replay"), starts)


def _replay_transactions(
    spark: SparkSession, data_dir: str, columns: list[str], start: QueryStarter
) -> str:
    transactions_df = read_table(spark, data_dir, "txns").select(columns)
    return replay_table(
        transactions_df, new_run_dir(spark, "replay"), [start] * REPLAY_BATCHES
    )
