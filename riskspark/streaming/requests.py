"""Streaming jobs for scoring requests. Each query uses the model it was started with."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskspark.operators.decisions import (
    RESPONSE_SCHEMA,
    DECISION_SCHEMA,
    build_scoring_responses,
    with_decision,
)
from riskspark.operators.models import RiskModel
from riskspark.sources import files
from riskspark.sources.arrival import is_first_nearby
from riskspark.sources.keyed_table import KeyedTable
from riskspark.sources.outputs import read_with_quarantine
from riskspark.sources.requests import (
    deduplicate_requests,
    read_requests,
    request_parsing_context,
)
from riskspark.streaming.sinks import StreamConfig


def start_answering(
    stream: StreamConfig, model: RiskModel, file_format: str = "parquet"
) -> StreamingQuery:
    """Answer each request once, in `answers/kind=decisions` or `answers/kind=quarantine`.

    The ids of answered requests are remembered across restarts. So a new model is rolled out by
    restarting with it: earlier decisions stand, even if their requests are delivered again.
    """
    responses_df = _deduplicate_request_stream(
        _score_request_stream(stream, model, file_format)
    )
    return stream.append_with_quarantine(responses_df, "answers", "decisions")


def answers(spark: SparkSession, output: str) -> DataFrame:
    """Read the decisions and rejections committed by `start_answering`."""
    return read_with_quarantine(spark, output, "answers", RESPONSE_SCHEMA)


def start_latest_decisions(stream: StreamConfig, model: RiskModel) -> StreamingQuery:
    """Upsert the decision for each customer's latest accepted request (highest ID on ties)."""
    latest_df = (
        _score_request_stream(stream, model)
        .filter("reason IS NULL")
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("received_at", "request_id", "risk_probability")).alias(
                "latest"
            )
        )
        .select("customer_id", "latest.*")
    )
    return stream.upsert(
        with_decision(latest_df), latest_decisions(stream.spark, stream.output)
    )


def latest_decisions(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"customer_id string, request_id string, received_at timestamp_ntz, {DECISION_SCHEMA}"
    return KeyedTable(
        spark, files.join(output, "latest_decisions"), schema, ["customer_id"]
    )


def start_daily_outcomes(stream: StreamConfig, model: RiskModel) -> StreamingQuery:
    """Count distinct requests by received date and outcome (recommendation or rejection reason)."""
    outcomes_df = _score_request_stream(stream, model).selectExpr(
        "request_id",
        "date(received_at) AS received_date",
        "coalesce(reason, approval_recommendation) AS outcome",
        "credit_score",
    )
    counts_df = (
        _deduplicate_request_stream(outcomes_df)
        .groupBy("received_date", "outcome")
        .agg(
            F.count("*").alias("n_requests"), F.avg("credit_score").alias("mean_score")
        )
    )
    return stream.upsert(counts_df, daily_outcomes(stream.spark, stream.output))


def daily_outcomes(spark: SparkSession, output: str) -> KeyedTable:
    schema = "received_date date, outcome string, n_requests bigint, mean_score double"
    keys = ["received_date", "outcome"]
    return KeyedTable(spark, files.join(output, "daily_outcomes"), schema, keys)


def _deduplicate_request_stream(df: DataFrame) -> DataFrame:
    """Keep the first delivery of each request over the lifetime of the stream.

    Streaming deduplication has no map-side combine, so each task first applies a stateless filter.
    During a retry storm, only one duplicate in thousands is shuffled to the task for that ID.
    """
    return deduplicate_requests(df.filter(is_first_nearby("request_id")))


def _score_request_stream(
    stream: StreamConfig, model: RiskModel, file_format: str = "parquet"
) -> DataFrame:
    with request_parsing_context(stream.spark):
        return build_scoring_responses(
            read_requests(stream.reader(), stream.inbox, file_format), model
        )
