"""Queries for request validation and credit decisions."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.jobs import score
from riskspark.operators.decisions import (
    DECISION,
    compute_adverse_action_reasons,
    with_decision,
)
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.plans.inputs import read_score_requests, load_live_model
from riskspark.sources import requests
from riskspark.sources.files import new_run_dir
from riskspark.sources.tables import read_table, table_path


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each request; any invalid transaction rejects the whole request."""
    return score.validate_requests(
        read_score_requests(spark, data_dir), new_run_dir(spark, "validate")
    )


def request_validation_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, requiring positive amounts, and flag those that fail only that rule."""
    output_dir = new_run_dir(spark, "validate")
    return score.validate_requests(
        read_score_requests(spark, data_dir), output_dir, positive_amounts=True
    )


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors by request, transaction and field."""
    with requests.request_parsing_context(spark):
        parsed_df = requests.parse_requests(read_score_requests(spark, data_dir))
        return checkpoint_to_shared_dir(requests.explode_field_errors(parsed_df))


def request_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted requests into typed transaction rows."""
    with requests.request_parsing_context(spark):
        parsed_df = requests.parse_requests(read_score_requests(spark, data_dir))
        return checkpoint_to_shared_dir(requests.flatten(parsed_df))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with the live model and quarantine invalid ones."""
    requests_path = table_path(data_dir, "score_requests")
    model_path = table_path(data_dir, "saved_models")
    return score.score_requests(
        spark, requests_path, model_path, new_run_dir(spark, "score")
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the live model and return the credit decisions."""
    transactions_df = read_table(spark, data_dir, "txns")
    model_path = table_path(data_dir, "saved_models")
    return score.score_customers(
        transactions_df, model_path, new_run_dir(spark, "score")
    )


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three adverse action reasons for each customer who is not approved."""
    return compute_adverse_action_reasons(
        read_table(spark, data_dir, "txns"), load_live_model(spark, data_dir)
    )


def credit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a credit score, risk grade and recommendation from each external probability."""
    decisions_df = with_decision(
        read_table(spark, data_dir, "outside_scores"), "reported_probability"
    )
    return decisions_df.select("score_id", "customer_id", *DECISION)


def decision_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the probabilities per external scorer that would produce an out-of-range decision."""
    scores_df = read_table(spark, data_dir, "outside_scores")
    return score.validate_external_scores(scores_df, new_run_dir(spark, "validate"))
