"""Batch scoring jobs and validation of their inputs and outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators import decisions
from riskspark.operators.decisions import DECISION
from riskspark.operators.frames import ensure_min_parallelism
from riskspark.operators.models import load_model
from riskspark.sources import outputs
from riskspark.sources.requests import (
    deduplicate_requests,
    parse_requests,
    read_requests,
    request_parsing_context,
)

DECISIONS = "decisions"


def score_requests(
    spark: SparkSession,
    requests_path: str,
    model: str,
    output_dir: str,
    file_format: str = "parquet",
    version: int | None = None,
) -> DataFrame:
    """Score each distinct request at `requests_path` with the model at `model`; return decisions.

    Writes `answers/kind=decisions`, and rejected requests with their reason and raw payload to
    `answers/kind=quarantine`. A rerun overwrites both. If the model is missing, no data is read or
    written. `version` defaults to the highest model version and is stored with each decision.
    """
    risk_model = load_model(spark, model, version)
    raw_requests = ensure_min_parallelism(
        read_requests(spark.read, requests_path, file_format)
    )
    with request_parsing_context(spark):
        responses = deduplicate_requests(
            decisions.build_scoring_responses(raw_requests, risk_model)
        )
        saved_df = outputs.write_with_quarantine(
            responses, output_dir, "answers", DECISIONS
        )
    return outputs.filter_by_kind(saved_df, DECISIONS).select(
        "request_id", "customer_id", *DECISION
    )


def score_customers(
    transactions: DataFrame, model: str, output_dir: str, version: int | None = None
) -> DataFrame:
    """Score every customer in `transactions` with the given model version (default: highest).

    Overwrites the `decisions` table with the returned rows and their `model_version`.
    """
    risk_model = load_model(transactions.sparkSession, model, version)
    scored = decisions.compute_customer_decisions(transactions, risk_model)
    versioned = scored.withColumn(
        "model_version", F.lit(risk_model.version).cast("bigint")
    )
    return outputs.write_table(versioned, output_dir, DECISIONS).select(scored.columns)


def validate_requests(
    raw_requests: DataFrame, output_dir: str, *, positive_amounts: bool = False
) -> DataFrame:
    """Write each distinct request and its payload to `requests/kind=accepted` or the quarantine.

    Returns (request_id, accepted, reason, n_bad), plus `only_strict` if `positive_amounts` is set.
    """
    validation_cols = [
        "reason",
        "n_bad",
        *(["only_strict"] if positive_amounts else []),
    ]
    with request_parsing_context(raw_requests.sparkSession):
        parsed = parse_requests(raw_requests, positive_amounts=positive_amounts)
        validated = deduplicate_requests(
            parsed.select(*raw_requests.columns, *validation_cols)
        )
        saved_df = outputs.write_with_quarantine(
            validated, output_dir, "requests", "accepted"
        )
    return saved_df.selectExpr(
        "request_id", "reason IS NULL AS accepted", *validation_cols
    )


def validate_external_scores(scores: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine missing or out-of-range third-party probabilities; return counts per scorer."""
    validated = decisions.with_range_checks(scores, "reported_probability")
    outputs.write_table(
        validated.filter("reason IS NOT NULL"), output_dir, outputs.QUARANTINE
    )
    return decisions.range_check_summary(validated, "scorer")
