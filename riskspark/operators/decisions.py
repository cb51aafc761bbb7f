"""Lending decisions for probabilities, customers and requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions import lending
from riskspark.functions.numbers import finite_or_default
from riskspark.operators.features import aggregate_customer_totals, with_request_totals
from riskspark.operators.models import RiskModel, Scorecard
from riskspark.sources.requests import parse_requests

DECISION = ("risk_probability", "credit_score", "risk_grade", "approval_recommendation")
DECISION_SCHEMA = "risk_probability double, credit_score int, risk_grade string, approval_recommendation string"
RESPONSE_SCHEMA = (
    "request_id string, received_at timestamp_ntz, reason string, payload string, "
    f"customer_id string, model_version bigint, {DECISION_SCHEMA}"
)

_FEATURE_EFFECT_TYPE = "struct<relief: double, feature: string, feature_value: double>"


def with_decision(
    df: DataFrame, probability_col: str = "risk_probability"
) -> DataFrame:
    """Add the DECISION columns. An invalid probability makes all four null, rather than grade E."""
    raw_probability = F.col(probability_col)
    validated_df = df.withColumn(
        "risk_probability",
        F.when(lending.is_probability(raw_probability), raw_probability),
    )
    probability = F.col("risk_probability")
    return validated_df.withColumns(
        {
            "credit_score": lending.credit_score(probability),
            "risk_grade": lending.risk_grade(probability),
            "approval_recommendation": lending.recommendation(probability),
        }
    )


def compute_customer_decisions(transactions: DataFrame, model: RiskModel) -> DataFrame:
    """Return `customer_id` and the DECISION columns per customer in a flat transaction table."""
    scored_df = model.transform(aggregate_customer_totals(transactions))
    return with_decision(scored_df).select("customer_id", *DECISION)


def compute_adverse_action_reasons(
    transactions: DataFrame, scorecard: Scorecard, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` features that add the most risk for each customer who is not approved.

    `added_log_odds` is a feature's contribution relative to the scorecard's imputation value.
    Only features with a positive contribution are reported.
    """
    contributions: dict[str, list[Column]] = {}
    for feature, fill_value, weight in scorecard.terms:
        contributions.setdefault(feature, []).append(
            (finite_or_default(feature) - fill_value) * weight
        )
    effects = [
        F.struct(-sum(terms), F.lit(feature), finite_or_default(feature)).cast(
            _FEATURE_EFFECT_TYPE
        )
        for feature, terms in contributions.items()
    ]
    adverse_effects = F.filter(
        F.array(*effects).cast(f"array<{_FEATURE_EFFECT_TYPE}>"),
        lambda e: e["relief"] < 0,
    )
    not_approved = F.col("approval_recommendation") != "Approve"
    top_reasons = F.when(not_approved, F.slice(F.sort_array(adverse_effects), 1, top_n))
    return (
        with_decision(scorecard.transform(aggregate_customer_totals(transactions)))
        .select("*", F.posexplode(top_reasons))
        .selectExpr(
            "customer_id",
            "risk_grade",
            "pos + 1 AS reason_rank",
            "col.feature",
            "col.feature_value",
            "-col.relief AS added_log_odds",
        )
    )


def build_scoring_responses(raw_requests: DataFrame, model: RiskModel) -> DataFrame:
    """Build one response per request. Rows are scored independently, so streaming is supported.

    Accepted requests get the customer ID, model version and DECISION columns. Rejected requests
    get only the rejection `reason` and the raw `payload`.
    """
    scored_df = model.transform(with_request_totals(parse_requests(raw_requests)))
    responses_df = scored_df.select(
        "request_id",
        "received_at",
        "reason",
        F.expr("IF(reason IS NULL, NULL, payload) AS payload"),
        F.expr("IF(reason IS NULL, customer_id, NULL) AS customer_id"),
        F.when(F.isnull("reason"), model.version).cast("bigint").alias("model_version"),
        F.expr("IF(reason IS NULL, risk_probability, NULL) AS risk_probability"),
    )
    return with_decision(responses_df)


def with_range_checks(scores_df: DataFrame, probability_col: str) -> DataFrame:
    """Add a `reason` for missing or invalid probabilities and a `bad_score` out-of-range flag.

    A probability just below 0 can still truncate to a valid credit score.
    """
    probability = F.col(probability_col)
    is_missing = F.isnull(probability) | F.isnan(probability)
    score = lending.raw_score(probability)
    is_in_range = (score >= lending.MIN_CREDIT_SCORE) & (
        score < lending.MAX_CREDIT_SCORE + 1
    )
    reason = F.when(is_missing, "missing").when(
        ~lending.is_probability(probability), "bad_probability"
    )
    return scores_df.withColumns(
        {"reason": reason, "bad_score": ~is_missing & ~is_in_range}
    )


def range_check_summary(checked_df: DataFrame, group_col: str) -> DataFrame:
    """Count the outcomes of `with_range_checks` per group."""
    return checked_df.groupBy(group_col).agg(
        F.expr("count(*) AS n_scores"),
        F.expr("count_if(reason = 'missing') AS n_missing"),
        F.expr("count_if(reason = 'bad_probability') AS n_bad_probability"),
        F.expr("count_if(bad_score) AS n_bad_score"),
        F.expr("count_if(reason IS NULL) AS n_valid"),
    )
