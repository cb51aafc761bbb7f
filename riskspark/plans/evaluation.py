"""Queries that evaluate external scorers and saved models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.lending import is_probability
from riskspark.jobs import review
from riskspark.operators import backtests, metrics
from riskspark.operators.decisions import compute_customer_decisions
from riskspark.operators.drift import compute_psi
from riskspark.operators.features import (
    FEATURES,
    compute_customer_features,
    with_features,
)
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.lookups import join_outcomes
from riskspark.plans.inputs import (
    accepted_request_totals,
    load_live_model,
    load_model_versions,
    build_observed_training_data,
)
from riskspark.sources import files
from riskspark.sources.files import new_run_dir
from riskspark.sources.tables import read_outcomes, read_table

QUARTERLY_SNAPSHOTS = (
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2023, 10, 1),
    date(2024, 1, 1),
)
# Config key for a persistent leaderboard history directory; defaults to the shared directory.
HISTORY_SETTING = "spark.riskspark.history.dir"

_BY_SCORER = {
    "by": ["scorer"],
    "probability": "reported_probability",
    "label": "defaulted",
}


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each external scorer."""
    return metrics.compute_classification_metrics(
        _read_labelled_scores(spark, data_dir), **_BY_SCORER
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external scorer."""
    return metrics.roc_auc(_read_labelled_scores(spark, data_dir), **_BY_SCORER)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's ROC AUC to within 0.005, without a sort."""
    estimates = metrics.estimate_roc_auc(
        _read_labelled_scores(spark, data_dir), **_BY_SCORER
    )
    return estimates.withColumnRenamed("roc_auc", "auc_estimate")


def score_cutoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC and precision-recall curves for choosing a decline cutoff."""
    return metrics.compute_cutoff_metrics(
        _read_labelled_scores(spark, data_dir), **_BY_SCORER
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model against observed outcomes and append the run to a shared history."""
    transactions = read_table(spark, data_dir, "txns")
    outcomes = read_outcomes(spark, data_dir)
    base_dir = spark.conf.get(HISTORY_SETTING, None) or files.get_shared_dir(spark)
    history_dir = files.join(base_dir, "riskspark", "leaderboard")
    return review.rank_models(
        transactions, outcomes, load_model_versions(spark, data_dir), history_dir
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the data available at each quarterly snapshot and evaluate it on the next quarter."""
    transactions = read_table(spark, data_dir, "txns")
    return review.run_walk_forward_validation(
        transactions, QUARTERLY_SNAPSHOTS, new_run_dir(spark, "validation")
    )


def forest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each labelled customer's random forest probability."""
    training_data = build_observed_training_data(spark, data_dir)
    return review.explain_forest(training_data, new_run_dir(spark, "explanations"))


def grade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live model's risk grades against observed default rates."""
    decisions = compute_customer_decisions(
        read_table(spark, data_dir, "txns"), load_live_model(spark, data_dir)
    )
    return backtests.grade_backtest(decisions, read_outcomes(spark, data_dir))


def model_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk grades of accepted requests between each older model and the live model."""
    models = load_model_versions(spark, data_dir)
    return backtests.version_shift(accepted_request_totals(spark, data_dir), models)


def grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between risk grades from quarter to quarter."""
    transactions = read_table(spark, data_dir, "txns")
    return backtests.grade_migration(
        transactions, load_live_model(spark, data_dir), QUARTERLY_SNAPSHOTS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for incoming requests against the customer base."""
    baseline = checkpoint_to_shared_dir(
        compute_customer_features(read_table(spark, data_dir, "txns"))
    )
    incoming = with_features(accepted_request_totals(spark, data_dir))
    return compute_psi(baseline, incoming, FEATURES)


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "outside_scores")
    valid_scores = scores.filter(is_probability(F.col("reported_probability")))
    return join_outcomes(valid_scores, read_outcomes(spark, data_dir))
