"""Model review jobs: version ranking, random forest explanations and walk-forward validation."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.times import timestamp_ntz_literal
from riskspark.jobs.prepare import PreparedData
from riskspark.jobs.train import MODEL, split_customers
from riskspark.operators import backtests, features, metrics, shapley
from riskspark.operators.classifiers import (
    FOREST,
    LOGISTIC,
    Classifier,
    FitLimits,
    Forest,
    Hyperparameters,
    to_json_string,
)
from riskspark.operators.cleaning import MedianImputer, Standardiser
from riskspark.operators.features import FEATURES
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.models import RiskModel
from riskspark.operators.segments import INITIAL_CENTROIDS, LABEL, RiskSegmenter
from riskspark.operators.stages import FittedStage
from riskspark.operators.trees import TreeModel
from riskspark.session import run_concurrently
from riskspark.sources import files
from riskspark.sources.outputs import append_run_history, save_model, write_table


def rank_models(
    transactions: DataFrame,
    outcomes: DataFrame,
    models: Sequence[RiskModel],
    history_dir: str,
) -> DataFrame:
    """Rank models on observed outcomes and append the ranking to `run_history` in `history_dir`."""
    totals = features.aggregate_customer_totals(transactions)
    return append_run_history(
        backtests.leaderboard(totals, outcomes, models), history_dir
    )


@dataclass(eq=False)
class ExplainableForest(FittedStage):
    """Adds `risk_probability`. `baseline` holds the reference feature values for explanations."""

    forest: TreeModel
    setting: Hyperparameters
    baseline: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.forest.transform(dataset)


def explain_forest(
    data: PreparedData, output_dir: str, params: Hyperparameters = FOREST.default
) -> DataFrame:
    """Fit a random forest on the training split and compute Shapley values for every customer.

    Saves the `model` with the feature medians across all customers as its baseline, and writes
    `explanations` computed from that saved model.
    """
    spark = data.rows.sparkSession
    split_df = split_customers(data.rows)
    # Leaves are read from MLlib's model files, so train with MLlib regardless of tree depth.
    fitted = Classifier(Forest(), FEATURES, LABEL, params).fit(
        split_df.filter("split_name = 'train'")
    )
    baseline = MedianImputer(FEATURES).fit(data.rows).medians
    path = save_model(
        ExplainableForest(fitted.predictor, params, baseline), output_dir, MODEL
    )

    model = ExplainableForest.read().session(spark).load(path)
    leaves = shapley.read_leaves(
        spark, files.join(path, "forest", "ensemble"), len(FEATURES)
    )
    explanations = shapley.compute_shapley_values(
        model.transform(split_df), leaves, model.baseline
    ).select(
        *["customer_id", "feature", "feature_value", "baseline_value", "contribution"],
        *["base_probability", "risk_probability", "split_name"],
        F.lit(to_json_string(model.setting)).alias("params"),
    )
    return write_table(explanations, output_dir, "explanations")


def run_walk_forward_validation(
    transactions: DataFrame, snapshots: Sequence[date], output_dir: str
) -> DataFrame:
    """Fit a logistic model per snapshot, test it on the next without refitting; write `validation`.

    Each snapshot uses only transactions that both occurred and were loaded before it, and has its
    own proxy label. `roc_auc` is measured against the next snapshot's label. `lapse_auc` uses an
    outcome independent of clustering: an existing customer made no purchase before the next
    snapshot. Each model is trained on all `n_train` customers in its snapshot.
    """
    spark = transactions.sparkSession
    dates = sorted(set(snapshots))
    if len(dates) < 2:
        raise ValueError("walking forward needs at least two snapshots")
    timestamped = transactions.filter("ts IS NOT NULL")
    totals = features.compute_snapshot_totals(
        timestamped, dates, known_at="greatest(ts, loaded_at)"
    )
    history = features.with_features(
        totals, F.col("snapshot_date").cast("timestamp_ntz")
    )
    history = checkpoint_to_shared_dir(
        history.select("snapshot_date", "customer_id", *FEATURES)
    )

    def label_snapshot(snapshot: date) -> DataFrame:
        customers = history.filter(F.col("snapshot_date") == snapshot)
        return (
            RiskSegmenter(centres=INITIAL_CENTROIDS).fit(customers).transform(customers)
        )

    labelled = run_concurrently(spark, label_snapshot, dates)

    def fit_and_predict(fold: int) -> DataFrame:
        stages = [MedianImputer(FEATURES), Standardiser(FEATURES)]
        stages.append(
            Classifier(
                LOGISTIC, FEATURES, LABEL, limits=FitLimits(max_rows=sys.maxsize)
            )
        )
        model = Pipeline(stages=stages).fit(labelled[fold])
        return model.transform(labelled[fold].union(labelled[fold + 1])).select(
            F.lit(dates[fold]).alias("snapshot_date"),
            (F.col("snapshot_date") > dates[fold]).alias("is_test"),
            *["customer_id", "risk_probability", LABEL],
        )

    scored = reduce(
        DataFrame.union, run_concurrently(spark, fit_and_predict, range(len(dates) - 1))
    )
    scored = scored.join(
        _find_buyers(timestamped, dates), ["snapshot_date", "customer_id"], "left"
    )
    outcome = F.expr(f"IF(is_test, {LABEL}, int(bought IS NULL))")
    return write_table(
        _build_validation_report(
            checkpoint_to_shared_dir(scored.withColumn("y", outcome))
        ),
        output_dir,
        "validation",
    )


def _find_buyers(transactions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return customers with a purchase at or after each snapshot and before the next."""
    period_start = F.coalesce(
        *[
            F.when(F.col("ts") >= timestamp_ntz_literal(day), day)
            for day in reversed(dates)
        ]
    )
    bought = F.lit(True).alias("bought")
    return transactions.select(
        period_start.alias("snapshot_date"), "customer_id", bought
    ).distinct()


def _build_validation_report(scored: DataFrame) -> DataFrame:
    group_cols = ["snapshot_date", "is_test"]
    summary = scored.groupBy(group_cols).agg(
        F.count("*").alias("n"),
        F.avg(LABEL).alias("rate"),
        F.avg("risk_probability").alias("mean"),
    )
    split_metrics = summary.join(
        metrics.roc_auc(scored, group_cols, "risk_probability", "y"), group_cols
    )
    return split_metrics.groupBy("snapshot_date").agg(
        F.expr("max(n) FILTER (WHERE NOT is_test) AS n_train"),
        F.expr("max(n) FILTER (WHERE is_test) AS n_test"),
        F.expr("max(rate) FILTER (WHERE NOT is_test) AS train_rate"),
        F.expr("max(rate) FILTER (WHERE is_test) AS test_rate"),
        F.expr("max(mean) FILTER (WHERE is_test) AS mean_probability"),
        F.expr("max(roc_auc) FILTER (WHERE is_test) AS roc_auc"),
        F.expr("max(roc_auc) FILTER (WHERE NOT is_test) AS lapse_auc"),
    )
