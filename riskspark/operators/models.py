"""Risk models that compute `risk_probability` from a row of activity totals.

Each model is self-contained, including its snapshot and fill values, so a row's probability never
depends on the other rows in the batch. Scoring jobs accept both scorecards and trained models.
"""

import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.numbers import double_literal, finite_or_default_sql, logistic
from riskspark.operators.classifiers import ClassifierModel
from riskspark.operators.cleaning import MedianImputerModel
from riskspark.operators.features import FEATURES, with_features
from riskspark.operators.stages import FittedStage
from riskspark.sources import files
from riskspark.sources.outputs import staging_path
from riskspark.sources.tables import SCHEMAS


class ModelNotFound(LookupError):
    """Raised when the requested model or model version does not exist."""


@dataclass(eq=False)
class FeatureState(FittedStage):
    """State shared by training and scoring; transforms activity totals into finite features.

    `snapshot` is an ISO 8601 string. `medians` holds each feature's fill value, in feature order.
    """

    snapshot: str
    medians: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return MedianImputerModel(self.medians).transform(
            with_features(dataset, self.snapshot)
        )


class RiskModel(FittedStage):
    """Adds the features as of `snapshot` (an ISO 8601 string), then `risk_probability`."""

    snapshot: str
    version: int | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score_features(with_features(dataset, self.snapshot))

    @abstractmethod
    def score_features(self, features: DataFrame) -> DataFrame:
        """Add `risk_probability` to rows that already contain the raw features."""


@dataclass(eq=False)
class Scorecard(RiskModel):
    """A logistic model with manually set weights; `terms` are (feature, fill value, weight)."""

    snapshot: str
    intercept: float
    terms: Sequence[tuple[str, float, float]]
    version: int | None = None

    def score_features(self, features: DataFrame) -> DataFrame:
        terms = [
            (double_literal(w), finite_or_default_sql(name, fill))
            for name, fill, w in self.terms
        ]
        probability = logistic(double_literal(self.intercept), terms)
        return features.withColumn("risk_probability", probability)


@dataclass(eq=False)
class TrainedModel(RiskModel):
    """A fitted classifier with the snapshot, medians and feature order used in training.

    `seed` is the training seed, and `clusters` is the cluster count for the proxy label, if any.
    """

    snapshot: str
    medians: dict[str, float]
    classifier: ClassifierModel
    version: int | None = None
    seed: int | None = None
    clusters: int | None = None

    def score_features(self, features: DataFrame) -> DataFrame:
        # The classifier scores imputed features, so save the raw values and restore them afterwards.
        with_raw_df = features.withColumn("_raw", F.struct(*self.medians))
        scored_df = self.classifier.transform(
            MedianImputerModel(self.medians).transform(with_raw_df)
        )
        return scored_df.drop(*self.medians).select("*", "_raw.*").drop("_raw")


def load_model(spark: SparkSession, path: str, version: int | None = None) -> RiskModel:
    """Load the given model version from `path`, defaulting to the latest.

    `path` is a versioned store of trained models, a single saved model, or a scorecard table.
    """
    if versions := list_published_versions(spark, path):
        return load_model(
            spark, _version_path(path, versions[-1] if version is None else version)
        )
    if files.exists(spark, files.join(path, "metadata")):
        candidates = [TrainedModel.read().session(spark).load(path)]
    else:
        candidates = load_scorecards(spark, path, newest=1 if version is None else None)
    for model in candidates:
        if version in (None, model.version):
            return model
    raise ModelNotFound(f"there is no version {version} at {path}")


def list_published_versions(spark: SparkSession, store: str) -> list[int]:
    """List the trained model versions in a store, in ascending order."""
    name_parts = (name.partition("=") for name in files.list_dir(spark, store))
    return sorted(
        int(version) for prefix, _, version in name_parts if prefix == "version"
    )


@contextmanager
def publishing(spark: SparkSession, model: TrainedModel, store: str) -> Iterator[int]:
    """Stage a model as the store's next version and yield that version number.

    The version is published only if the `with` block succeeds. Earlier versions are immutable.
    """
    version = max(list_published_versions(spark, store), default=0) + 1
    staged_path = staging_path(store)
    replace(model, version=version).write().session(spark).save(staged_path)
    yield version
    files.move(spark, staged_path, _version_path(store, version))


def _version_path(store: str, version: int) -> str:
    return files.join(store, f"version={version}")


def load_scorecards(
    spark: SparkSession, path: str, newest: int | None = None
) -> list[Scorecard]:
    """Load all scorecards from a table, or only the `newest` N, in ascending version order.

    Terms that are incomplete or reference an unknown feature are skipped.
    """
    if not files.exists(spark, path):
        raise ModelNotFound(f"there is no model at {path}")
    versions = (
        spark.read.schema(SCHEMAS["saved_models"])
        .parquet(path)
        .dropna()
        .selectExpr(
            "model_version", "string(snapshot_at)", "intercept", "array_compact(terms)"
        )
    )
    if newest:
        versions = versions.orderBy(F.desc("model_version")).limit(newest)
    scorecards = [
        Scorecard(
            snapshot,
            intercept,
            [tuple(t) for t in terms if _is_valid_term(*t)],
            version,
        )
        for version, snapshot, intercept, terms in versions.collect()
    ]
    if not scorecards:
        raise ModelNotFound(f"there is no model at {path}")
    return sorted(scorecards, key=lambda scorecard: scorecard.version)


def _is_valid_term(feature: str | None, *values: float | None) -> bool:
    return feature in FEATURES and all(
        x is not None and math.isfinite(x) for x in values
    )


def score_with_models(totals: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Score with all models in one pass, returning one row per input row and model.

    Adds `model_version`, `risk_probability` and `live_probability` (the last model's score).
    """
    scored_df, results = totals, []
    for index, model in enumerate(models):
        score_col = f"_probability_{index}"
        scored_df = model.transform(scored_df).withColumnRenamed(
            "risk_probability", score_col
        )
        version = F.lit(model.version).cast("bigint").alias("model_version")
        results.append(F.struct(version, F.col(score_col).alias("risk_probability")))
    live_probability = results[-1]["risk_probability"].alias("live_probability")
    return scored_df.select(
        *totals.columns, live_probability, F.inline(F.array(*results))
    )
