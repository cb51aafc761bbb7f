"""Hyperparameter grids, training and cross-validation for the three model families."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from riskspark.functions.numbers import quoted
from riskspark.operators.deep_forest import Grove, grow_forest
from riskspark.operators.frames import (
    checkpoint_to_shared_dir,
    repartition_by_key,
    compute_task_count,
)
from riskspark.operators.logistic import Problem, fit_logistic, predict_held_out
from riskspark.operators.metrics import roc_auc
from riskspark.operators.sampling import stratified_folds, stratified_sample
from riskspark.operators.splits import Growth
from riskspark.operators.stages import FittedStage, Learner
from riskspark.operators.trees import GBTClassifier, RandomForestClassifier, TreeModel
from riskspark.session import run_concurrently

SEED = 42
# MLlib's maximum tree depth, used in place of an unlimited depth.
DEEPEST_TREE = 30
# Each level of a boosted tree does little work per row, so smaller tasks are mostly overhead.
BOOSTING_ROWS_PER_TASK = 100_000

Hyperparameters = dict[str, Any]


@dataclass(frozen=True)
class FitLimits:
    """Training data limits for one fit. Validation scores and predictions always cover every row.

    Larger tables are downsampled to `max_rows` by hash, stratified by class and fold. This bounds
    the cost of the thousands of boosting passes and the size of a deep forest.

    MLlib bootstraps a forest per partition, so the partition count affects the model and is saved
    with it. Unless `partitions` is set, it is derived from the row count, never the cluster size.
    """

    max_rows: int = 200_000
    partitions: int | None = None


@dataclass(eq=False)
class Examples:
    """A dataset of (key, label, fold) and finite `features`, split into `folds` folds.

    `fitted` is the subset of `size` rows used for training.
    """

    rows: DataFrame
    fitted: DataFrame
    features: list[str]
    size: int
    folds: int
    partitions: int

    @cached_property
    def vectors(self) -> DataFrame:
        """`fitted` as vectors, checkpointed to truncate the lineage sent with every task."""
        vectors_df = checkpoint_to_shared_dir(
            self.assembled(repartition_by_key(self.fitted, "key", self.partitions))
        )
        # Declare the class count in the metadata so that each fit skips a scan to infer it.
        return vectors_df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        ).persist()

    def assembled(self, df: DataFrame) -> DataFrame:
        assembler = VectorAssembler(inputCols=self.features, outputCol="features")
        return assembler.transform(df).select("features", "label", "fold")

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *_) -> None:
        if "vectors" in vars(self):
            self.vectors.unpersist()


def prepare_examples(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    key: str = "customer_id",
    folds: int = 1,
    seed: int = SEED,
    limits: FitLimits = FitLimits(),
) -> Examples:
    """Validate a training table's labels and assign stratified folds. `key` must be unique."""
    labelled_df = table.selectExpr(
        f"{quoted(key)} AS key",
        f"double({quoted(label)}) AS label",
        *map(quoted, features),
    )
    count_exprs = ("count(*)", "count_if(label = 0)", "count_if(label = 1)")
    n_rows, n_good, n_bad = labelled_df.selectExpr(*count_exprs).first()
    if min(n_good, n_bad) < folds or n_good + n_bad < n_rows:
        raise ValueError(
            f"{label!r} must be 0 or 1, with both classes at least {folds} time(s)"
        )
    if folds == 1:
        folds_df = train_df = labelled_df.selectExpr("*", "0 AS fold")
    else:
        folds_df = train_df = stratified_folds(labelled_df, "key", "label", folds, seed)
    if n_rows > limits.max_rows:
        strata_df = folds_df.selectExpr("*", "2 * fold + int(label) AS _stratum")
        sample_df = stratified_sample(
            strata_df, "key", "_stratum", limits.max_rows, seed
        )
        train_df = checkpoint_to_shared_dir(sample_df.drop("_stratum"))
        n_rows = train_df.count()
    n_partitions = limits.partitions or compute_task_count(n_rows)
    return Examples(folds_df, train_df, list(features), n_rows, folds, n_partitions)


class Trial(NamedTuple):
    """A batch of cross-validation fits. `run` returns ROC AUC keyed by (candidate index, fold)."""

    passes: int
    run: Callable[[], dict[tuple[int, int], float]]


class ModelFamily(ABC):
    """A classifier type with a search `grid` and `default` hyperparameters for untuned fits."""

    name: str
    grid: dict[str, tuple]
    default: Hyperparameters

    def settings(self) -> list[Hyperparameters]:
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    def draw(self, n_candidates: int, seed: int = SEED) -> list[Hyperparameters]:
        """Sample hyperparameter combinations from the grid without replacement."""
        candidates = self.settings()
        return [
            candidates[i]
            for i in np.random.RandomState(seed).permutation(len(candidates))[
                :n_candidates
            ]
        ]

    def fit(
        self, examples: Examples, params: Hyperparameters, seed: int = SEED
    ) -> "ClassifierModel":
        """Fit a model with the given hyperparameters on all folds."""
        predictor = self._fit(examples, params, seed)
        return ClassifierModel(self.name, params, examples.features, predictor)

    @abstractmethod
    def trials(
        self, examples: Examples, candidates: Sequence[Hyperparameters], seed: int
    ) -> list[Trial]:
        """Build the trials that fit and score every candidate with each fold held out in turn."""

    @abstractmethod
    def _fit(
        self, examples: Examples, params: Hyperparameters, seed: int
    ) -> FittedStage:
        """Fit and return a stage that adds `risk_probability`."""


class Logistic(ModelFamily):
    name = "LogisticRegression"
    grid = {"C": (0.01, 0.1, 1, 10), "penalty": ("l1", "l2")}
    default = {"C": 1, "penalty": "l2"}

    def trials(
        self, examples: Examples, candidates: Sequence[Hyperparameters], seed: int
    ) -> list[Trial]:
        """Return a single trial, since all candidates and folds share each pass over the data."""
        n_folds = examples.folds
        problems = [
            Problem(params["C"], params["penalty"], fold)
            for params in candidates
            for fold in range(n_folds)
        ]

        def evaluate_folds() -> dict:
            models = fit_logistic(
                examples.fitted, examples.features, problems, examples.size
            )
            predictions_df = predict_held_out(examples.rows, problems, models)
            auc_rows = roc_auc(
                predictions_df, ["problem"], "probability", "label"
            ).collect()
            return {divmod(row.problem, n_folds): row.roc_auc for row in auc_rows}

        return [Trial(passes=100, run=evaluate_folds)]

    def _fit(
        self, examples: Examples, params: Hyperparameters, seed: int
    ) -> FittedStage:
        problem = Problem(params["C"], params["penalty"])
        return fit_logistic(
            examples.fitted, examples.features, [problem], examples.size
        )[0]


class _MLlibTreeFamily(ModelFamily):
    """Base class for tree ensembles trained with MLlib.

    MLlib's `CrossValidator` does not expose per-fold scores, and blocks on the slowest candidate
    in each fold. Here each (candidate, fold) pair runs as an independent trial.
    """

    def trials(
        self, examples: Examples, candidates: Sequence[Hyperparameters], seed: int
    ) -> list[Trial]:
        # Materialise the cache before the trials access it concurrently.
        examples.vectors.count()

        def evaluate_fold(candidate_index: int, fold: int) -> dict:
            predictions_df = self._held_out(
                examples, candidates[candidate_index], seed, fold
            )
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="probability", numBins=0
            )
            return {(candidate_index, fold): evaluator.evaluate(predictions_df)}

        return [
            Trial(self._passes(params), partial(evaluate_fold, candidate_index, fold))
            for candidate_index, params in enumerate(candidates)
            for fold in range(examples.folds)
        ]

    def _fit(
        self, examples: Examples, params: Hyperparameters, seed: int
    ) -> FittedStage:
        model = self._estimator(params, seed).fit(self._vectors(examples))
        return TreeModel(examples.features, model, examples.size, self._tasks(examples))

    def _held_out(
        self, examples: Examples, params: Hyperparameters, seed: int, fold: int
    ) -> DataFrame:
        """Fit on the other folds and return `label` and `probability` for every row in `fold`."""
        model = self._estimator(params, seed).fit(
            self._vectors(examples).filter(f"fold <> {fold}")
        )
        return model.transform(
            examples.assembled(examples.rows.filter(f"fold = {fold}"))
        )

    def _tasks(self, examples: Examples) -> int:
        """Return the number of tasks per training pass."""
        return examples.partitions

    def _vectors(self, examples: Examples) -> DataFrame:
        n_tasks = self._tasks(examples)
        return (
            examples.vectors.coalesce(n_tasks)
            if n_tasks < examples.partitions
            else examples.vectors
        )

    @abstractmethod
    def _passes(self, params: Hyperparameters) -> int:
        """Estimate the number of passes over the data that one fit needs."""

    @abstractmethod
    def _estimator(self, params: Hyperparameters, seed: int) -> Estimator:
        """Build the MLlib estimator for the given hyperparameters."""


class Forest(_MLlibTreeFamily):
    name = "RandomForest"
    grid = {
        "max_depth": (5, 10, 15, None),
        "min_samples_split": (2, 5, 10),
        "n_estimators": (50, 100, 200),
    }
    default = {"max_depth": 5, "min_samples_split": 10, "n_estimators": 50}

    def _passes(self, params: Hyperparameters) -> int:
        # One pass grows a level of many trees at once, but is more expensive as a result.
        return (params["max_depth"] or DEEPEST_TREE) * params["n_estimators"] // 10

    def _estimator(self, params: Hyperparameters, seed: int) -> Estimator:
        depth = params["max_depth"] or DEEPEST_TREE
        return RandomForestClassifier(
            numTrees=params["n_estimators"],
            maxDepth=depth,
            # MLlib's minimum size applies to the child nodes, not to the node being split.
            minInstancesPerNode=math.ceil(params["min_samples_split"] / 2),
            featureSubsetStrategy="sqrt",
            # Deep trees are too large to serialise with every task.
            cacheNodeIds=depth > 10,
            seed=seed,
        )


class BranchedForest(Forest):
    """A random forest that uses MLlib only for shallow trees or small datasets.

    Otherwise it uses `deep_forest`, which applies the same rules with its own random sampling.
    """

    shallow_depth = 5
    few_rows = 50_000

    def _fit(
        self, examples: Examples, params: Hyperparameters, seed: int
    ) -> FittedStage:
        if self._is_small(examples, params):
            return super()._fit(examples, params, seed)
        forest = self._grow(examples, examples.fitted, params, seed)
        return forest.as_model(examples.rows.sparkSession, examples.size)

    def _held_out(
        self, examples: Examples, params: Hyperparameters, seed: int, fold: int
    ) -> DataFrame:
        if self._is_small(examples, params):
            return super()._held_out(examples, params, seed, fold)
        forest = self._grow(
            examples, examples.fitted.filter(f"fold <> {fold}"), params, seed
        )
        predictions_df = forest.predict(examples.rows.filter(f"fold = {fold}"))
        return predictions_df.selectExpr("label", "risk_probability AS probability")

    def _is_small(self, examples: Examples, params: Hyperparameters) -> bool:
        depth = params["max_depth"] or DEEPEST_TREE
        return depth <= self.shallow_depth or examples.size < self.few_rows

    def _grow(
        self,
        examples: Examples,
        train_df: DataFrame,
        params: Hyperparameters,
        seed: int,
    ) -> Grove:
        estimator = self._estimator(params, seed)
        tree_params = (
            estimator.getNumTrees(),
            estimator.getMaxDepth(),
            estimator.getMinInstancesPerNode(),
        )
        return grow_forest(
            train_df, examples.features, Growth(*tree_params, seed), examples.partitions
        )


class Boosting(_MLlibTreeFamily):
    name = "GradientBoosting"
    grid = {
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (3, 5, 7),
        "n_estimators": (50, 100, 200),
    }
    default = {"learning_rate": 0.1, "max_depth": 3, "n_estimators": 50}

    def _passes(self, params: Hyperparameters) -> int:
        return (params["max_depth"] + 1) * params["n_estimators"]

    def _tasks(self, examples: Examples) -> int:
        return min(examples.partitions, max(2, examples.size // BOOSTING_ROWS_PER_TASK))

    def _estimator(self, params: Hyperparameters, seed: int) -> Estimator:
        return GBTClassifier(
            maxIter=params["n_estimators"],
            stepSize=params["learning_rate"],
            maxDepth=params["max_depth"],
            seed=seed,
        )


# Ordered from most to least interpretable; ties in model selection go to the earlier family.
FAMILIES = LOGISTIC, FOREST, BOOSTING = Logistic(), BranchedForest(), Boosting()


def cross_validate(
    examples: Examples,
    candidates_by_family: Mapping[ModelFamily, Sequence[Hyperparameters]],
    seed: int = SEED,
) -> dict[ModelFamily, list[list[float]]]:
    """Return the exact out-of-fold ROC AUC for each family, hyperparameter candidate and fold.

    All fits run independently in one thread pool, with the longest scheduled first.
    """
    trials = [
        (family, trial)
        for family, candidates in candidates_by_family.items()
        for trial in family.trials(examples, candidates, seed)
    ]
    trials.sort(key=lambda entry: -entry[1].passes)
    results = run_concurrently(
        examples.rows.sparkSession, lambda entry: entry[1].run(), trials
    )
    aucs = {
        family: np.empty((len(candidates), examples.folds))
        for family, candidates in candidates_by_family.items()
    }
    for (family, _), result in zip(trials, results):
        for index, auc in result.items():
            aucs[family][index] = auc
    return {family: auc_matrix.tolist() for family, auc_matrix in aucs.items()}


def to_json_string(params: Hyperparameters) -> str:
    return json.dumps(params, sort_keys=True)


@dataclass(eq=False)
class Classifier(Learner):
    """Fits a model family on finite `features`, using `setting` or its default hyperparameters."""

    family: ModelFamily
    features: Sequence[str]
    label: str
    setting: Hyperparameters | None = None
    key: str = "customer_id"
    seed: int = SEED
    limits: FitLimits = FitLimits()

    def _fit(self, dataset: DataFrame) -> "ClassifierModel":
        column_args = (self.features, self.label, self.key)
        with prepare_examples(
            dataset, *column_args, seed=self.seed, limits=self.limits
        ) as examples:
            return self.family.fit(
                examples, self.setting or self.family.default, self.seed
            )


@dataclass(eq=False)
class ClassifierModel(FittedStage):
    """Adds `risk_probability`, the probability of class 1, and stores the training metadata."""

    model_type: str
    setting: Hyperparameters
    features: list[str]
    predictor: FittedStage

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predictor.transform(dataset)
