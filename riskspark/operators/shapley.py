"""Exact Shapley values for a random forest's predicted probability, relative to one baseline row.

Each leaf is a hyperrectangle in feature space. A coalition takes its features from the input row
and the rest from the baseline. It reaches a leaf if it includes every feature where the baseline is
out of bounds and excludes every feature where the row is. This game has closed-form Shapley values
(Lundberg et al. 2020), and the forest's values are their sum over all leaves.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.numbers import quoted
from riskspark.sources import files

# Leaves are broadcast; this limits the broadcast to tens of megabytes.
MAX_NODES = 500_000
_MAX_CELLS_PER_BATCH = 2**21


class ForestLeaves(NamedTuple):
    """Each leaf's feature bounds (`low < x <= high`) and probability contribution (`worth`)."""

    low: np.ndarray
    high: np.ndarray
    worth: np.ndarray

    def probability(self, row: np.ndarray) -> float:
        return float(
            self.worth[((self.low < row) & (row <= self.high)).all(axis=1)].sum()
        )


def read_leaves(spark: SparkSession, model_path: str, n_features: int) -> ForestLeaves:
    """Read the leaves of a saved MLlib random forest. All features must be continuous."""
    nodes_df = spark.read.parquet(files.join(model_path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.take(MAX_NODES + 1)}
    if len(nodes) > MAX_NODES:
        raise ValueError(f"a forest of over {MAX_NODES} nodes is too large to explain")

    unbounded = np.full(n_features, np.inf)
    stack = [(key, -unbounded, unbounded) for key in sorted(nodes) if key[1] == 0]
    n_trees, leaves = len(stack), []
    while stack:
        key, low, high = stack.pop()
        node = nodes[key]
        if node.leftChild < 0:
            leaves.append(
                (low, high, node.impurityStats[1] / sum(node.impurityStats) / n_trees)
            )
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left_high, right_low = high.copy(), low.copy()
        left_high[feature], right_low[feature] = min(high[feature], threshold), max(
            low[feature], threshold
        )
        stack.append(((node.treeID, node.leftChild), low, left_high))
        stack.append(((node.treeID, node.rightChild), right_low, high))
    return ForestLeaves(*map(np.array, zip(*leaves)))


def compute_shapley_values(
    df: DataFrame, leaves: ForestLeaves, baseline: Mapping[str, float]
) -> DataFrame:
    """Explode each row by feature, adding (feature, feature_value, baseline_value, contribution).

    A row's contributions sum to its predicted probability minus the baseline's `base_probability`.
    """
    baseline_values = np.array(list(baseline.values()))
    n_features = len(baseline)
    baseline_outside = ~(
        (leaves.low < baseline_values) & (baseline_values <= leaves.high)
    )
    # weights[a, b] is the Shapley weight of each of `a` required features when `b` others are excluded.
    counts = range(n_features + 1)
    weights = np.array(
        [[1 / (a * math.comb(a + b, a)) if a else 0 for b in counts] for a in counts]
    )
    broadcast_leaves = df.sparkSession.sparkContext.broadcast(
        (*leaves, baseline_outside)
    )
    chunk_size = max(_MAX_CELLS_PER_BATCH // baseline_outside.size, 1)

    # The UDF references nothing from this package, so executors do not need it installed.
    @F.arrow_udf("array<double>")
    def compute_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        low, high, leaf_values, required = broadcast_leaves.value
        n_required = required.sum(axis=1)
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(-1, 1, n_features)
            contributions = np.empty((len(values), n_features))
            for start in range(0, len(values), chunk_size):
                chunk = values[start : start + chunk_size]
                excluded = (chunk <= low) | (chunk > high)
                n_excluded = excluded.sum(axis=2)
                reachable_values = leaf_values * ~(excluded & required).any(axis=2)
                gains = np.einsum(
                    "rl,lf->rf",
                    reachable_values * weights[n_required, n_excluded],
                    required,
                )
                losses = np.einsum(
                    "rl,rlf->rf",
                    reachable_values * weights[n_excluded, n_required],
                    excluded,
                )
                contributions[start : start + chunk_size] = gains - losses
            yield pa.ListArray.from_arrays(
                np.arange(0, contributions.size + 1, n_features), contributions.ravel()
            )

    feature_values = F.array(*map(quoted, baseline)).cast("array<double>")
    by_feature = F.arrays_zip(
        F.lit(list(baseline)).alias("feature"),
        feature_values.alias("feature_value"),
        F.lit(baseline_values.tolist()).alias("baseline_value"),
        compute_contributions(feature_values).alias("contribution"),
    )
    base_probability = F.lit(leaves.probability(baseline_values)).alias(
        "base_probability"
    )
    return df.select("*", F.inline(by_feature), base_probability)
