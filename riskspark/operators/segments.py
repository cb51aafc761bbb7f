"""RFM customer segmentation, and a proxy risk label for data with no recorded defaults.

Customers are clustered on log-transformed recency, frequency and monetary value (RFM). The cluster
with the least recent purchases, lowest frequency and lowest spend is labelled high risk.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators import kmeans
from riskspark.operators.cleaning import Standardiser, StandardiserModel
from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.quantiles import compute_exact_quantiles
from riskspark.operators.stages import FittedStage, Learner

LABEL = "is_high_risk"

# Maps each standardised clustering feature to its source column.
CLUSTER_FEATURES = {
    "recency_z": "recency_log",
    "frequency_z": "frequency_log",
    "monetary_z": "monetary_log",
}

# Initial centroids for an engaged, an average and a dormant customer.
INITIAL_CENTROIDS = ((-1.0, 1.0, 1.0), (0.0, 0.0, 0.0), (1.0, -1.0, -1.0))


def rank_segments(
    customers: DataFrame,
    segment_col: str,
    *extra_aggs: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per segment with its mean RFM values, their ranks and `extra_aggs`.

    Rank 1 is the least engaged on each measure, and ties get their average rank. `risk_score` is
    the sum of the ranks. `is_riskiest` flags the lowest score, with ties going to the lowest segment.
    """
    profile = customers.groupBy(*within, segment_col).agg(
        F.count("*").alias("n_customers"),
        *[
            F.avg(name).alias(f"mean_{name}")
            for name in ("recency", "frequency", "monetary")
        ],
        *extra_aggs,
    )
    window = Window.partitionBy(*within)

    def mean_rank(order_by: Column) -> Column:
        # The default window frame ends at the last tied row, so its count is that row's position.
        ordered_window = window.orderBy(order_by)
        return (F.rank().over(ordered_window) + F.count("*").over(ordered_window)) / 2

    ranks = {
        "recency_rank": mean_rank(F.desc("mean_recency")),
        "frequency_rank": mean_rank(F.asc("mean_frequency")),
        "monetary_rank": mean_rank(F.asc("mean_monetary")),
    }
    return (
        profile.withColumns(ranks)
        .withColumn("risk_score", F.expr(" + ".join(ranks)))
        .withColumn(
            "is_riskiest",
            F.row_number().over(window.orderBy("risk_score", segment_col)) == 1,
        )
    )


@dataclass(eq=False)
class ClusterFeatureScaler(Learner):
    """Fits a scaler for CLUSTER_FEATURES, replacing nulls with the median and infinities with 0."""

    def _fit(self, dataset: DataFrame) -> "AxisScalerModel":
        medians = compute_exact_quantiles(
            dataset,
            {name: F.col(log_col) for name, log_col in CLUSTER_FEATURES.items()},
            [0.5],
        )
        fill_values = {
            name: 0.0 if median is None or math.isinf(median) else median
            for name, (median,) in medians.items()
        }
        scaler = Standardiser(list(CLUSTER_FEATURES)).fit(
            _impute_cluster_features(dataset, fill_values)
        )
        return AxisScalerModel(fill_values, scaler.means, scaler.scales)


@dataclass(eq=False)
class AxisScalerModel(FittedStage):
    """Adds the standardised CLUSTER_FEATURES columns to rows of customer features."""

    fills: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaler = StandardiserModel(self.means, self.scales)
        return scaler.transform(_impute_cluster_features(dataset, self.fills))


def _impute_cluster_features(
    customers: DataFrame, fill_values: dict[str, float]
) -> DataFrame:
    def impute(name: str, log_col: str) -> Column:
        finite_or_null = F.expr(
            f"IF(abs({log_col}) = double('inf'), 0, nanvl({log_col}, NULL))"
        )
        return F.coalesce(finite_or_null, F.lit(fill_values[name]))

    return customers.withColumns(
        {name: impute(name, log_col) for name, log_col in CLUSTER_FEATURES.items()}
    )


@dataclass(eq=False)
class RiskSegmenter(Learner):
    """Fits `k` behavioural clusters to customer features and identifies the riskiest.

    Keeps the best of `starts` random initialisations. If `centres` is given, it is the only
    initialisation and determines the cluster IDs. The input is scanned several times and should be
    materialised.
    """

    k: int = 3
    starts: int = kmeans.STARTS
    seed: int = kmeans.SEED
    centres: kmeans.Centres | None = None

    def _fit(self, dataset: DataFrame) -> "RiskSegments":
        scaler = ClusterFeatureScaler().fit(dataset)
        scaled_df = scaler.transform(dataset)
        feature_cols = list(CLUSTER_FEATURES)
        if self.centres is None:
            clusters = kmeans.best_clusterings(
                scaled_df, feature_cols, [self.k], self.starts, self.seed
            )[self.k]
        else:
            clusters = kmeans.clustering_from(scaled_df, feature_cols, self.centres)
        model = RiskSegments(
            scaler, [c.centre for c in clusters], [c.mean for c in clusters], 0
        )
        riskiest = (
            rank_segments(model.transform(dataset), "cluster")
            .filter("is_riskiest")
            .collect()
        )
        return replace(model, riskiest=riskiest[0].cluster) if riskiest else model


@dataclass(eq=False)
class RiskSegments(FittedStage):
    """Adds CLUSTER_FEATURES, the nearest centroid's `cluster`, `sq_distance` and the proxy label.

    `sq_distance` is measured to `means`, the means of the fitted clusters. These differ from
    `centres` only by the final small centroid update, which k-means did not apply.
    """

    scaler: AxisScalerModel
    centres: kmeans.Centres
    means: kmeans.Centres
    riskiest: int

    def recentred(self) -> "RiskSegments":
        """Return a copy with the final centroid update applied, for assigning unseen rows."""
        return replace(self, centres=self.means)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_df = self.scaler.transform(dataset)
        clustered_df = scaled_df.withColumn(
            "cluster", kmeans.nearest_centre(list(CLUSTER_FEATURES), self.centres)
        )
        return clustered_df.withColumns(
            {
                "sq_distance": kmeans.squared_distance(
                    list(CLUSTER_FEATURES), self.means, "cluster"
                ),
                LABEL: (F.col("cluster") == self.riskiest).cast("int"),
            }
        )


def compare_cluster_counts(
    customers: DataFrame,
    cluster_counts: Sequence[int] = (2, 3, 4, 5),
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Return (k, cluster, centroid, n_customers, cost, is_riskiest) for the best fit at each k."""
    scaled_df = ClusterFeatureScaler().fit(customers).transform(customers)
    feature_cols = list(CLUSTER_FEATURES)
    clusterings = kmeans.best_clusterings(
        scaled_df, feature_cols, cluster_counts, seed=seed
    )
    sorted_clusterings = {k: sorted(clusters) for k, clusters in clusterings.items()}
    assignments = [
        kmeans.nearest_centre(feature_cols, [c.centre for c in clusters])
        for clusters in sorted_clusterings.values()
    ]
    cluster_by_k = F.map_from_arrays(
        F.lit(list(sorted_clusterings)), F.array(*assignments)
    )
    clustered_df = scaled_df.select("*", F.explode(cluster_by_k).alias("k", "cluster"))
    ranked_df = rank_segments(clustered_df, "cluster", within=["k"])
    riskiest_by_k = dict(
        ranked_df.filter("is_riskiest").select("k", "cluster").collect()
    )
    return create_small_dataframe(
        customers.sparkSession,
        [
            (
                k,
                cluster_id,
                *cluster.centre,
                cluster.size,
                cluster.cost,
                cluster_id == riskiest_by_k[k],
            )
            for k, clusters in sorted_clusterings.items()
            for cluster_id, cluster in enumerate(clusters)
        ],
        "k int, cluster int, recency_z double, frequency_z double, monetary_z double, "
        "n_customers bigint, cost double, is_riskiest boolean",
    )
