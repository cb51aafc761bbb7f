"""Build cleaned features, risk labels and training tables from transactions.

Each job aggregates the transactions to one row per customer once and checkpoints the result.
Imputation, scaling and clustering are then fitted on this much smaller table.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskspark.jobs.ingest import ingest_exports
from riskspark.operators.cleaning import MedianImputer, MedianImputerModel
from riskspark.operators.features import (
    DEFAULT_SNAPSHOT,
    FEATURES,
    compute_customer_features,
    compute_rfm_features,
)
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.kmeans import SEED
from riskspark.operators.models import FeatureState
from riskspark.operators.segments import LABEL, RiskSegmenter
from riskspark.sources.outputs import save_model, write_table

DEFAULT_N_CLUSTERS = 3


class PreparedData(NamedTuple):
    """Imputed rows with finite FEATURES, the fitted feature state, and the rows before imputation.

    `clusters` is the number of clusters used to derive the proxy label, if any.
    """

    rows: DataFrame
    state: FeatureState
    raw: DataFrame
    clusters: int | None = None

    def fill_report(self) -> DataFrame:
        """Return imputation statistics as (feature, n_finite, n_filled, fill_value)."""
        return MedianImputerModel(self.state.medians).fill_report(self.raw)


def clean_features(
    transactions: DataFrame,
    output_dir: str,
    snapshot: date = DEFAULT_SNAPSHOT,
    rank_error: float | None = None,
) -> PreparedData:
    """Write median-imputed `features` for every customer and save the `feature_state`."""
    customers = checkpoint_to_shared_dir(
        compute_customer_features(transactions, snapshot)
    )
    return _impute_and_save(customers, snapshot, output_dir, "features", rank_error)


def segment_customers(
    transactions: DataFrame,
    output_dir: str,
    snapshot: date = DEFAULT_SNAPSHOT,
    n_clusters: int = DEFAULT_N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers on RFM features, save the `segments` model and return the assignments."""
    return _fit_and_assign_segments(
        checkpoint_to_shared_dir(compute_rfm_features(transactions, snapshot)),
        output_dir,
        n_clusters,
        seed,
    )


def label_customers(
    transactions: DataFrame,
    output_dir: str,
    snapshot: date = DEFAULT_SNAPSHOT,
    n_clusters: int = DEFAULT_N_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Write proxy `labels` (customer_id, cluster, is_high_risk), with one high-risk cluster."""
    segmented = segment_customers(transactions, output_dir, snapshot, n_clusters, seed)
    return write_table(
        segmented.select("customer_id", "cluster", LABEL), output_dir, "labels"
    )


def prepare_with_proxy_label(
    transactions: DataFrame,
    output_dir: str,
    snapshot: date = DEFAULT_SNAPSHOT,
    n_clusters: int = DEFAULT_N_CLUSTERS,
    seed: int = SEED,
) -> PreparedData:
    """Write `training_data` labelled by clustering, and save `feature_state` and `segments`.

    The label is derived from three of the features. A model trained on it learns to identify the
    least engaged cluster, so it predicts default only to the extent that cluster membership does.
    """
    customers = checkpoint_to_shared_dir(
        compute_customer_features(transactions, snapshot)
    )
    segmented = _fit_and_assign_segments(customers, output_dir, n_clusters, seed)
    labelled = segmented.select("customer_id", *FEATURES, "cluster", LABEL)
    return _impute_and_save(labelled, snapshot, output_dir, "training_data")._replace(
        clusters=n_clusters
    )


def prepare_with_outcomes(
    transactions: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> PreparedData:
    """Write `training_data` labelled by (customer_id, defaulted) outcomes; save `feature_state`."""
    labels = outcomes.selectExpr("customer_id", f"defaulted AS {LABEL}").filter(
        f"{LABEL} IN (0, 1)"
    )
    labelled = checkpoint_to_shared_dir(
        compute_customer_features(transactions, snapshot).join(labels, "customer_id")
    )
    return _impute_and_save(labelled, snapshot, output_dir, "training_data")


def prepare_from_exports(
    spark: SparkSession,
    exports_path: str,
    output_dir: str,
    header: str | None = None,
    snapshot: date = DEFAULT_SNAPSHOT,
    n_clusters: int = DEFAULT_N_CLUSTERS,
    seed: int = SEED,
) -> PreparedData:
    """Ingest CSV exports, quarantine malformed lines and prepare proxy-labelled training data."""
    transactions = ingest_exports(spark, exports_path, output_dir, header)
    return prepare_with_proxy_label(
        transactions, output_dir, snapshot, n_clusters, seed
    )


def _fit_and_assign_segments(
    customers: DataFrame, output_dir: str, n_clusters: int, seed: int
) -> DataFrame:
    segment_model = RiskSegmenter(n_clusters, seed=seed).fit(customers)
    save_model(segment_model, output_dir, "segments")
    return segment_model.transform(customers)


def _impute_and_save(
    customers: DataFrame,
    snapshot: date,
    output_dir: str,
    table_name: str,
    rank_error: float | None = None,
) -> PreparedData:
    imputer = MedianImputer(FEATURES, rank_error).fit(customers)
    state = FeatureState(str(snapshot), imputer.medians)
    save_model(state, output_dir, "feature_state")
    return PreparedData(
        write_table(imputer.transform(customers), output_dir, table_name),
        state,
        customers,
    )
