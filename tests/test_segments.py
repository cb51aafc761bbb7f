from datetime import datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from riskspark.jobs.prepare import label_customers
from riskspark.operators.features import compute_rfm_features
from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.segments import (
    ClusterFeatureScaler,
    RiskSegments,
    rank_segments,
)
from riskspark.plans import customers_sql, segments_sql
from tests.support import assert_same_rows, index_by_key, run_sql, create_input_df, txn
from tests.test_features import EDGE_CASE_TRANSACTIONS


@pytest.fixture(scope="module")
def customers(small):
    sql = f"FROM ({segments_sql.CLUSTER_INPUTS}) NATURAL JOIN ({customers_sql.RFM_FEATURES})"
    return run_sql(sql, small).to_pandas().set_index("customer_id")


@pytest.fixture(scope="module")
def archetype_cost(small):
    return (
        run_sql(segments_sql.CLUSTERS_FROM_CENTRES, small).to_pandas().sq_distance.sum()
    )


def squared_distances(points, centroids):
    return ((np.asarray(points)[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def riskiest(customers, clusters):
    means = customers.groupby(clusters).mean()
    ranks = (
        means.recency.rank(ascending=False)
        + means.frequency.rank()
        + means.monetary.rank()
    )
    return ranks.idxmin()


def test_ties_get_average_rank_and_lowest_cluster_id_is_flagged(spark):
    rows = [(0, 5, 20, 900), (2, 90, 4, 50), (1, 90, 2, 80)]
    segments_df = create_small_dataframe(
        spark, rows, "cluster int, recency int, frequency int, monetary int"
    )
    ranked = index_by_key(rank_segments(segments_df, "cluster"), "cluster")
    actual = {
        cluster: (row.recency_rank, row.risk_score, row.is_riskiest)
        for cluster, row in ranked.items()
    }
    assert actual == {0: (3, 9, False), 1: (1.5, 4.5, True), 2: (1.5, 4.5, False)}


def test_infinity_is_included_in_median_then_replaced_with_zero(spark):
    rfm_df = compute_rfm_features(
        create_input_df(spark, "txns", EDGE_CASE_TRANSACTIONS)
    )
    scaler = ClusterFeatureScaler().fit(rfm_df)
    unscaled = {
        customer_id: row.monetary_z * scaler.scales["monetary_z"]
        + scaler.means["monetary_z"]
        for customer_id, row in index_by_key(
            scaler.transform(rfm_df), "customer_id"
        ).items()
    }
    assert (unscaled["C"], unscaled["D"]) == approx((0, 2.024804), abs=1e-6)


def test_dormant_segment_is_flagged_and_saved_model_reproduces_labels(spark, folder):
    rfm_profiles = {
        "loyal": (2, 40, 5000),
        "casual": (30, 8, 500),
        "dormant": (300, 1, 20),
    }
    records = [
        txn(
            f"{segment} {i}",
            monetary * (1 + i / 100) / frequency,
            str(datetime(2024, 1, 1) - timedelta(recency)),
        )
        for segment, (recency, frequency, monetary) in rfm_profiles.items()
        for i in range(30)
        for _ in range(frequency)
    ]
    transactions_df = create_input_df(spark, "txns", records)
    labels_df = label_customers(transactions_df, folder)
    actual = {
        (customer_id.split()[0], cluster, is_high_risk)
        for customer_id, cluster, is_high_risk in labels_df.collect()
    }
    assert actual == {("loyal", 0, 0), ("casual", 1, 0), ("dormant", 2, 1)}
    relabelled_df = RiskSegments.load(f"{folder}/segments").transform(
        compute_rfm_features(transactions_df)
    )
    assert_same_rows(relabelled_df.select(labels_df.columns), labels_df)
