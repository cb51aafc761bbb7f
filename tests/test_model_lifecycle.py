"""Tests for model run history, Shapley explanations and walk-forward validation."""

import math
from datetime import date

import numpy as np
import pytest
from pytest import approx

from riskspark.jobs import review, score
from riskspark.operators import shapley
from riskspark.operators.classifiers import FOREST, Classifier
from riskspark.operators.features import FEATURES
from riskspark.operators.frames import create_small_dataframe
from riskspark.plans import customers_sql, evaluation
from riskspark.session import configured
from riskspark.sources.tables import read_table
from tests.support import pairwise_auc, run_sql
from tests.test_segments import riskiest, squared_distances
from tests.test_training import fit_ridge_logistic, sigmoid


def test_leaderboard_runs_append_to_run_history(spark, tiny, folder):
    with configured(spark, {evaluation.HISTORY_SETTING: folder}):
        row_counts = [
            evaluation.model_leaderboard(spark, tiny).count() for _ in range(2)
        ]
    runs = spark.read.parquet(f"{folder}/riskspark/leaderboard/run_history").groupBy(
        "run_id"
    )
    assert [row["count"] for row in runs.count().collect()] == row_counts == [3, 3]


def test_shapley_values_match_brute_force_enumeration(spark, folder):
    rng = np.random.default_rng(2)
    feature_names = list("abcd")
    x = rng.normal(size=(400, 4)).round(1)
    y = (x[:, 0] * x[:, 1] + x[:, 2] + rng.normal(size=400) > 0).astype(int)
    schema = "id int, y int, " + ", ".join(f"{name} double" for name in feature_names)
    df = create_small_dataframe(
        spark, [(i, int(y[i]), *x[i].tolist()) for i in range(400)], schema
    )
    forest = Classifier(
        FOREST, feature_names, "y", {**FOREST.default, "n_estimators": 5}, "id"
    ).fit(df)
    forest.predictor.ensemble.save(f"{folder}/forest")
    baseline = np.array([0.05, -0.3, 0.0, x[0, 3]])

    subsets = np.arange(16)[:, None] >> np.arange(4) & 1
    coalition_rows = [
        (i, mask, *np.where(subset, x[i], baseline).tolist())
        for i in range(20)
        for mask, subset in enumerate(subsets)
    ]
    scored = forest.transform(
        create_small_dataframe(spark, coalition_rows, schema)
    ).collect()
    probs = {(row.id, row.y): row.risk_probability for row in scored}
    leaves = shapley.read_leaves(spark, f"{folder}/forest", 4)
    sample_df = df.where("id < 20")
    explanations = shapley.compute_shapley_values(
        sample_df, leaves, dict(zip(feature_names, baseline))
    ).collect()
    assert len(explanations) == 80
    for row in explanations:
        bit = 1 << feature_names.index(row.feature)
        weighted_marginals = [
            (probs[row.id, mask | bit] - probs[row.id, mask])
            / math.comb(3, mask.bit_count())
            / 4
            for mask in range(16)
            if not mask & bit
        ]
        assert (row.contribution, row.base_probability) == approx(
            (sum(weighted_marginals), probs[0, 0])
        )


def test_contributions_sum_to_prediction_minus_baseline(spark, small):
    actual = evaluation.forest_explanations(spark, small).toPandas()
    by_customer = actual.groupby("customer_id")
    deltas = by_customer.risk_probability.first() - by_customer.base_probability.first()
    assert by_customer.contribution.sum().to_numpy() == approx(
        deltas.to_numpy(), abs=1e-9
    )
    assert (
        actual.contribution[actual.feature_value == actual.baseline_value] == 0
    ).all()
    by_feature = actual.groupby("feature")
    assert by_feature.baseline_value.first().tolist() == approx(
        by_feature.feature_value.median()
    )


def _get_features_and_labels_as_of(snapshot_date: date, data_dir: str):
    txns_sql = (
        f"FROM txns WHERE ts < '{snapshot_date}' AND loaded_at < '{snapshot_date}'"
    )
    sql = customers_sql.features_sql(txns_sql, snapshot=f"TIMESTAMP '{snapshot_date}'")
    customers = run_sql(sql, data_dir).to_pandas().set_index("customer_id")
    log_rfm = customers[["recency_log", "frequency_log", "monetary_log"]]
    log_rfm = log_rfm.fillna(log_rfm.median()).replace(-np.inf, 0)
    points = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = review.INITIAL_CENTROIDS
    for _ in range(300):
        clusters = squared_distances(points, centroids).argmin(axis=1)
        centroids = points.groupby(clusters).mean()
    labels = (clusters == riskiest(customers, clusters)).astype(int)
    return customers[list(FEATURES)].replace(-np.inf, np.nan), labels


@pytest.mark.parametrize("default_max_rows", [Classifier.limits.max_rows, 100])
def test_walk_forward_validation_matches_single_process_reference(
    spark, small, folder, monkeypatch, default_max_rows
):
    # All customers must be used, even if a snapshot exceeds the classifier's default row limit.
    monkeypatch.setitem(vars(Classifier.limits), "max_rows", default_max_rows)
    train_date = date(2023, 7, 1)
    test_date = date(2023, 10, 1)
    txns_df = read_table(spark, small, "txns")
    (actual,) = review.run_walk_forward_validation(
        txns_df, [test_date, train_date], folder
    ).collect()

    (x_train, y_train), (x_test, y_test) = _get_features_and_labels_as_of(
        train_date, small
    ), _get_features_and_labels_as_of(test_date, small)
    imputed = x_train.fillna(x_train.median())
    scaled_train, scaled_test = (
        ((x.fillna(x_train.median()) - imputed.mean()) / imputed.std(ddof=0)).to_numpy()
        for x in (x_train, x_test)
    )
    intercept, *weights = fit_ridge_logistic(scaled_train, y_train, c=1)
    p_train, p_test = (
        sigmoid(intercept + x @ weights) for x in (scaled_train, scaled_test)
    )
    active_ids = run_sql(
        f"FROM txns WHERE ts >= '{train_date}' AND ts < '{test_date}'", small
    )["customer_id"]
    lapsed = ~x_train.index.isin(active_ids.to_pylist())
    assert actual[:5] == (
        train_date,
        len(x_train),
        len(x_test),
        approx(y_train.mean()),
        approx(y_test.mean()),
    )
    expected_metrics = (
        p_test.mean(),
        pairwise_auc(p_test, y_test),
        pairwise_auc(p_train, lapsed),
    )
    assert actual[5:] == approx(expected_metrics, abs=5e-4)
