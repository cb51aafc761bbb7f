import json

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from riskspark.jobs import encode, score
from riskspark.operators import classifiers
from riskspark.operators.classifiers import (
    FAMILIES,
    FOREST,
    LOGISTIC,
    Boosting,
    FitLimits,
    Forest,
)
from riskspark.operators.features import FEATURES, with_features
from riskspark.operators.frames import create_small_dataframe
from riskspark.plans import (
    customers_sql,
    encodings,
    encodings_sql,
    inputs,
    segments_sql,
    training,
)
from riskspark.plans.exports_sql import CSV_INGEST
from tests.support import assert_same_rows, pairwise_auc, run_sql


class ShallowForest(Forest):
    grid = {"max_depth": (2, 4), "min_samples_split": (5,), "n_estimators": (5,)}


class ShortBoosting(Boosting):
    grid = {"learning_rate": (0.1,), "max_depth": (2,), "n_estimators": (2, 3)}


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def fit_ridge_logistic(x, y, c):
    """Fit L2 logistic regression locally with Newton's method; return the intercept and weights."""
    design = np.c_[np.ones(len(x)), x]
    ridge = np.diag([0] + [1 / c] * x.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ coefficients)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
        coefficients -= np.linalg.solve(
            hessian, design.T @ (p - y) + ridge @ coefficients
        )
    return coefficients


def assert_optimality_conditions(x, y, penalty, c, intercept, weights, objective):
    """Assert first-order optimality, which is necessary and sufficient for a convex objective."""
    z = intercept + x @ weights
    penalty_term = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    assert objective == approx(
        c * (np.logaddexp(0, z) - y * z).sum() + penalty_term, rel=1e-9
    )
    gradient = c * (sigmoid(z) - y) @ x
    if penalty == "l2":
        residual = gradient + weights
    else:
        residual = np.where(
            weights == 0, gradient - gradient.clip(-1, 1), gradient + np.sign(weights)
        )
    assert (sigmoid(z) - y).mean() == approx(0, abs=1e-4)
    assert residual / (c * len(y) * np.abs(x).mean(axis=0)) == approx(0, abs=2e-4)


@pytest.fixture(scope="module")
def awkward():
    """Return (x, y) with duplicate, near-duplicate, constant and noise features and one outlier."""
    rng = np.random.default_rng(6)
    spend = rng.lognormal(8, 1, 900)
    signal = rng.normal(size=900)
    y = (rng.random(900) < sigmoid(signal + spend / 2e4)).astype(int)
    spend[0], y[0] = 1e7, 0
    x = np.c_[
        signal, signal, spend, spend.round(2), np.full(900, 3.0), rng.normal(size=900)
    ]
    return x, y


def create_training_examples(spark, x, y, **options):
    feature_cols = [f"x{i}" for i in range(x.shape[1])]
    rows = [
        (i, label, *row) for i, (label, row) in enumerate(zip(y.tolist(), x.tolist()))
    ]
    schema = "id int, y int, " + ", ".join(f"{name} double" for name in feature_cols)
    return classifiers.prepare_examples(
        create_small_dataframe(spark, rows, schema), feature_cols, "y", "id", **options
    )


def test_cross_validation_uses_out_of_fold_predictions(spark, awkward):
    x, y = awkward[0][:, [0, 5]], awkward[1]
    examples = create_training_examples(spark, x, y, folds=3)
    folds = np.array([row.fold for row in sorted(examples.rows.collect())])
    param_grid = [{"C": c, "penalty": "l2"} for c in (0.01, 10)]
    candidates = {LOGISTIC: param_grid}
    for params, aucs in zip(
        param_grid, classifiers.cross_validate(examples, candidates)[LOGISTIC]
    ):
        for fold, auc in enumerate(aucs):
            holdout_mask = folds == fold
            weights = fit_ridge_logistic(
                x[~holdout_mask], y[~holdout_mask], params["C"]
            )[1:]
            assert auc == approx(
                pairwise_auc(x[holdout_mask] @ weights, y[holdout_mask]), abs=1e-4
            )


def test_forest_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    train_df = spark.range(60_000).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) > cos(3 * id)) AS y"
    )
    params = {**FOREST.default, "max_depth": 2, "n_estimators": 3}
    results = []
    for cores in (1, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        estimator = classifiers.Classifier(FOREST, ["x"], "y", params, key="id")
        model = estimator.fit(train_df.repartition(cores))
        results.append(
            (model.predictor.partitions, model.transform(train_df.limit(99)).collect())
        )
    assert results[0] == results[1] and results[0][0] == 2


def test_boosting_avoids_small_partitions(spark):
    train_df = spark.range(200_000).selectExpr(
        "id", "sin(id) AS x", "int(sin(id) > cos(3 * id)) AS y"
    )
    params = {**Boosting.default, "n_estimators": 1}
    model = classifiers.Classifier(Boosting(), ["x"], "y", params, key="id").fit(
        train_df
    )
    assert (model.predictor.n_rows, model.predictor.partitions) == (200_000, 2)


def test_row_limited_fit_is_stratified_and_evaluated_on_all_rows(spark, awkward):
    x, y = awkward[0][:, [0, 5]], awkward[1]
    examples = create_training_examples(
        spark, x, y, folds=3, limits=FitLimits(max_rows=300)
    )
    sample_mask = np.isin(
        np.arange(900), [row.key for row in examples.fitted.collect()]
    )
    assert 300 <= sample_mask.sum() == examples.size <= 306 and y[
        sample_mask
    ].mean() == approx(y.mean(), 0.02)
    holdout_mask = np.array([row.fold == 0 for row in sorted(examples.rows.collect())])
    weights = fit_ridge_logistic(
        x[sample_mask & ~holdout_mask], y[sample_mask & ~holdout_mask], 1
    )[1:]
    ((auc, _, _),) = classifiers.cross_validate(
        examples, {LOGISTIC: [LOGISTIC.default]}
    )[LOGISTIC]
    assert auc == approx(
        pairwise_auc(x[holdout_mask] @ weights, y[holdout_mask]), abs=1e-4
    )


def test_single_class_training_data_is_rejected(spark, awkward):
    with pytest.raises(ValueError, match="both classes"):
        create_training_examples(spark, awkward[0], np.zeros(900, int))


def test_sampled_params_are_distinct_reproducible_and_in_grid():
    for family in FAMILIES:
        candidates = family.draw(5)
        assert candidates == family.draw(5) != family.draw(5, seed=1)
        assert len({json.dumps(params) for params in candidates}) == 5
        assert all(
            params in family.settings() for params in [*candidates, family.default]
        )


def test_penalty_grid_satisfies_optimality_conditions(spark, small):
    sql = f"FROM ({segments_sql.CLUSTER_INPUTS}) NATURAL JOIN ({segments_sql.OUTCOMES})"
    train_pdf = run_sql(sql, small).to_pandas()
    x = train_pdf.filter(like="_z").to_numpy()
    y = train_pdf.defaulted.to_numpy()
    grid = training.logistic_penalty_grid(spark, small).collect()
    assert len({row[:2] for row in grid}) == 8 and {row.n for row in grid} == {len(y)}
    for penalty, c, _, intercept, *weights, objective in grid:
        assert_optimality_conditions(
            x, y, penalty, float(c), intercept, np.array(weights), objective
        )


def test_woe_scorecard_matches_reference_fit(spark, small):
    feature_cols = list(inputs.APPLICATION_CATEGORICAL_COLUMNS)
    train_pdf = (
        run_sql(encodings_sql.WOE_ENCODE, small).to_pandas().dropna(subset="defaulted")
    )
    scoring_pdf = (
        run_sql(encodings_sql.WOE_TRANSFORM, small)
        .to_pandas()
        .sort_values("application_id")
    )
    intercept, *weights = fit_ridge_logistic(
        train_pdf[feature_cols].to_numpy(), train_pdf.defaulted.to_numpy(), c=1
    )
    rows = sorted(encodings.woe_logistic_decisions(spark, small).collect())
    expected = sigmoid(intercept + scoring_pdf[feature_cols].to_numpy() @ weights)
    assert [row.risk_probability for row in rows] == approx(expected, abs=5e-4)


def test_blended_decisions_match_reference_fit(spark, small):
    def join_rfm_features(sql):
        join_sql = (
            f"FROM ({sql}) LEFT JOIN ({customers_sql.RFM_FEATURES}) USING (customer_id)"
        )
        return run_sql(join_sql, small).to_pandas().replace([np.inf, -np.inf], np.nan)

    train_pdf = join_rfm_features(encodings_sql.WOE_ENCODE).dropna(subset="defaulted")
    applications_sql = f"SELECT application_id, {', '.join(inputs.APPLICATION_NUMERIC_COLUMNS)} FROM new_applicants"
    scoring_pdf = join_rfm_features(
        f"FROM ({encodings_sql.WOE_TRANSFORM}) NATURAL JOIN ({applications_sql})"
    )
    feature_cols = ["recency_log", "frequency_log", "monetary_log"]
    feature_cols += [
        *inputs.APPLICATION_NUMERIC_COLUMNS,
        *inputs.APPLICATION_CATEGORICAL_COLUMNS,
    ]
    medians = train_pdf[feature_cols].median()
    x = train_pdf[feature_cols].fillna(medians).to_numpy()
    y = train_pdf.defaulted.to_numpy()
    intercept, *weights = fit_ridge_logistic(x, y, c=1)
    x_scoring = (
        scoring_pdf.sort_values("application_id")[feature_cols]
        .fillna(medians)
        .to_numpy()
    )
    rows = sorted(encodings.blended_decisions(spark, small).collect())
    expected = sigmoid(intercept + x_scoring @ weights)
    assert [row.risk_probability for row in rows] == approx(expected, abs=5e-4)


@pytest.mark.parametrize(
    "query", [training.fit_logistic, training.fit_forest, training.fit_boosting]
)
def test_models_predict_held_out_defaults(spark, small, query):
    predictions_pdf = query(spark, small).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split_name == "test"]
    assert (
        len(test_pdf) == -(-len(predictions_pdf) // 5)
        and predictions_pdf.params.nunique() == 1
    )
    assert predictions_pdf.risk_probability.between(0, 1).all()
    assert (
        predictions_pdf.prediction == (predictions_pdf.risk_probability > 0.5)
    ).all()
    auc = pairwise_auc(test_pdf.risk_probability, test_pdf.is_high_risk)
    baseline_pdf = test_pdf.merge(
        run_sql(customers_sql.RFM_FEATURES, small).to_pandas()
    )
    assert auc >= max(
        0.65, pairwise_auc(baseline_pdf.recency, baseline_pdf.is_high_risk) - 0.02
    )


def test_random_search_selects_highest_mean_auc(spark, small):
    candidates = sorted(training.random_search(spark, small).collect())
    assert [row.candidate for row in candidates] == [1, 2, 3, 4, 5]
    assert all(row.mean_auc == approx(np.mean(row[3:6])) for row in candidates)
    best = max(candidates, key=lambda row: row.mean_auc)
    assert [row for row in candidates if row.is_chosen] == [
        best
    ] and best.mean_auc >= 0.6


def test_prepared_features_match_reference_on_parseable_records(spark, small):
    prepared_df = training.prepare_training_data(spark, small)
    sql = customers_sql.impute_medians_sql(customers_sql.features_sql(CSV_INGEST))
    assert_same_rows(prepared_df.select("customer_id", *FEATURES), run_sql(sql, small))
    risk_flags = prepared_df.select("cluster", "is_high_risk").distinct().collect()
    assert sorted(row.is_high_risk for row in risk_flags) == [0, 0, 1]
