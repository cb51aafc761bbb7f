import numpy as np
import pytest
from pytest import approx

from riskspark.operators import metrics
from riskspark.operators.features import aggregate_customer_totals
from riskspark.operators.frames import create_small_dataframe
from riskspark.session import configured
from tests.support import index_by_key, pairwise_auc

COLUMNS = (["model"], "p", "y")


@pytest.fixture(scope="module")
def scored(spark):
    mixed = [(0.1, 0), (0.4, 0), (0.4, 1), (0.5, 1), (0.7, 0), (0.9, 1)]
    rows = [("mixed", *row) for row in mixed] + [("all good", 0.2, 0)]
    rows += [("zeros", 0.0, 0), ("zeros", -0.0, 1)]
    return create_small_dataframe(spark, rows, "model string, p double, y int")


def test_classification_metrics_match_known_values(scored):
    actual = index_by_key(metrics.evaluate(scored, *COLUMNS), "model")
    assert actual["mixed"][1:] == approx((6, 0.5, 0.5, 1 / 3, 0.4, 6.5 / 9))
    assert actual["all good"][1:] == (1, 1, 0, 0, 0, None)
    assert actual["zeros"].roc_auc == 0.5
    confusion = index_by_key(
        metrics.compute_classification_metrics(scored, *COLUMNS), "model"
    )
    assert confusion["mixed"][1:5] == (1, 1, 2, 2)


def test_tied_scores_share_one_cutoff(scored):
    curve = sorted(
        metrics.compute_cutoff_metrics(
            scored.filter("model = 'mixed'"), *COLUMNS
        ).collect()
    )
    expected = [
        (1, 0.9, 1, 0),
        (2, 0.7, 1, 1),
        (3, 0.5, 2, 1),
        (4, 0.4, 3, 2),
        (5, 0.1, 3, 3),
    ]
    assert [row[1:5] for row in curve] == expected


def test_exact_and_approx_roc_auc_match_pairwise_reference(spark):
    rng = np.random.default_rng(5)
    true_probs = rng.random(1500)
    labels = (rng.random(1500) < true_probs).astype(int)
    models = {
        "fine": true_probs,
        "coarse": true_probs.round(1),
        "crowded": 0.3 + true_probs * 1e-9,
    }
    rows = [
        (name, *row)
        for name, p in models.items()
        for row in zip(p.tolist(), labels.tolist())
    ]
    df = create_small_dataframe(spark, rows, "model string, p double, y int")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exact = index_by_key(metrics.roc_auc(df, *COLUMNS), "model")
    estimated = index_by_key(metrics.estimate_roc_auc(df, *COLUMNS), "model")
    for name, probabilities in models.items():
        assert exact[name].roc_auc == approx(
            pairwise_auc(probabilities, labels), abs=1e-12
        )
        assert estimated[name].roc_auc == approx(
            exact[name].roc_auc, abs=metrics.AUC_TOLERANCE
        )
        assert (
            estimated[name][1:3]
            == exact[name][1:3]
            == (labels.sum(), 1500 - labels.sum())
        )
