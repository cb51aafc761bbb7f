import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from riskspark.operators import quantiles, running
from riskspark.operators.frames import create_small_dataframe
from riskspark.session import configured

PROBABILITIES = (0, 0.25, 0.5, 0.95, 1)


def compute_quantiles(spark, values, probabilities=PROBABILITIES):
    df = create_small_dataframe(spark, [[value] for value in values], "x double")
    return quantiles.compute_exact_quantiles(df, {"x": F.col("x")}, probabilities)["x"]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_exact_quantiles_match_numpy(spark, values):
    assert compute_quantiles(spark, values) == approx(
        np.quantile(values, PROBABILITIES), rel=1e-9
    )


@pytest.mark.parametrize(
    "values",
    [
        pytest.param(
            1e9 + np.random.default_rng(1).lognormal(0, 3, 3000) * 1e-3, id="crowded"
        ),
        pytest.param(
            np.r_[np.full(1000, 7.0), np.linspace(6.9, 7.1, 2000)], id="one hot value"
        ),
        pytest.param(
            1 + np.arange(3000) * np.finfo(float).eps, id="neighbouring doubles"
        ),
        pytest.param(np.arange(-1500, 1500) * 5e-324, id="smallest doubles"),
    ],
)
def test_bucket_refinement_converges_to_target_rank(spark, monkeypatch, values):
    monkeypatch.setattr(quantiles, "FAN_OUT", 16)
    expected = np.quantile(values, PROBABILITIES)
    assert compute_quantiles(spark, values.tolist()) == approx(
        expected, rel=3e-16, abs=5e-324
    )


def test_quantiles_ignore_null_and_nan_but_include_infinities(spark):
    assert compute_quantiles(spark, [1.0, 2.0, None, 3.0, math.nan, 10.0], [0.5]) == [
        2.5
    ]
    assert compute_quantiles(
        spark, [-math.inf, -0.0, 0.0, 4.0, math.inf], [0.1, 0.5]
    ) == [-math.inf, 0]
    assert (
        compute_quantiles(spark, [None], [0.5])
        == compute_quantiles(spark, [], [0.5])
        == [None]
    )


def test_running_totals_span_partitions_of_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(running, "PIECE_BITS", 4)
    rows = [("hot", position, position % 7) for position in range(900)]
    rows += [(None, position, 2) for position in range(50)] + [("single", 0, 5)]
    df = create_small_dataframe(spark, rows, "g string, position int, n int")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = running.with_running_totals(
            df, ["g"], [F.desc("position")], ["n"]
        ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.running_n == sum(
            n for g, pos, n in rows if g == row.g and pos >= row.position
        )
        assert row.total_n == sum(n for g, _, n in rows if g == row.g)
