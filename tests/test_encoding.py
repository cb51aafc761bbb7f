import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pytest import approx
from riskspark.operators.cleaning import MedianImputer, Standardiser
from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.one_hot import OneHotEncoder, Preprocessor, PreprocessorModel

GOOD_BAD_COUNTS = {"a": (40, 10), "b": (18, 2), "c": (10, 16), None: (2, 2)}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (c, y)
        for c, counts in GOOD_BAD_COUNTS.items()
        for y in (0, 1)
        for _ in range(counts[y])
    ]
    rows_with_ids = [(f"id{i}", *row, 1.0) for i, row in enumerate(rows)]
    return create_small_dataframe(
        spark, rows_with_ids, "id string, kind string, y int, income double"
    )


def test_imputer_uses_exact_medians_of_finite_values(spark):
    rows = [
        (v, None) for v in (1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf, -math.inf)
    ]
    df = create_small_dataframe(spark, rows, "x double, empty int")
    model = MedianImputer(["x", "empty"]).fit(df)
    assert model.transform(df).collect()[3:] == [(10.0, 0.0)] + [(2.5, 0.0)] * 4


def test_standardiser_uses_population_stddev_and_centres_constants(spark):
    df = create_small_dataframe(
        spark, [(1, 0.1), (3, 0.1)] * 11, "x int, constant double"
    )
    scaled_df = Standardiser(["x", "constant"]).fit(df).transform(df)
    assert scaled_df.take(2) == [(approx(-1), 0), (approx(1), 0)]


def test_one_hot_indices_are_ordered_by_column_then_code_point(spark):
    train_rows = [("b", "x"), ("B", None), ("\U0001f381", "missing"), ("Ａ", "x")]
    model = OneHotEncoder(["p", "q"]).fit(
        create_small_dataframe(spark, train_rows, "p string, q string")
    )
    names = [row.slot_name for row in sorted(model.slots.collect())]
    assert names == ["p=B", "p=b", "p=Ａ", "p=\U0001f381", "q=missing", "q=x"]
    test_df = create_small_dataframe(
        spark, [(0, "b", None), (1, None, "new")], "n int, p string, q string"
    )
    assert dict(model.transform(test_df).select("n", "ones").collect()) == {
        0: [1, 4],
        1: [],
    }


def test_feature_vectors_match_sparse_matrix_entries(spark, folder):
    schema = "n int, age int, job string, home string"
    train_df = create_small_dataframe(
        spark, [(0, 20, "a", "x"), (1, 40, "b", None), (2, None, "a", "x")], schema
    )
    Preprocessor(["age"], ["job", "home"]).fit(train_df).save(f"{folder}/model")
    model = PreprocessorModel.load(f"{folder}/model")
    test_df = create_small_dataframe(
        spark, [(0, None, "b", "x"), (1, 50, "unseen", None)], schema
    )
    expected = np.array([[0, 0, 1, 0, 1], [20 / np.std([20, 40, 30]), 0, 0, 1, 0]])
    vectors = [
        row.features.toArray()
        for row in model.transform(test_df).orderBy("n").collect()
    ]
    assert np.array(vectors) == approx(expected)
    dense_matrix = np.zeros_like(expected)
    for row in model.entries(test_df, "n").collect():
        dense_matrix[row.n, row.slot] = row.slot_value
    assert dense_matrix == approx(expected)
