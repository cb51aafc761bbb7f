import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from riskspark.jobs.profile import profile_exports
from riskspark.operators import histograms, profiling, sketches
from riskspark.operators.correlation import complete_correlations, pairwise_correlations
from riskspark.operators.frames import create_small_dataframe
from riskspark.plans import customers, customers_sql, profiles
from tests.support import index_by_key, run_sql, create_input_df, txn


def create_amounts_df(spark, values):
    return create_small_dataframe(spark, [[value] for value in values], "amount double")


def collect_bin_counts(bins_df):
    return [row.n for row in sorted(bins_df.collect())]


def assert_rank_within(estimate, values, q, error=0.001):
    assert (values < estimate).sum() <= (q + error) * len(values) + 1
    assert (values <= estimate).sum() >= (q - error) * len(values) - 1


def finite_values(pdf, column):
    values = pdf[column].to_numpy(dtype=float)
    return values[np.isfinite(values)]


@pytest.fixture(scope="module")
def transactions(small):
    return run_sql("FROM txns", small).to_pandas()


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, None, None)),
        ([1.0, 3.0, None, math.nan, math.inf], (2, 2.0, 2.0, None)),
        ([0.1] * 7, (7, approx(0.1), 0.1, 0.0)),
        ([1.0, 2.0, 3.0, 10.0], (4, 4.0, 2.5, approx(pd.Series([1, 2, 3, 10]).skew()))),
    ],
)
def test_amount_stats(spark, values, expected):
    assert (
        tuple(profiling.amount_stats(create_amounts_df(spark, values)).first())
        == expected
    )


def test_summaries_handle_special_column_names_and_all_null_columns(spark):
    rows = [(1.0, None, ""), (math.nan, None, None), (math.inf, None, "missing")]
    df = create_small_dataframe(
        spark, rows, "`unit.price` double, `no values` int, text string"
    )
    summary = index_by_key(profiling.describe(df), "column_name")
    assert tuple(summary["unit.price"])[1:] == (1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert tuple(summary["no values"])[1:] == (0, *[None] * 7)
    missing_counts = dict(profiling.missing_values(df).collect())
    assert missing_counts == {"unit.price": 1, "no values": 3, "text": 1}
    assert [tuple(row) for row in profiling.shape(df.limit(0)).collect()] == [
        ("unit.price", 1, "float", 0, 3),
        ("no values", 2, "integer", 0, 3),
        ("text", 3, "text", 0, 3),
    ]


def test_bins_are_left_inclusive_and_last_bin_is_closed(spark):
    bins_df = histograms.compute_histogram(
        create_amounts_df(spark, [*range(50), None]), F.col("amount"), 49
    )
    assert collect_bin_counts(bins_df) == [1] * 48 + [2]


def test_histogram_of_constant_values_has_unit_range(spark):
    bins = sorted(
        histograms.amount_histogram(
            create_amounts_df(spark, [3.0, 3.0, None])
        ).collect()
    )
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (2.5, 3.5)
    assert [row.n for row in bins] == [0] * 25 + [2] + [0] * 24


def test_histograms_are_empty_without_valid_values(spark):
    assert histograms.amount_histogram(
        create_amounts_df(spark, [None, math.nan])
    ).isEmpty()
    assert histograms.log_amount_histogram(
        create_amounts_df(spark, [-1.0, -5.0])
    ).isEmpty()
    assert histograms.activity_histogram(
        create_input_df(spark, "txns", [txn(None)])
    ).isEmpty()


def test_activity_histogram_caps_counts_and_includes_zero(spark):
    records = (
        [txn("busy")] * 80
        + [txn("on an edge")] * 5
        + [txn("idle", transaction_id=None)]
    )
    bin_counts = collect_bin_counts(
        histograms.activity_histogram(create_input_df(spark, "txns", records))
    )
    assert {i: n for i, n in enumerate(bin_counts) if n} == {0: 1, 3: 1, 29: 1}


def test_correlation_uses_complete_pairs_and_is_null_for_a_constant(spark):
    rows = [
        (1.0, 0, 0.1),
        (2.0, 1, 0.1),
        (4.0, 1, 0.1),
        (math.inf, 0, 0.1),
        (9.0, None, 0.1),
    ]
    df = create_small_dataframe(spark, rows, "a double, b int, c double")
    expected = approx(np.corrcoef([1, 2, 4], [0, 1, 1])[0, 1])
    pairwise = index_by_key(pairwise_correlations(df, "abc"), "column_a", "column_b")
    complete = index_by_key(
        complete_correlations(df.limit(3), "abc"), "column_a", "column_b"
    )
    assert (pairwise["a", "a"].n, pairwise["a", "b"].n) == (4, 3)
    for actual in (pairwise, complete):
        assert actual["a", "b"].correlation == actual["b", "a"].correlation == expected
        assert actual["a", "a"].correlation == 1
        assert (
            actual["a", "c"].correlation is None
            and actual["c", "c"].correlation is None
        )


def test_top_values_break_ties_by_code_point(spark):
    values = ["b", "é", "B", "", "é", None, None, None]
    df = create_small_dataframe(spark, [[value] for value in values], "v string")
    top = [tuple(row) for row in profiling.get_top_values(df, "v", 3).collect()]
    assert top == [(1, "é", 2), (2, "", 1), (3, "B", 1)]


def test_approx_quantiles_are_within_rank_error(spark, small, transactions):
    actual = profiles.approx_quantiles(spark, small).collect()
    assert len(actual) == 16
    for row in actual:
        values = finite_values(transactions, row.column_name)
        assert row.n == len(values)
        assert_rank_within(row.estimate, values, row.pct / 100)


def test_approx_histogram_counts_are_exact_for_estimated_cap(
    spark, small, transactions
):
    bins_df = profiles.approx_amount_histogram(spark, small)
    values = finite_values(transactions, "amount")
    cap = bins_df.first().cap
    assert_rank_within(cap, values, 0.95)
    assert (
        collect_bin_counts(bins_df)
        == np.histogram(np.minimum(values, cap), 50)[0].tolist()
    )


def test_approx_medians_are_within_rank_error(spark, small):
    raw_features = run_sql(customers_sql.CUSTOMER_FEATURES, small).to_pandas()
    actual = customers.approx_feature_medians(spark, small).collect()
    assert len(actual) == 14
    for row in actual:
        values = finite_values(raw_features, row.feature)
        assert (row.n_finite, row.n_filled) == (
            len(values),
            len(raw_features) - len(values),
        )
        assert_rank_within(round(row.fill_value, 9), values.round(9), 0.5)


def test_approx_distinct_counts_are_within_tolerance(spark, small, transactions):
    actual = profiles.approx_category_counts(spark, small).collect()
    assert len(actual) == 6
    for column, n_values, n_distinct in actual:
        assert n_values == transactions[column].count()
        assert n_distinct == approx(transactions[column].nunique(), rel=0.05, abs=2)
    edge_case_df = create_small_dataframe(
        spark, [("", None), ("", None), (" ", None)], "a string, b string"
    )
    assert sorted(
        map(tuple, sketches.estimate_distinct_counts(edge_case_df).collect())
    ) == [("a", 3, 2), ("b", 0, 0)]


def test_approx_top_products_are_within_tolerance(spark, small, transactions):
    exact_counts = Counter(transactions.product_id.dropna())
    actual = sorted(profiles.approx_top_products(spark, small).collect())
    assert [row.product_rank for row in actual] == list(range(1, 11))
    for row in actual:
        assert (
            abs(row.n_estimate - exact_counts[row.product_id])
            <= 0.0005 * exact_counts.total()
        )
    max_excluded_count = max(
        n
        for name, n in exact_counts.items()
        if name not in {row.product_id for row in actual}
    )
    assert (
        max_excluded_count
        <= min(exact_counts[row.product_id] for row in actual)
        + 0.001 * exact_counts.total()
    )


def test_approx_top_values_handle_uniform_and_empty_input(spark):
    uniform_df = spark.range(200_000).selectExpr("string(id) AS product")
    assert sketches.estimate_top_values(uniform_df, "product").count() == 10
    assert sketches.estimate_top_values(uniform_df.limit(0), "product").isEmpty()
