from collections import Counter

import pytest
from pytest import approx

from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.sampling import (
    compute_split_balance,
    stratified_folds,
    stratified_split,
)
from riskspark.plans import training
from tests.support import assert_same_rows, get_physical_plan


def customers(spark, n_good, n_bad):
    rows = [(f"c{i:05}", int(i >= n_good)) for i in range(n_good + n_bad)]
    return create_small_dataframe(spark, rows, "id string, y int")


@pytest.mark.parametrize(
    ("sizes", "in_test"),
    [
        pytest.param((70, 30), (14, 6), id="even shares"),
        pytest.param((8, 3), (2, 1), id="larger remainder"),
        pytest.param((7, 7), (2, 1), id="tie"),
        pytest.param((0, 1), (0, 1), id="single row"),
        pytest.param((99, 1), (20, 0), id="rare class"),
        pytest.param((0, 0), (0, 0), id="no rows"),
    ],
)
def test_stratified_split_has_exact_class_counts(spark, sizes, in_test):
    split_df = stratified_split(customers(spark, *sizes), "id", "y")
    balance = {
        row.split_name: row[1:3]
        for row in compute_split_balance(split_df, "y").collect()
    }
    assert balance["test"] == (sum(in_test), in_test[1])
    assert balance["train"] == (sum(sizes) - sum(in_test), sizes[1] - in_test[1])


def test_split_depends_on_seed_but_not_partitioning(spark):
    customers_df = customers(spark, 20_000, 10_000)
    split_df = stratified_split(customers_df, "id", "y")
    assert "Exchange" not in get_physical_plan(split_df)
    assert_same_rows(split_df, stratified_split(customers_df.repartition(7), "id", "y"))
    test_ids = {row.id for row in split_df.where("split_name = 'test'").collect()}
    assert len(test_ids) == 6000
    assert sum(customer_id < "c10000" for customer_id in test_ids) == approx(
        2000, rel=0.1
    )
    reseeded_df = stratified_split(customers_df, "id", "y", seed=1).where(
        "split_name = 'test'"
    )
    assert len(test_ids & {row.id for row in reseeded_df.collect()}) == approx(
        1200, rel=0.15
    )


@pytest.mark.parametrize("sizes", [(10_001, 5_000), (2, 1)])
def test_folds_are_balanced_within_each_class(spark, sizes):
    folds_df = stratified_folds(customers(spark, *sizes), "id", "y")
    counts = Counter((row.y, row.fold) for row in folds_df.collect())
    for label, size in enumerate(sizes):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_every_applicant_is_assigned_a_split_and_fold(spark, small):
    split_pdf = training.stratified_split(spark, small).toPandas()
    folds_pdf = training.stratified_folds(spark, small).toPandas()
    assert split_pdf.customer_id.is_unique and set(split_pdf.customer_id) == set(
        folds_pdf.customer_id
    )
    assert (split_pdf.split_name == "test").sum() == -(-len(split_pdf) // 5)
    assert set(folds_pdf.fold) == {0, 1, 2} and set(folds_pdf.defaulted) == {0, 1}
