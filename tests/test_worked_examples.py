"""Query tests on a lending dataset small enough to calculate every expected value by hand.

Customers as of the 2024-01-01 snapshot:

    customer  recency  frequency  monetary  defaulted
    A               1          4       400          0
    B              30          2        40          0
    C              30          2        40          1
    D             300          1         4          1
    E             300          1        -1    unknown

The current scorecard's odds of default are 9 at a frequency of 1, and are divided by 3 with each
additional purchase. The older scorecard predicts a probability of 0.5 for every customer.
"""

from math import log

import pytest
from pytest import approx
from riskspark.operators.drift import compute_psi
from riskspark.operators.frames import create_small_dataframe
from riskspark.sources.tables import read_table
from tests.support import element, payload, txn

CUSTOMER_A_DATES = ["2023-02-01", "2023-04-01", "2023-08-01", "2023-12-31"]
TRANSACTIONS = [
    *[txn("A", 100.0, day, category="books") for day in CUSTOMER_A_DATES],
    *[txn(customer_id, 20.0, "2023-05-01", category="toys") for customer_id in "BC"],
    *[txn(customer_id, 20.0, "2023-12-02", category="toys") for customer_id in "BC"],
    txn("D", 4.0, "2023-03-07"),
    txn("E", -1.0, "2023-03-07"),
    txn(None, None, None),
]
LIVE_TERMS = [("frequency", 3.0, -log(3))]


def make_purchases(count: int, amount: float, day: str) -> list[dict]:
    return [element(Amount=amount, TransactionStartTime=f"{day}T00:00:00")] * count


def assert_rows(actual_df, expected):
    assert sorted(map(tuple, actual_df.collect())) == [approx(row) for row in expected]


def test_psi_bins_nulls_separately_and_is_null_for_empty_input(spark):
    baseline_df, current_df = (
        create_small_dataframe(spark, [[1.0]] * n + [[None]], "x double")
        for n in (3, 1)
    )
    assert_rows(
        compute_psi(baseline_df, current_df, ["x"]), [("x", 2, log(3) / 4, "shifted")]
    )
    assert_rows(
        compute_psi(baseline_df, current_df.limit(0), ["x"]), [("x", 2, None, None)]
    )
