"""Check that monetary totals are independent of row order in every feature pipeline."""

import math
from decimal import Decimal
from itertools import permutations

import pytest

from riskspark.jobs.feature_store import FeatureStore
from riskspark.operators import features
from riskspark.operators.models import Scorecard
from riskspark.sources.requests import parse_requests
from riskspark.streaming import transactions
from riskspark.streaming.sinks import StreamConfig
from tests.support import make_request_record, element, payload, create_input_df, txn

TOTALS = {
    (-0.7, -0.2, -0.1): -1,
    (1e300, 0.1, 0.2): 1e300,
    (1e300, 5.25, -1e300): 5.25,
    (987654321.01, -987654322.11, 0.1): -1,
    (2**-40, 1.0, -1.0): 2**-40,
}
AMOUNT_PERMUTATIONS = {
    str(order): order for amounts in TOTALS for order in permutations(amounts)
}
EXPECTED_TOTALS = {
    str(order): total for key, total in TOTALS.items() for order in permutations(key)
}


@pytest.fixture
def loads(spark):
    return [
        create_input_df(
            spark,
            "txns",
            [txn(name, amounts[i]) for name, amounts in AMOUNT_PERMUTATIONS.items()],
        )
        for i in range(3)
    ]


def assert_exact_totals(customers_df):
    rows = customers_df.collect()
    assert {row.customer_id: row.monetary for row in rows} == EXPECTED_TOTALS
    if "monetary_log" in customers_df.columns:
        assert {row.monetary_log for row in rows if row.monetary == -1} == {-math.inf}


def test_batch_totals_are_order_independent(loads):
    assert_exact_totals(
        features.compute_customer_features(
            loads[0].union(loads[1]).union(loads[2]).coalesce(1)
        )
    )


def test_request_totals_are_order_independent(spark):
    records = [
        make_request_record(
            name,
            payload(*[element(Amount=amount) for amount in amounts], customer_id=name),
        )
        for name, amounts in AMOUNT_PERMUTATIONS.items()
    ]
    parsed_df = parse_requests(create_input_df(spark, "score_requests", records))
    assert_exact_totals(features.with_features(features.with_request_totals(parsed_df)))


def test_feature_store_totals_are_order_independent(spark, loads, folder):
    store = FeatureStore(spark, folder)
    for batch_id, batch_df in enumerate(loads):
        store.apply(str(batch_id), batch_df)
    assert_exact_totals(store.read())


def test_streaming_totals_are_order_independent(spark, loads, folder):
    config = StreamConfig(spark, f"{folder}/inbox", f"{folder}/output", catch_up=True)
    for batch_df in loads:
        batch_df.coalesce(1).write.mode("append").parquet(config.inbox)
        model = Scorecard("2024-01-01", 0, [])
        transactions.start_customer_scores(config, model).awaitTermination()
    assert_exact_totals(transactions.customer_scores(spark, config.output).read())


def test_sum_of_many_amounts_matches_decimal_arithmetic(spark):
    cents = [(n * 7919) % 200_001 - 100_000 for n in range(5000)]
    df = create_input_df(spark, "txns", [txn("A", cent / 100) for cent in cents])
    assert features.compute_customer_features(df).first().monetary == float(
        Decimal(sum(cents)) / 100
    )
