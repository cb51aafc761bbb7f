import math
import statistics
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pytest import approx

from riskspark.functions.numbers import round_cents
from riskspark.functions.times import hour_start
from riskspark.jobs.feature_store import FeatureStore, backfill_rfm
from riskspark.operators import features, habits
from riskspark.operators.frames import create_small_dataframe
from tests.support import assert_same_rows, index_by_key, create_input_df, txn

EDGE_CASE_TRANSACTIONS = [
    txn("A", 100.0, "2023-12-01 10:00"),
    txn("A", 300.0, "2023-12-30 23:00", fraud=1),
    txn("B", 50.0, "2024-01-05 08:00"),
    txn("C", -1.0, "2023-12-31 00:00"),
    txn("D", -20.0, "2023-11-01 12:00"),
    txn("E", 0.125, "2023-12-22 00:00"),
    txn(None, 9.0, "2023-12-22 00:00"),
]


def compute_features_by_customer(spark, records, **options):
    features_df = features.compute_customer_features(
        create_input_df(spark, "txns", records), **options
    )
    return index_by_key(features_df, "customer_id")


def test_customer_features_handle_edge_cases(spark):
    actual = compute_features_by_customer(spark, EDGE_CASE_TRANSACTIONS)
    feature_values = {
        customer_id: (
            r.recency,
            r.frequency,
            r.monetary,
            r.std_amount,
            r.monetary_log,
            r.total_amount,
        )
        for customer_id, r in actual.items()
    }
    assert feature_values == {
        "A": (1, 2, 400, approx(141.421356), approx(5.993961), 400),
        "B": (0, 1, 50, 0, approx(3.931826), 50),
        "C": (1, 1, -1, 0, -math.inf, -1),
        "D": (60, 1, -20, 0, None, -20),
        "E": (10, 1, 0.125, 0, approx(0.117783), 0.12),
    }
    assert actual["A"].fraud_rate == 0.5


def test_customer_with_only_null_or_non_finite_values(spark):
    null_fields = {"ts": None, "transaction_id": None, "fraud": None}
    records = [
        txn("A", amount, **null_fields)
        for amount in (None, math.nan, math.inf, -math.inf)
    ]
    row = compute_features_by_customer(spark, records)["A"]
    assert (row.recency, row.frequency, row.monetary, row.std_amount) == (0, 0, 0, 0)
    assert (row.avg_amount, row.avg_transaction_value, row.fraud_rate) == (
        None,
        None,
        None,
    )


def test_customer_ids_match_exactly_and_duplicates_are_counted(spark):
    actual = compute_features_by_customer(
        spark, [txn("a"), txn("a"), txn("A"), txn("a "), txn("")]
    )
    assert {key: row.frequency for key, row in actual.items()} == {
        "a": 2,
        "A": 1,
        "a ": 1,
        "": 1,
    }


def test_decimal_amounts_are_accepted(spark):
    df = create_input_df(spark, "txns", [txn("A")]).withColumn(
        "amount", F.lit(Decimal("12.50"))
    )
    assert features.compute_customer_features(df).first().monetary == 12.5


def test_timestamps_in_dst_gap_preserve_wall_clock_time(spark):
    new_york_dst_gap_txn = txn("A", ts="2023-03-12 02:30")
    snapshot = datetime(2023, 3, 13, 3, 0)
    assert (
        compute_features_by_customer(spark, [new_york_dst_gap_txn], snapshot=snapshot)[
            "A"
        ].recency
        == 1
    )
    df = habits.with_time_features(
        create_input_df(spark, "txns", [new_york_dst_gap_txn])
    )
    actual = df.select("hour_of_day", "is_weekend", hour_start("ts")).first()
    assert tuple(actual) == (2, 1, datetime(2023, 3, 12, 2))


def test_round_cents_rounds_half_to_even_after_scaling(spark):
    df = create_small_dataframe(
        spark, [[0.125], [0.135], [1.015], [-0.125], [None]], "x double"
    )
    rounded = [row[0] for row in df.select(round_cents(F.col("x"))).collect()]
    assert rounded == [0.12, 0.14, 1.01, -0.12, None]


def test_snapshots_use_only_earlier_rows_and_retain_inactive_customers(spark):
    amounts = [1e9 + 0.1, 1e9 + 0.2, 1e9 + 0.6]
    records = [
        txn("A", None, "2023-01-10"),
        txn("A", amounts[0], "2023-02-01"),
        txn("A", amounts[1], "2023-04-10"),
        txn("A", amounts[2], "2023-04-11"),
        txn("A", 5.0, None),
        txn("B", 5.0, "2023-05-01"),
    ]
    snapshots = [date(2023, month, 1) for month in (5, 1, 2, 3, 4)]
    totals_df = features.compute_snapshot_totals(
        create_input_df(spark, "txns", records), snapshots
    )
    history = index_by_key(totals_df, "snapshot_date")
    assert {day.month: row.n_ids for day, row in history.items()} == {
        2: 1,
        3: 2,
        4: 2,
        5: 4,
    }
    assert history[date(2023, 5, 1)].amount_m2 == approx(
        2 * statistics.variance(amounts), rel=1e-5
    )


def test_peak_hour_breaks_ties_by_earliest_hour(spark):
    timestamps = [
        "2023-12-30 23:10",
        "2023-12-29 23:20",
        "2023-12-28 04:00",
        "2023-12-27 04:59",
    ]
    records = [txn("A", ts=ts) for ts in [*timestamps, None]] + [txn("B", ts=None)]
    actual = index_by_key(
        habits.compute_customer_time_features(create_input_df(spark, "txns", records)),
        "customer_id",
    )
    assert tuple(actual["A"]) == ("A", 4, 13.5, 4, 0.25)
    assert tuple(actual["B"]) == ("B", 0, None, None, None)


def test_categories_outside_top_n_are_grouped_together(spark):
    records = [txn("A", category=c) for c in ("x", "y", None, "z")] + [
        txn(None, category="z")
    ]
    shares_df = habits.compute_top_category_shares(
        create_input_df(spark, "txns", records), leading=1
    )
    assert sorted(map(tuple, shares_df.collect())) == [
        ("A", 0, None, 3, 0.75),
        ("A", 1, "z", 1, 0.25),
    ]


TRANSACTION_BATCHES = [
    [txn("A", 10.1, "2023-12-20"), txn("B", None, None)],
    [txn("A", 20.7, "2023-03-01"), txn("A", 20.7, "2023-03-01"), txn("C", -1.0)],
    [txn("B", 3.0, "2023-06-01", loaded_at=datetime(2024, 1, 9)), txn("A", None, None)],
]


def test_incremental_loads_are_idempotent_and_match_full_recompute(spark, folder):
    for i, batch in enumerate(TRANSACTION_BATCHES):
        assert FeatureStore(spark, folder).apply(
            f"day/{i}", create_input_df(spark, "txns", batch)
        )
    store = FeatureStore(spark, folder)
    assert not store.apply(
        "day/1", create_input_df(spark, "txns", TRANSACTION_BATCHES[1])
    )
    assert store.applied_loads() == ["day/0", "day/1", "day/2"]
    all_txns_df = create_input_df(spark, "txns", sum(TRANSACTION_BATCHES, []))
    assert_same_rows(
        store.read().drop("last_loaded_at"),
        features.compute_customer_features(all_txns_df),
    )
    assert index_by_key(store.read(), "customer_id")["B"].last_loaded_at == datetime(
        2024, 1, 9
    )


def test_failed_load_preserves_last_committed_table(spark, folder):
    store = FeatureStore(spark, folder)
    store.apply("first", create_input_df(spark, "txns", TRANSACTION_BATCHES[0]))
    before = store.read().toArrow()
    batch_df = create_input_df(spark, "txns", TRANSACTION_BATCHES[1])
    with pytest.raises(Exception, match="disk full"):
        store.apply(
            "second",
            batch_df.withColumn("fraud", F.raise_error("disk full").cast("int")),
        )
    reopened = FeatureStore(spark, folder)
    assert_same_rows(reopened.read(), before)
    assert reopened.apply("second", batch_df)


def test_backfill_overwrites_only_requested_snapshots(spark, folder):
    march, april = date(2023, 3, 1), date(2023, 4, 1)
    backfill_rfm(
        create_input_df(spark, "txns", [txn("A", 1.0, "2023-02-01")]),
        [march, april],
        folder,
    )
    history_df = backfill_rfm(
        create_input_df(spark, "txns", [txn("A", 2.0, "2023-02-01")]), [april], folder
    )
    actual = sorted(map(tuple, history_df.collect()))
    assert actual == [(march, "A", 28, 1, 1.0), (april, "A", 59, 1, 2.0)]
