import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskspark.operators.models import Scorecard
from riskspark.plans import streams
from riskspark.plans.scoring_sql import REQUEST_FLATTEN, score_transactions_sql
from riskspark.streaming import requests, transactions
from riskspark.streaming.replay import replay_table
from riskspark.streaming.sinks import StreamConfig
from tests.support import (
    assert_same_rows,
    make_request_record,
    element,
    index_by_key,
    payload,
    run_sql,
    create_input_df,
    txn,
)

LOW_RISK_SCORECARD = Scorecard("2024-01-01", -3.0, [("frequency", 0.0, 0.1)], version=1)
HIGH_RISK_SCORECARD = Scorecard("2024-01-01", 3.0, [], version=2)
VALID_PAYLOAD = payload(element())


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return StreamConfig(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), catch_up=True
    )


def write_and_run_stream(stream, table_name, records, start_query):
    create_input_df(stream.spark, table_name, records).write.mode("append").parquet(
        stream.inbox
    )
    start_query(stream).awaitTermination()


def delete_last_checkpoint_commit(stream):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commits_dir = Path(stream.output) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_responses_are_written_exactly_once_across_crash_and_model_upgrade(
    spark, stream
):
    first_batch = [
        make_request_record("r1", VALID_PAYLOAD),
        make_request_record("r1", VALID_PAYLOAD),
        make_request_record("r2", "{"),
    ]
    write_and_run_stream(
        stream,
        "score_requests",
        first_batch,
        partial(requests.start_answering, model=LOW_RISK_SCORECARD),
    )
    delete_last_checkpoint_commit(stream)
    second_batch = [*first_batch, make_request_record("r3", VALID_PAYLOAD)]
    write_and_run_stream(
        stream,
        "score_requests",
        second_batch,
        partial(requests.start_answering, model=HIGH_RISK_SCORECARD),
    )
    rows_by_id = index_by_key(requests.answers(spark, stream.output), "request_id")
    actual = {
        request_id: (row.kind, row.payload, row.model_version, row.risk_grade)
        for request_id, row in rows_by_id.items()
    }
    assert actual == {
        "r1": ("decisions", None, 1, "A"),
        "r2": ("quarantine", "{", None, None),
        "r3": ("decisions", None, 2, "E"),
    }


def test_retries_are_deduplicated_before_single_state_store(spark, stream):
    retries_df = create_input_df(
        spark, "score_requests", [make_request_record("r1", VALID_PAYLOAD)] * 2000
    )
    retries_df.coalesce(2).write.mode("append").parquet(stream.inbox)
    query = requests.start_answering(stream, LOW_RISK_SCORECARD)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == 1 and state.customMetrics["numDroppedDuplicateRows"] <= 1
    )
    assert requests.answers(spark, stream.output).count() == 1


def test_late_or_rejected_request_does_not_overwrite_latest_decision(spark, stream):
    start_query = partial(requests.start_latest_decisions, model=LOW_RISK_SCORECARD)
    write_and_run_stream(
        stream,
        "score_requests",
        [
            make_request_record("r4", VALID_PAYLOAD),
            make_request_record("r5", VALID_PAYLOAD),
        ],
        start_query,
    )
    second_batch = [
        make_request_record("r9", VALID_PAYLOAD, "2024-01-04"),
        make_request_record("r8", payload(), "2024-01-09"),
    ]
    write_and_run_stream(stream, "score_requests", second_batch, start_query)
    (latest,) = requests.latest_decisions(spark, stream.output).read().collect()
    assert (latest.customer_id, latest.request_id) == ("A", "r5")


def test_redelivered_requests_are_counted_once(spark, stream):
    start_query = partial(requests.start_daily_outcomes, model=HIGH_RISK_SCORECARD)
    write_and_run_stream(
        stream,
        "score_requests",
        [make_request_record("r1", VALID_PAYLOAD), make_request_record("r2", None)],
        start_query,
    )
    write_and_run_stream(
        stream,
        "score_requests",
        [
            make_request_record("r1", VALID_PAYLOAD),
            make_request_record("r3", VALID_PAYLOAD),
        ],
        start_query,
    )
    assert sorted(requests.daily_outcomes(spark, stream.output).read().collect()) == [
        (date(2024, 1, 5), "Decline", 2, 326),
        (date(2024, 1, 5), "malformed", 1, None),
    ]


def test_replayed_batch_does_not_double_count_transactions(spark, stream):
    start_query = partial(transactions.start_customer_scores, model=LOW_RISK_SCORECARD)
    write_and_run_stream(
        stream, "txns", [txn("A", 5.0, "2023-12-30"), txn("B")], start_query
    )
    delete_last_checkpoint_commit(stream)
    write_and_run_stream(stream, "txns", [txn("A", 7.0, "2020-01-01")], start_query)
    rows_by_id = index_by_key(
        transactions.customer_scores(spark, stream.output).read(), "customer_id"
    )
    assert {customer_id: row[1:4] for customer_id, row in rows_by_id.items()} == {
        "A": (2, 2, 12),
        "B": (30, 1, 1),
    }


def test_customer_state_supports_model_with_different_features(spark, stream):
    stddev_model = Scorecard(
        "2024-01-01", 0.0, [("std_amount", 0.0, 9.0), ("fraud_rate", 0.0, 1.0)]
    )
    for amount, model in ((5.0, LOW_RISK_SCORECARD), (7.0, stddev_model)):
        start_query = partial(transactions.start_customer_scores, model=model)
        write_and_run_stream(stream, "txns", [txn("A", amount)], start_query)
    (row,) = transactions.customer_scores(spark, stream.output).read().collect()
    assert (row.frequency, row.risk_grade) == (2, "E")


def test_very_late_event_updates_its_hourly_window(spark, stream):
    on_time_records = [
        txn("A", 1.0, "2020-01-01 10:15"),
        txn("A", None, "2023-12-01 09:00"),
    ]
    write_and_run_stream(
        stream, "txns", on_time_records, transactions.start_hourly_fraud
    )
    late_records = [txn("A", 2.0, "2020-01-01 10:59", fraud=1), txn("A", 9.0, None)]
    write_and_run_stream(stream, "txns", late_records, transactions.start_hourly_fraud)
    assert sorted(transactions.hourly_fraud(spark, stream.output).read().collect()) == [
        (datetime(2020, 1, 1, 10), 2, 3.0, 50.0),
        (datetime(2023, 12, 1, 9), 1, 0.0, 0.0),
    ]


def test_woe_is_computed_for_all_categories_once_both_classes_are_seen(spark, stream):
    def read_woe_by_category():
        woe_df = transactions.fraud_weights(spark, stream.output).read()
        return dict(
            woe_df.where("feature = 'category'").select("category", "woe").collect()
        )

    write_and_run_stream(
        stream, "txns", [txn("A", category="toys")], transactions.start_fraud_weights
    )
    assert read_woe_by_category() == {"toys": None}
    write_and_run_stream(
        stream, "txns", [txn("A", fraud=1)], transactions.start_fraud_weights
    )
    assert read_woe_by_category() == {"toys": 0.0, None: 0.0}


def test_replay_preserves_row_order_across_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    for name, values in (("b", range(2, 9)), ("a", range(2))):
        pq.write_table(
            pa.table({"n": list(values)}), tmp_path / "table" / f"{name}.parquet"
        )
    batches = []

    def start_query(stream):
        stream_df = stream.reader().schema("n bigint").parquet(stream.inbox)
        return stream.each_batch(
            stream_df, "append", lambda batch_df, _: batches.append(batch_df.collect())
        )

    replay_table(
        spark.read.parquet(str(tmp_path / "table")),
        str(tmp_path / "run"),
        [start_query] * 3,
    )
    assert [{row.n for row in batch} for batch in batches] == [
        {0, 1, 2},
        {3, 4, 5},
        {6, 7, 8},
    ]


def test_rollout_scores_each_request_with_model_active_at_first_delivery(spark, small):
    actual = streams.stream_model_upgrade(spark, small).toArrow()
    sql = score_transactions_sql(
        REQUEST_FLATTEN, "request_id, customer_id", "FROM saved_models"
    )
    all_model_scores = run_sql(sql, small)
    join_keys = ["request_id", "model_version"]
    expected = all_model_scores.join(
        actual.select(join_keys), join_keys, join_type="inner"
    )
    assert_same_rows(actual, expected.select(actual.column_names))
    assert actual.num_rows == len(all_model_scores["request_id"].unique())
    first_deliveries_pdf = (
        run_sql("FROM score_requests", small).to_pandas().drop_duplicates("request_id")
    )
    versions = first_deliveries_pdf.merge(
        actual.to_pandas(), on="request_id"
    ).model_version
    assert versions.is_monotonic_increasing and set(versions) == {1, 3}
