import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pytest import approx

from riskspark.jobs import score
from riskspark.operators import decisions, features
from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.models import ModelNotFound, Scorecard, load_model
from riskspark.plans import inputs, scoring, streams
from riskspark.session import configured
from riskspark.sources import requests
from riskspark.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    make_request_record,
    element,
    index_by_key,
    payload,
    create_input_df,
    txn,
)

VALID_PAYLOAD = payload(element())

# The invalid payloads are synthetic test data.
EXPECTED_ERROR_BY_PAYLOAD = {
    VALID_PAYLOAD: None,
    f" \n{VALID_PAYLOAD}\n": None,
    payload(element(Amount="12.5", FraudResult="1", Extra={"Amount": "half"})): None,
    payload(
        element(TransactionId="", ProductCategory=None, FraudResult=1.0), customer_id=""
    ): None,
    VALID_PAYLOAD.replace('"Amount"', '"Amount": "first", "Amount"'): None,
    VALID_PAYLOAD.replace('"customer_id"', '"customer_id": 1, "customer_id"'): None,
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD + " junk": "malformed",
    VALID_PAYLOAD + "]": "malformed",
    VALID_PAYLOAD + ", 1": "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    json.dumps(VALID_PAYLOAD): "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    payload(element(Amount=math.nan)): "malformed",
    "[" * 50_000 + "]" * 50_000: "malformed",
    "{}": "bad_request",
    payload(element(Amount=...), customer_id=7): "bad_request",
    VALID_PAYLOAD.replace("customer_id", "Customer_Id"): "bad_request",
    '{"customer_id": "A", "transactions": {}}': "bad_request",
    '{"customer_id": "A", "transactions": "[]"}': "bad_request",
    payload(): "empty",
    payload(element(), None): "bad_transaction",
    payload([element()]): "bad_transaction",
    payload(element(TransactionId=1)): "bad_transaction",
    payload(element(CustomerId=None)): "bad_transaction",
    payload(element(Amount=True)): "bad_transaction",
    payload(element(Amount="1\n")): "bad_transaction",
    payload(element(Amount="NaN")): "bad_transaction",
    VALID_PAYLOAD.replace("100.0", "1e999"): "bad_transaction",
    VALID_PAYLOAD.replace("100.0", "[" * 900 + "]" * 900): "bad_transaction",
    VALID_PAYLOAD.replace("100.0", '100.0, "Amount": null'): "bad_transaction",
    payload(element(TransactionStartTime=1700000000)): "bad_transaction",
    payload(element(ProductCategory=3)): "bad_transaction",
    payload(element(FraudResult=0.5)): "bad_transaction",
    payload(element(FraudResult="1e-400")): "bad_transaction",
    payload(element(FraudResult=0.5)).replace(
        "0.5", "1.00000000000000000001"
    ): "bad_transaction",
    payload(element(FraudResult="-002147483648.000")): None,
    payload(element(FraudResult="0.012e3")): None,
    payload(element(FraudResult=2**31)): "bad_transaction",
    payload(element(FraudResult="null")): "bad_transaction",
}


def parse_payloads(spark, *payloads, **options):
    records = [
        make_request_record(f"r{i}", raw_payload)
        for i, raw_payload in enumerate(payloads)
    ]
    return requests.parse_requests(
        create_input_df(spark, "score_requests", records), **options
    )


def test_each_request_reports_first_validation_error(spark):
    rows = parse_payloads(spark, *EXPECTED_ERROR_BY_PAYLOAD).collect()
    assert {row.payload: row.reason for row in rows} == EXPECTED_ERROR_BY_PAYLOAD
    assert all(row.n_bad == (row.reason == "bad_transaction") for row in rows)


def test_strict_validation_counts_each_invalid_transaction_once(spark):
    payloads = [
        VALID_PAYLOAD,
        payload(element(Amount=0), element(Amount="-1")),
        payload(element(Amount=-1, CustomerId=...), element()),
    ]
    actual = (
        parse_payloads(spark, *payloads, positive_amounts=True)
        .select("n_bad", "only_strict")
        .collect()
    )
    assert actual == [(0, False), (2, True), (1, False)]


def test_all_field_errors_are_reported(spark):
    raw_payload = payload(
        element(), element(Amount=..., CustomerId=None, FraudResult="?"), "see above"
    )
    assert sorted(
        row[1:]
        for row in requests.explode_field_errors(
            parse_payloads(spark, raw_payload)
        ).collect()
    ) == [
        (1, "Amount", "missing"),
        (1, "CustomerId", "invalid"),
        (1, "FraudResult", "invalid"),
        (2, "*", "invalid"),
    ]


def test_flatten_applies_defaults_and_request_customer_id(spark):
    second_txn = element(Amount="1e-2", FraudResult=None, ProductCategory='café "9"')
    timestamp = datetime(2023, 12, 1, 10)
    assert sorted(
        requests.flatten(
            parse_payloads(spark, payload(element(), second_txn))
        ).collect()
    ) == [
        ("r0", 0, "A", "t1", 100.0, timestamp, None, 0),
        ("r0", 1, "A", "t1", 0.01, timestamp, 'café "9"', None),
    ]


def test_request_features_match_aggregation_of_flattened_rows(spark):
    payloads = [
        payload(element(Amount=-1, FraudResult=None), customer_id="one"),
        payload(
            *[element(Amount=1e8 + i / 4, FraudResult=i % 2) for i in range(20_000)]
        ),
    ]
    parsed_df = parse_payloads(spark, *payloads)
    per_request_df = features.with_features(features.with_request_totals(parsed_df))
    aggregated_df = features.compute_customer_features(requests.flatten(parsed_df))
    assert_same_rows(per_request_df.select(aggregated_df.columns), aggregated_df)


def test_decision_boundaries(spark):
    expected = {
        0.0: (850, "A", "Approve"),
        0.115: (786, "A", "Approve"),
        0.2: (740, "B", "Approve"),
        0.4: (630, "C", "Review"),
        0.6: (520, "D", "Review"),
        0.8: (410, "E", "Decline"),
        1.0: (300, "E", "Decline"),
    }
    invalid = [None, math.nan, math.inf, -0.001, 1.001]
    input_df = create_small_dataframe(
        spark, [[p] for p in [*expected, *invalid]], "p double"
    )
    actual = (
        decisions.with_decision(input_df, "p").select(*decisions.DECISION).collect()
    )
    assert actual == [(p, *rest) for p, rest in expected.items()] + [(None,) * 4] * len(
        invalid
    )


def test_range_checks_quarantine_invalid_scores(spark, tmp_path):
    probabilities = [0.5, None, math.nan, -0.0007, -0.002, 1.0001, math.inf]
    records = [
        {"score_id": 1, "scorer": "s", "reported_probability": p} for p in probabilities
    ]
    scores_df = create_input_df(spark, "outside_scores", records)
    summary_df = score.validate_external_scores(scores_df, str(tmp_path))
    assert summary_df.collect() == [("s", 7, 2, 4, 3, 1)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 6


def test_scorecard_imputes_missing_values_and_skips_invalid_terms(spark, folder):
    terms = [
        ("monetary_log", 2.0, 0.5),
        ("age", 1.0, 9.0),
        ("recency", 1.0, None),
        None,
    ]
    versions = [
        {
            "model_version": version,
            "snapshot_at": datetime(2024, 1, 1),
            "intercept": intercept,
        }
        | {"terms": terms}
        for version, intercept in ((10, -3.0), (9, 0.0))
    ]
    create_input_df(spark, "saved_models", versions).write.parquet(f"{folder}/models")
    model = load_model(spark, f"{folder}/models")
    refunds_df = create_input_df(spark, "txns", [txn("A", -1.0), txn("B", -20.0)])
    actual = [
        row.risk_probability
        for row in decisions.compute_customer_decisions(refunds_df, model).collect()
    ]
    assert actual == approx([1 / (1 + math.exp(2))] * 2)


def test_extreme_log_odds_saturate(spark):
    model = Scorecard("2024-01-01", 0.0, [("monetary", 0.0, 1.0)])
    transactions_df = create_input_df(
        spark, "txns", [txn("A", 1e300), txn("B", -1e300)]
    )
    scores_df = decisions.compute_customer_decisions(transactions_df, model).select(
        "customer_id", "credit_score"
    )
    assert dict(scores_df.collect()) == {"A": 300, "B": 850}


def test_scoring_fails_fast_without_a_model(spark, tiny, tmp_path):
    create_input_df(spark, "saved_models", []).write.parquet(
        str(tmp_path / "no versions")
    )
    for model_dir in ("absent", "no versions"):
        with pytest.raises(ModelNotFound):
            input_path = table_path(tiny, "score_requests")
            score.score_requests(
                spark, input_path, str(tmp_path / model_dir), str(tmp_path / "out")
            )
    assert not (tmp_path / "out").exists()


def test_jsonl_requests_are_deduplicated_and_scored_independently(
    spark, tiny, tmp_path
):
    def with_id(request_id, raw_payload):
        return json.dumps({"request_id": request_id, **json.loads(raw_payload)})

    refund_payload = payload(element(Amount=-20))
    lines = [
        with_id("r1", VALID_PAYLOAD),
        with_id("r1", VALID_PAYLOAD),
        with_id("r2", refund_payload),
        with_id("r3", VALID_PAYLOAD),
    ]
    (tmp_path / "in.jsonl").write_text("\n".join([*lines, "{"]))
    input_path = str(tmp_path / "in.jsonl")
    model_path = table_path(tiny, "saved_models")
    for _ in range(2):
        decisions_df = score.score_requests(
            spark, input_path, model_path, str(tmp_path), "jsonl"
        )
    rows_by_id = index_by_key(decisions_df, "request_id")
    assert rows_by_id.keys() == {"r1", "r2", "r3"}
    assert rows_by_id["r1"][1:] == rows_by_id["r3"][1:] != rows_by_id["r2"][1:]
    quarantine_df = spark.read.parquet(str(tmp_path / "answers" / "kind=quarantine"))
    assert quarantine_df.select("reason", "payload").collect() == [("malformed", "{")]


def test_jsonl_requests_without_id_are_not_deduplicated(spark, tiny, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("monday", "tuesday"):
        (tmp_path / "in" / name).write_text(
            "\n".join([VALID_PAYLOAD, VALID_PAYLOAD, "{", VALID_PAYLOAD, "{"])
        )
    model_path = table_path(tiny, "saved_models")
    decisions_df = score.score_requests(
        spark, str(tmp_path / "in"), model_path, str(tmp_path), "jsonl"
    )
    assert len(index_by_key(decisions_df, "request_id")) == 6
    assert (
        spark.read.parquet(str(tmp_path / "answers" / "kind=quarantine")).count() == 4
    )


def test_queries_accept_duplicate_json_keys_and_preserve_session_config(
    spark, tiny, folder
):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    duplicate_key_payload = VALID_PAYLOAD.replace("{", '{"a": 1, "a": 2, ')
    requests_df = create_input_df(
        spark, "score_requests", [make_request_record("r1", duplicate_key_payload)]
    )
    requests_df.write.parquet(table_path(folder, "score_requests"))
    read_table(spark, tiny, "saved_models").write.parquet(
        table_path(folder, "saved_models")
    )
    with configured(spark, {conf_key: "false"}):
        assert scoring.request_validation(spark, folder).first().accepted
        assert streams.score_stream(spark, folder).first().reason is None
        for query in (
            scoring.request_flatten,
            scoring.score_batch,
            inputs.accepted_request_totals,
        ):
            assert query(spark, folder).count() == 1
        assert spark.conf.get(conf_key) == "false"


def test_validation_writes_accepted_and_quarantined_requests_with_payload(
    spark, tmp_path
):
    records = [
        make_request_record("r1", VALID_PAYLOAD),
        make_request_record("r1", VALID_PAYLOAD),
        make_request_record("r2", payload()),
    ]
    score.validate_requests(
        create_input_df(spark, "score_requests", records), str(tmp_path)
    )
    output_df = spark.read.parquet(str(tmp_path / "requests")).orderBy(
        F.col("request_id")
    )
    assert output_df.select("kind", "reason", "payload").collect() == [
        ("accepted", None, VALID_PAYLOAD),
        ("quarantine", "empty", payload()),
    ]
