import json
from datetime import date, timedelta

import pytest

from riskspark import cli
from tests.support import element, index_by_key, payload


@pytest.fixture
def run(spark):
    return lambda *args: cli.parse_command([str(arg) for arg in args])(spark)


@pytest.fixture
def export(tmp_path):
    """Write a CSV of 2019 purchases by loyal, casual and dormant customers, with a custom header."""
    lines = ["TransactionId,Batch,CustomerId,Amount,TransactionStartTime,FraudResult"]
    for segment, (recency, purchases, amount) in enumerate(
        [(2, 30, 200), (30, 6, 60), (300, 1, 10)]
    ):
        for i in range(15):
            day = date(2020, 1, 1) - timedelta(recency + i % 3)
            lines += [f"t,b,c{segment}-{i},{amount + i},{day}T10:00:00Z,0"] * purchases
    (tmp_path / "shop.csv").write_text("\n".join(lines))
    return tmp_path / "shop.csv"


def test_trained_model_scores_batches_streams_and_customer_tables(
    spark, run, export, tmp_path
):
    out_dir = tmp_path / "out"
    input_dir = tmp_path / "inbox"
    options = ["--snapshot", "2020-01-01", "--families", "LogisticRegression"]
    assert run("train", export, out_dir, *options).first().roc_auc == 1

    histories = {
        "loyal": [element(Amount=200, TransactionStartTime="2019-12-30T10:00:00Z")]
        * 30,
        "dormant": [element(Amount=10, TransactionStartTime="2019-03-01T10:00:00Z")],
    }
    requests = [
        {"request_id": name, **json.loads(payload(*txns))}
        for name, txns in histories.items()
    ]
    input_dir.mkdir()
    (input_dir / "monday.jsonl").write_text("\n".join(map(json.dumps, requests)))
    format_args = ["--file-format", "jsonl"]
    batch_df = run(
        "score", input_dir, out_dir / "model", tmp_path / "batch", *format_args
    )
    run(
        "score-stream",
        input_dir,
        out_dir / "model",
        tmp_path / "stream",
        *format_args,
        "--catch-up",
    )
    for decisions_df in (
        batch_df,
        spark.read.parquet(str(tmp_path / "stream" / "answers")),
    ):
        grades = dict(decisions_df.select("request_id", "risk_grade").collect())
        assert grades == {"loyal": "A", "dormant": "E"}

    customers_df = run(
        "score-customers",
        out_dir / "loaded" / "kind=transactions",
        out_dir / "model",
        out_dir,
    )
    assert customers_df.filter("approval_recommendation = 'Decline'").count() == 15


def test_describe_profiles_arbitrary_csv(run, export, tmp_path):
    columns = index_by_key(run("describe", export, tmp_path / "report"), "column_name")
    assert (columns["Amount"].inferred_type, columns["Amount"].max_value) == (
        "integer",
        214,
    )
    assert (columns["Batch"].inferred_type, columns["Batch"].n_missing) == ("text", 0)


def test_named_query_result_is_saved(spark, run, tiny, tmp_path):
    run("query", "top_categories", tiny, "--save-in", tmp_path)
    assert spark.read.parquet(str(tmp_path / "top_categories")).count() == 10


def test_unknown_query_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.parse_command(["query", "no_such_query", "anywhere"])
