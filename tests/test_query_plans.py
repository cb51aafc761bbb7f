"""Tests for physical plan structure, which determines query cost on large tables."""

import re

import pytest

from riskspark.operators.decisions import build_scoring_responses
from riskspark.operators.export_checks import get_accepted_records
from riskspark.plans import customers, evaluation, inputs, profiles
from riskspark.sources.requests import flatten, parse_requests
from riskspark.sources.tables import read_table
from tests.support import get_physical_plan


def test_customer_features_use_one_pruned_scan_and_one_shuffle(spark, tiny):
    plan = get_physical_plan(customers.customer_features(spark, tiny))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", scanned_columns)
        == "transaction_id,customer_id,amount,ts,fraud"
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_requests_are_parsed_once_and_scored_without_a_shuffle(spark, tiny):
    requests_df = read_table(spark, tiny, "score_requests")
    responses_df = build_scoring_responses(
        requests_df, inputs.load_live_model(spark, tiny)
    ).filter("reason IS NULL")
    assert "Exchange" not in get_physical_plan(responses_df)
    for df in (responses_df, flatten(parse_requests(requests_df))):
        assert get_physical_plan(df).count("parseJson") == 1


def test_csv_lines_are_split_once_and_cast_without_a_shuffle(spark, tiny):
    plan = get_physical_plan(
        get_accepted_records(read_table(spark, tiny, "txn_csv_lines"))
    )
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        profiles.profile_missing,
        profiles.correlation_matrix,
        customers.customer_time_features,
        evaluation.grade_migration,
        evaluation.grade_backtest,
        evaluation.model_version_shift,
    ],
)
def test_query_scans_each_table_once_without_python_udfs_or_cross_joins(
    spark, tiny, query
):
    plan = get_physical_plan(query(spark, tiny))
    scans = re.findall(r"FileScan parquet \[(\w+)", plan)
    assert len(scans) == len(query(spark, tiny).inputFiles())
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
