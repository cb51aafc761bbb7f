"""Inputs shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.jobs.prepare import PreparedData, prepare_with_outcomes
from riskspark.operators.features import TOTALS_COLUMNS, with_request_totals
from riskspark.operators.frames import checkpoint_to_shared_dir, ensure_min_parallelism
from riskspark.operators.models import Scorecard, load_scorecards
from riskspark.sources.csv_exports import lay_out_files
from riskspark.sources.files import new_run_dir
from riskspark.sources.requests import (
    deduplicate_requests,
    parse_requests,
    request_parsing_context,
)
from riskspark.sources.tables import read_outcomes, read_table, table_path

# Columns available at application time.
APPLICATION_NUMERIC_COLUMNS = ("age", "monthly_income", "debt_ratio", "term_months")
APPLICATION_CATEGORICAL_COLUMNS = (
    "signup_channel",
    "district",
    "occupation",
    "housing",
    "employer",
)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "txn_csv_lines"))


def prepare_export_dir(spark: SparkSession, data_dir: str) -> str:
    """Write the export lines as CSV files and return their directory."""
    return lay_out_files(
        read_table(spark, data_dir, "txn_csv_lines"), new_run_dir(spark, "exports")
    )


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "score_requests"))


def accepted_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, customer_id) and the activity totals of each distinct accepted request."""
    with request_parsing_context(spark):
        accepted = parse_requests(read_score_requests(spark, data_dir)).filter(
            "reason IS NULL"
        )
        totals = with_request_totals(accepted).select(
            "request_id", "customer_id", *TOTALS_COLUMNS
        )
        return checkpoint_to_shared_dir(deduplicate_requests(totals))


def build_observed_training_data(spark: SparkSession, data_dir: str) -> PreparedData:
    """Build cleaned, labelled features for customers with an observed loan outcome."""
    transactions = read_table(spark, data_dir, "txns")
    outcomes = read_outcomes(spark, data_dir)
    return prepare_with_outcomes(
        transactions, outcomes, new_run_dir(spark, "training-set")
    )


def load_live_model(spark: SparkSession, data_dir: str) -> Scorecard:
    return load_scorecards(spark, table_path(data_dir, "saved_models"), newest=1)[0]


def load_model_versions(spark: SparkSession, data_dir: str) -> list[Scorecard]:
    """Load all saved scorecards, oldest first; the last is the live model."""
    return load_scorecards(spark, table_path(data_dir, "saved_models"))
