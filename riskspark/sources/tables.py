"""Schemas and readers for the lender's input tables, stored as Parquet in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.sources import files

_APPLICATION_SCHEMA = (
    "customer_id string, signup_channel string, district string, occupation string, "
    "housing string, employer string, age int, monthly_income double, debt_ratio double, "
    "term_months int"
)

SCHEMAS = {
    "txns": (
        "transaction_id string, customer_id string, amount double, ts timestamp_ntz, "
        "category string, fraud int, product_id string, channel string, fee double, "
        "market_code int, memo string, loaded_at timestamp_ntz"
    ),
    "txn_csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "score_requests": "request_id string, received_at timestamp_ntz, payload string",
    "applicants": f"{_APPLICATION_SCHEMA}, reminder_stage string, segment_id bigint, defaulted int",
    "new_applicants": f"application_id bigint, {_APPLICATION_SCHEMA}",
    "outside_scores": (
        "score_id bigint, customer_id string, scorer string, reported_probability double"
    ),
    "saved_models": (
        "model_version bigint, snapshot_at timestamp_ntz, intercept double, "
        "terms array<struct<feature: string, fill_value: double, weight: double>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for profiling jobs."""
    return spark.read.parquet(table_path(data_dir, name))


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (customer_id, defaulted) for applicants whose loan is known to be repaid or defaulted."""
    applicants_df = read_table(spark, data_dir, "applicants")
    return applicants_df.filter("defaulted IN (0, 1)").select(
        "customer_id", "defaulted"
    )
