"""Queries on the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from riskspark.jobs.ingest import ingest_exports
from riskspark.operators import export_checks
from riskspark.operators.habits import with_time_features
from riskspark.plans.inputs import prepare_export_dir, read_export_lines
from riskspark.sources.csv_exports import STANDARD_HEADER
from riskspark.sources.files import new_run_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a typed table and quarantine malformed lines."""
    export_dir = prepare_export_dir(spark, data_dir)
    return ingest_exports(
        spark, export_dir, new_run_dir(spark, "ingest"), STANDARD_HEADER
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines in each export, with rejections broken down by reason."""
    return export_checks.audit_load(read_export_lines(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each export to identify files with schema mismatches."""
    return export_checks.infer_field_types(read_export_lines(spark, data_dir))


def csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five valid records."""
    return export_checks.preview_records(read_export_lines(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted record's wall-clock time, hour and weekend flag, ignoring its time zone."""
    records = with_time_features(
        export_checks.get_accepted_records(read_export_lines(spark, data_dir))
    )
    return records.select(
        "transaction_id", "customer_id", "ts", "hour_of_day", "is_weekend"
    )
