"""Profiling jobs: summary and chart tables for transaction exports, and generic CSV profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.jobs.ingest import ingest_exports
from riskspark.operators import histograms, profiling
from riskspark.operators.correlation import pairwise_correlations
from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.quantiles import compute_column_quantiles
from riskspark.session import run_concurrently
from riskspark.sources import any_csv
from riskspark.sources.outputs import QUARANTINE, write_table

# These tables share one exact quantile computation. REPORT_TABLES adds the remaining tables.
QUANTILE_TABLES = {
    "numeric_summary": profiling.describe,
    "amount_histogram": histograms.amount_histogram,
    "amount_stats": profiling.amount_stats,
}
REPORT_TABLES = QUANTILE_TABLES | {
    "activity_histogram": histograms.activity_histogram,
    "log_amount_histogram": histograms.log_amount_histogram,
    "correlation_matrix": lambda records: pairwise_correlations(
        records, ["amount", "fraud"]
    ),
    "fraud_distribution": profiling.fraud_distribution,
    "top_categories": lambda records: profiling.get_top_values(records, "category"),
    "hourly_volume": profiling.hourly_volume,
    "missing_values": profiling.missing_values,
    "shape": profiling.shape,
}

# Metric name -> (data type, source report table, SQL aggregate expression).
SUMMARY_METRICS = {
    "n_rows": ("bigint", "shape", "max(n_rows)"),
    "n_missing": ("bigint", "missing_values", "zeroifnull(sum(n_missing))"),
    "n_customers": ("bigint", "activity_histogram", "zeroifnull(sum(n))"),
    "mean_amount": ("double", "amount_stats", "max(mean_amount)"),
    "median_amount": ("double", "amount_stats", "max(median_amount)"),
    "skewness": ("double", "amount_stats", "max(skewness)"),
    "amount_cap": ("double", "amount_histogram", "max(cap)"),
    "fraud_pct": ("double", "fraud_distribution", "max(fraud_pct)"),
    "top_category": ("string", "top_categories", "min_by(category, rank)"),
    "busiest_hour": (
        "int",
        "hourly_volume",
        "max_by(hour_of_day, struct(n, -hour_of_day))",
    ),
    "amount_fraud_corr": (
        "double",
        "correlation_matrix",
        "max(correlation) FILTER (WHERE column_a <> column_b)",
    ),
}


def profile_exports(
    spark: SparkSession, exports_path: str, report_dir: str, header: str | None = None
) -> DataFrame:
    """Write REPORT_TABLES for the valid records to `report_dir`; return one row of SUMMARY_METRICS.

    The CSV is parsed once and stored as Parquet, so each summary reads only the columns it needs.
    """
    records = ingest_exports(spark, exports_path, report_dir, header).drop("file_name")
    probabilities = (*profiling.SUMMARY_QUANTILES, histograms.AMOUNT_CAP_QUANTILE)
    quantiles = compute_column_quantiles(records, ["amount", "fraud"], probabilities)

    def write_and_collect_metrics(name: str) -> dict:
        kwargs = {"known": quantiles} if name in QUANTILE_TABLES else {}
        saved_df = write_table(REPORT_TABLES[name](records, **kwargs), report_dir, name)
        metric_exprs = [
            f"{sql} AS {metric}"
            for metric, (_, table, sql) in SUMMARY_METRICS.items()
            if table == name
        ]
        return (
            saved_df.selectExpr(*metric_exprs).first().asDict() if metric_exprs else {}
        )

    metrics = {}
    for table_metrics in run_concurrently(
        spark, write_and_collect_metrics, REPORT_TABLES
    ):
        metrics |= table_metrics
    schema = ", ".join(
        f"{metric} {dtype}" for metric, (dtype, _, _) in SUMMARY_METRICS.items()
    )
    summary = create_small_dataframe(
        spark, [[metrics[metric] for metric in SUMMARY_METRICS]], schema
    )
    return write_table(summary, report_dir, "headlines")


def profile_any_csv(
    spark: SparkSession, source_path: str, report_dir: str, multi_line: bool = False
) -> DataFrame:
    """Write and return a per-column `profile` of CSV data, inferring types from all values.

    The CSV must have a header and is parsed once into the `records` table. Records whose field
    count differs from the header's are written to `quarantine` and excluded from the profile.
    """
    raw_record = F.col(any_csv.RAW_RECORD)
    records = write_table(
        any_csv.read_records(spark, source_path, multi_line), report_dir, "records"
    )
    write_table(
        records.filter(raw_record.isNotNull()).select(raw_record.alias("record")),
        report_dir,
        QUARANTINE,
    )
    valid_df = records.filter(raw_record.isNull()).drop(raw_record)

    column_profiles = any_csv.profile_columns(valid_df)
    numeric_stats = profiling.describe(
        any_csv.with_inferred_types(valid_df, column_profiles)
    ).drop("n")
    column_stats = create_small_dataframe(
        spark,
        [(ordinal, *column) for ordinal, column in enumerate(column_profiles, start=1)],
        "ordinal int, column_name string, inferred_type string, n_rows bigint, n_missing bigint, "
        "n_chars bigint, busiest_hour int, fits_long boolean",
    )
    profile = column_stats.join(numeric_stats, "column_name", "left").select(
        *["column_name", "ordinal", "inferred_type", "n_rows", "n_missing"],
        *[*numeric_stats.columns[1:], "n_chars", "busiest_hour"],
    )
    return write_table(profile, report_dir, "profile")
