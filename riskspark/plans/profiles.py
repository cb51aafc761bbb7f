"""Transaction profiling queries, both exact and sketch-based."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.jobs import profile
from riskspark.operators import histograms, profiling, sketches
from riskspark.operators.correlation import pairwise_correlations
from riskspark.plans.inputs import prepare_export_dir
from riskspark.session import run_concurrently
from riskspark.sources.any_csv import export_csv
from riskspark.sources.csv_exports import STANDARD_HEADER
from riskspark.sources.files import new_run_dir
from riskspark.sources.tables import read_with_inferred_schema, read_table


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all summary and chart tables for the CSV exports and return the key metrics."""
    export_dir = prepare_export_dir(spark, data_dir)
    return profile.profile_exports(
        spark, export_dir, new_run_dir(spark, "profile"), STANDARD_HEADER
    )


def profile_any_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three tables to CSV and profile every column using only the exported files."""

    def profile_table(table_name: str) -> DataFrame:
        table_df = read_with_inferred_schema(spark, data_dir, table_name)
        csv_path = export_csv(table_df, new_run_dir(spark, "export"), zone="+03:00")
        profile_df = profile.profile_any_csv(
            spark, csv_path, new_run_dir(spark, "profile"), True
        )
        return profile_df.select(F.lit(table_name).alias("table_name"), "*")

    table_names = ["txns", "applicants", "score_requests"]
    return reduce(DataFrame.union, run_concurrently(spark, profile_table, table_names))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction table's row and column counts, and each column's name and type."""
    return profiling.shape(read_with_inferred_schema(spark, data_dir, "txns"))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, omitting columns that have none."""
    return profiling.missing_values(read_with_inferred_schema(spark, data_dir, "txns"))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column."""
    return profiling.describe(read_table(spark, data_dir, "txns"))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and skewness of transaction amounts."""
    return profiling.amount_stats(read_table(spark, data_dir, "txns"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of amounts, capped at the exact 95th percentile."""
    return histograms.amount_histogram(read_table(spark, data_dir, "txns")).drop("cap")


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of log-transformed amounts."""
    return histograms.log_amount_histogram(read_table(spark, data_dir, "txns"))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of transaction counts per customer, capped at 50."""
    return histograms.activity_histogram(read_table(spark, data_dir, "txns"))


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the fraud label."""
    return profiling.fraud_distribution(read_table(spark, data_dir, "txns"))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by hour of day."""
    return profiling.hourly_volume(read_table(spark, data_dir, "txns"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix for amount and fraud."""
    return pairwise_correlations(
        read_table(spark, data_dir, "txns"), ["amount", "fraud"]
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product categories by transaction count."""
    top_df = profiling.get_top_values(read_table(spark, data_dir, "txns"), "category")
    return top_df.withColumnRenamed("rank", "category_rank")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each numeric column in a single scan."""
    return sketches.estimate_percentiles(read_table(spark, data_dir, "txns"))


def approx_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of amounts, capped at the approximate 95th percentile."""
    bins_df = histograms.amount_histogram(
        read_table(spark, data_dir, "txns"), sketches.RANK_ERROR
    )
    return bins_df.select("bin", "cap", "lower_edge", "upper_edge", "n")


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to size its encoding."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "txns"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products with their estimated transaction counts."""
    top_df = sketches.estimate_top_values(
        read_table(spark, data_dir, "txns"), "product_id"
    )
    return top_df.toDF("product_rank", "product_id", "n_estimate")
