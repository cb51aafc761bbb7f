"""Queries that compute per-customer features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.times import timestamp_ntz_literal
from riskspark.jobs import prepare
from riskspark.jobs.feature_store import FeatureStore, backfill_rfm
from riskspark.operators import features, habits
from riskspark.operators.sketches import RANK_ERROR
from riskspark.sources.files import new_run_dir
from riskspark.sources.tables import read_table
from riskspark.streaming.replay import write_replay_batches

MONTHLY_SNAPSHOTS = (
    *(date(2023, month, 1) for month in range(2, 13)),
    date(2024, 1, 1),
)
LOADS = 3


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features for each customer."""
    return features.compute_rfm_features(read_table(spark, data_dir, "txns"))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 raw model features for each customer."""
    return features.compute_customer_features(read_table(spark, data_dir, "txns"))


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with exact medians and save the medians for scoring."""
    transactions = read_table(spark, data_dir, "txns")
    return prepare.clean_features(
        transactions, new_run_dir(spark, "clean-features")
    ).rows


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features imputed with approximate medians and return the imputation report."""
    transactions = read_table(spark, data_dir, "txns")
    output_dir = new_run_dir(spark, "clean-features")
    return prepare.clean_features(
        transactions, output_dir, rank_error=RANK_ERROR
    ).fill_report()


def customer_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's hour-of-day features and share of weekend transactions."""
    return habits.compute_customer_time_features(read_table(spark, data_dir, "txns"))


def top_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchases by the top ten categories, with the rest in one bucket."""
    return habits.compute_top_category_shares(read_table(spark, data_dir, "txns"))


def rfm_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time RFM features for twelve monthly snapshots."""
    transactions = read_table(spark, data_dir, "txns")
    return backfill_rfm(transactions, MONTHLY_SNAPSHOTS, new_run_dir(spark, "backfill"))


def customer_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of equal time span into a feature store, replaying the last to test idempotency."""
    transactions = read_table(spark, data_dir, "txns").select(
        *features.INPUT_COLUMNS, "loaded_at"
    )
    start, end = transactions.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    cutoffs = (
        [start + (end - start) * i / LOADS for i in range(1, LOADS)] if start else []
    )
    batch_index = sum(
        (
            (F.col("loaded_at") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(0),
    )
    batch_paths = write_replay_batches(
        transactions.withColumn("wave", batch_index), new_run_dir(spark, "loads")
    )

    store = FeatureStore(spark, new_run_dir(spark, "feature-store"))
    for path in batch_paths + batch_paths[-1:]:
        store.apply(
            path.rpartition("/")[2],
            spark.read.schema(transactions.schema).parquet(path),
        )
    return store.read()
