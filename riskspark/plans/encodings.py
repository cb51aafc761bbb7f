"""Categorical encoding queries: weight of evidence (WoE) and one-hot encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.jobs.encode import score_with_woe, encode_table
from riskspark.operators.binning import QuantileBinner
from riskspark.operators.features import compute_rfm_features
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.habits import with_time_features
from riskspark.operators.lookups import join_lookup, join_outcomes
from riskspark.operators.one_hot import OneHotEncoder, Preprocessor
from riskspark.operators.woe import WoeEncoder, WoeModel
from riskspark.plans.inputs import (
    APPLICATION_CATEGORICAL_COLUMNS,
    APPLICATION_NUMERIC_COLUMNS,
)
from riskspark.sources.files import new_run_dir
from riskspark.sources.outputs import save_model
from riskspark.sources.tables import read_outcomes, read_table


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE of every category in the applicants table."""
    return _fit_applicant_encoder(spark, data_dir).weights


def iv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the applicants' categorical columns by information value for predicting default."""
    return _fit_applicant_encoder(spark, data_dir).information_values()


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants with each category replaced by its WoE."""
    applicants = read_table(spark, data_dir, "applicants")
    output_dir = new_run_dir(spark, "encode")
    return encode_table(applicants, "defaulted", output_dir, exclude=["customer_id"])


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new applications with a saved WoE model fitted on historical applicants."""
    model_path = save_model(
        _fit_applicant_encoder(spark, data_dir), new_run_dir(spark, "encode"), "encoder"
    )
    encoded = WoeModel.load(model_path).transform(
        read_table(spark, data_dir, "new_applicants")
    )
    return encoded.select(
        "application_id", "customer_id", *APPLICATION_CATEGORICAL_COLUMNS
    )


def woe_logistic_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions for new applications from a logistic regression on WoE-encoded features."""
    applicants, new_applicants = (
        read_table(spark, data_dir, name) for name in ("applicants", "new_applicants")
    )
    return score_with_woe(
        applicants,
        new_applicants,
        APPLICATION_CATEGORICAL_COLUMNS,
        new_run_dir(spark, "scorecard"),
    )


def blended_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions for new applications using both application and RFM features.

    RFM features are median-imputed for applicants without transactions.
    """
    rfm_columns = ["recency_log", "frequency_log", "monetary_log"]
    customers = compute_rfm_features(read_table(spark, data_dir, "txns"))
    rfm_lookup = checkpoint_to_shared_dir(customers.select("customer_id", *rfm_columns))
    applicants, new_applicants = (
        join_lookup(
            read_table(spark, data_dir, name), "customer_id", rfm_lookup, "customer_id"
        )
        for name in ("applicants", "new_applicants")
    )
    feature_columns = [
        *rfm_columns,
        *APPLICATION_NUMERIC_COLUMNS,
        *APPLICATION_CATEGORICAL_COLUMNS,
    ]
    return score_with_woe(
        applicants, new_applicants, feature_columns, new_run_dir(spark, "scorecard")
    )


def txn_fraud_woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's category, product and channel with their WoE for the fraud label."""
    source_columns = {
        "category_woe": "category",
        "product_woe": "product_id",
        "channel_woe": "channel",
    }
    transactions = read_table(spark, data_dir, "txns")
    projected = transactions.select("transaction_id", "fraud", *source_columns.values())
    encoder_input = projected.withColumns(
        {name: F.col(source) for name, source in source_columns.items()}
    )
    return encode_table(
        encoder_input, "fraud", new_run_dir(spark, "encode"), list(source_columns)
    ).drop("fraud")


def txn_default_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each transaction feature for predicting default."""
    feature_columns = ["category", "product_id", "channel", "hour_of_day", "is_weekend"]
    transactions = with_time_features(read_table(spark, data_dir, "txns"))
    labelled = join_outcomes(
        transactions.select("customer_id", *feature_columns),
        read_outcomes(spark, data_dir),
    )
    return (
        WoeEncoder("defaulted", feature_columns)
        .fit(labelled)
        .information_values()
        .drop("iv_rank")
    )


def rfm_quartile_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE of each recency, frequency and monetary quartile for the `defaulted` label."""
    rfm_columns = ["recency", "frequency", "monetary"]
    customers = compute_rfm_features(read_table(spark, data_dir, "txns"))
    labelled = customers.join(read_outcomes(spark, data_dir), "customer_id")
    projected = checkpoint_to_shared_dir(labelled.select(*rfm_columns, "defaulted"))
    binned = QuantileBinner(rfm_columns).fit(projected).transform(projected)
    weights = WoeEncoder("defaulted", rfm_columns).fit(binned).weights
    return weights.withColumnRenamed("category", "bin").withColumn(
        "bin", F.expr("int(bin)")
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new applications using the saved categories of historical applicants."""
    encoder = OneHotEncoder(APPLICATION_CATEGORICAL_COLUMNS).fit(
        read_table(spark, data_dir, "applicants")
    )
    save_model(encoder, new_run_dir(spark, "one-hot"), "encoder")
    encoded = encoder.transform(read_table(spark, data_dir, "new_applicants"))
    return encoded.select("application_id", F.lit(encoder.width).alias("width"), "ones")


def preprocess_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix for new applications using the saved statistics of historical applicants."""
    preprocessor = Preprocessor(
        numeric=APPLICATION_NUMERIC_COLUMNS,
        categorical=["signup_channel", "district", "occupation", "housing"],
    ).fit(read_table(spark, data_dir, "applicants"))
    save_model(preprocessor, new_run_dir(spark, "preprocess"), "preprocessor")
    return preprocessor.entries(
        read_table(spark, data_dir, "new_applicants"), "application_id"
    )


def _fit_applicant_encoder(spark: SparkSession, data_dir: str) -> WoeModel:
    applicants = read_table(spark, data_dir, "applicants")
    return WoeEncoder("defaulted", exclude=["customer_id"]).fit(applicants)
