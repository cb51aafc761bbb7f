"""Queries that build training tables, split them and fit models on them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.jobs import application_model, prepare, score, train
from riskspark.operators import profiling, sampling, tuning
from riskspark.operators.classifiers import BOOSTING, FOREST, LOGISTIC
from riskspark.operators.correlation import complete_correlations
from riskspark.operators.decisions import DECISION, with_decision
from riskspark.operators.features import FEATURES
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.models import load_model
from riskspark.operators.segments import CLUSTER_FEATURES, LABEL
from riskspark.plans.inputs import (
    APPLICATION_CATEGORICAL_COLUMNS,
    prepare_export_dir,
    build_observed_training_data,
)
from riskspark.plans.segments import cluster_inputs
from riskspark.sources.csv_exports import STANDARD_HEADER
from riskspark.sources.files import join, new_run_dir
from riskspark.sources.outputs import overwrite_partitions, write_table
from riskspark.sources.tables import read_outcomes, read_table, table_path


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a table of cleaned features and proxy labels from the CSV exports."""
    export_dir = prepare_export_dir(spark, data_dir)
    output_dir = new_run_dir(spark, "prepare")
    return prepare.prepare_from_exports(
        spark, export_dir, output_dir, STANDARD_HEADER
    ).rows


def train_credit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune three models on the CSV exports, report their test metrics and save the best one."""
    export_dir = prepare_export_dir(spark, data_dir)
    output_dir = new_run_dir(spark, "train")
    return train.train_credit_model(spark, export_dir, output_dir, STANDARD_HEADER)


def retrain_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two model versions, save them to one model store and score customers with each.

    The versions differ in cluster count, seed and model family.
    """
    export_dir = prepare_export_dir(spark, data_dir)
    store_dir = new_run_dir(spark, "model-store")
    run_configs = {
        1: (3, train.Training([LOGISTIC], seed=42)),
        2: (2, train.Training([FOREST], seed=7)),
    }
    for version, (num_clusters, training_config) in run_configs.items():
        output_dir = join(store_dir, f"run-{version}")
        train_kwargs = {"clusters": num_clusters, "training": training_config}
        train.train_credit_model(
            spark,
            export_dir,
            output_dir,
            STANDARD_HEADER,
            store=store_dir,
            **train_kwargs,
        )

    def score_with_version(version: int) -> DataFrame:
        model = load_model(spark, join(store_dir, train.MODEL), version)
        customers_df = spark.read.parquet(
            join(store_dir, f"run-{version}", "training_data")
        )
        decisions_df = with_decision(
            model.score_features(train.split_customers(customers_df, model.seed))
        )
        version_col = F.lit(model.version).cast("bigint").alias("model_version")
        return decisions_df.select(
            version_col, "customer_id", "cluster", LABEL, "split_name", *DECISION
        )

    return write_table(
        reduce(DataFrame.union, map(score_with_version, run_configs)),
        store_dir,
        "decisions",
    )


def train_application_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune models on observed outcomes and score applicants with the best one.

    Uses both behavioural and application form features.
    """
    transactions_df, applicants_df = (
        read_table(spark, data_dir, name) for name in ("txns", "applicants")
    )
    feature_cols = [
        *FEATURES,
        "age",
        "monthly_income",
        "debt_ratio",
        *APPLICATION_CATEGORICAL_COLUMNS,
    ]
    scored_df = application_model.train_application_model(
        transactions_df,
        applicants_df,
        "defaulted",
        feature_cols,
        new_run_dir(spark, "application-model"),
    )
    return scored_df.selectExpr(
        *["customer_id", "defaulted", "split_name", "employer AS employer_woe"],
        *["model_type", "params", "roc_auc", "risk_probability"],
    )


def train_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the CSV exports, then score requests using only the saved model."""
    export_dir = prepare_export_dir(spark, data_dir)
    output_dir = new_run_dir(spark, "hand-over")
    training_data = prepare.prepare_from_exports(
        spark, export_dir, output_dir, STANDARD_HEADER
    )
    model_path = train.fit_for_serving(training_data, LOGISTIC, output_dir)
    return score.score_requests(
        spark, table_path(data_dir, "score_requests"), model_path, output_dir
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned features and outcome labels for customers with a known loan outcome."""
    return build_observed_training_data(spark, data_dir).rows


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified train/test split of the labelled applicants."""
    split_df = sampling.stratified_split(
        read_outcomes(spark, data_dir), "customer_id", "defaulted"
    )
    return overwrite_partitions(
        split_df, new_run_dir(spark, "split"), "applicants", "split_name"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled applicants to three stratified folds."""
    return sampling.stratified_folds(
        read_outcomes(spark, data_dir), "customer_id", "defaulted"
    )


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and high-risk proportion of the train and test splits."""
    # Split assignment depends only on customer ID and label, so skip computing the features.
    customer_ids_df = (
        read_table(spark, data_dir, "txns").select("customer_id").distinct()
    )
    labelled_df = customer_ids_df.join(read_outcomes(spark, data_dir), "customer_id")
    split_df = train.split_customers(
        checkpoint_to_shared_dir(labelled_df.toDF("customer_id", LABEL))
    )
    return sampling.compute_split_balance(split_df, LABEL)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the training split and return predictions."""
    return train.fit_and_predict(
        build_observed_training_data(spark, data_dir), LOGISTIC
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and return predictions."""
    return train.fit_and_predict(build_observed_training_data(spark, data_dir), FOREST)


def fit_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and return predictions."""
    return train.fit_and_predict(
        build_observed_training_data(spark, data_dir), BOOSTING
    )


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for five logistic regression hyperparameter sets.

    The best model is refitted and saved.
    """
    training_data = build_observed_training_data(spark, data_dir)
    return train.tune_family(training_data, LOGISTIC, new_run_dir(spark, "search"))


def logistic_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM logistic regression coefficients for each regularisation setting."""
    labelled_df = cluster_inputs(spark, data_dir).join(
        read_outcomes(spark, data_dir), "customer_id"
    )
    grid_df = tuning.logistic_penalty_grid(
        checkpoint_to_shared_dir(labelled_df), list(CLUSTER_FEATURES), "defaulted"
    )
    return grid_df.withColumnsRenamed(
        {feature: f"w_{feature.removesuffix('_z')}" for feature in CLUSTER_FEATURES}
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the features and the label."""
    return complete_correlations(training_set(spark, data_dir), [*FEATURES, LABEL])


def feature_profile_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per feature for defaulters and non-defaulters."""
    profile_df = profiling.describe_by_class(
        training_set(spark, data_dir), LABEL, FEATURES
    )
    return profile_df.withColumnRenamed("column_name", "feature")
