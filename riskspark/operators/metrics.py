"""Binary classification metrics for default probabilities, for any number of models at once.

Every metric takes rows with a non-null probability and 0/1 label, plus the grouping columns that
identify each model. The positive class is 1, and a ratio with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.numbers import ratio_or_zero
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.running import with_running_totals

# A probability strictly above this predicts a default.
THRESHOLD = 0.5

AUC_TOLERANCE = 0.005
_AUC_STEPS = 4096
_PAIR_COUNT_SQL = "double(sum(n_bad)) * sum(n_good)"


def predicted_class(probability: str) -> Column:
    return (F.col(probability) > THRESHOLD).cast("int")


def compute_classification_metrics(
    scored_df: DataFrame, by: Sequence[str], probability: str, label: str
) -> DataFrame:
    """Compute the confusion matrix (tp, fp, fn, tn), accuracy, precision, recall and f1."""
    return _with_rates(
        _select_scores_and_labels(scored_df, by, probability, label)
        .groupBy(*by)
        .agg(*_confusion_matrix_aggs())
    )


def roc_auc(
    scored_df: DataFrame, by: Sequence[str], probability: str, label: str
) -> DataFrame:
    """Compute the exact ROC AUC per model, returning (n_bad, n_good, roc_auc).

    AUC is the fraction of correctly ranked positive-negative pairs, with ties counted as half. It
    is null unless both classes are present. The computation neither materialises the pairs nor
    moves all of a model's rows into one task.
    """
    return (
        _compute_cumulative_counts(scored_df, by, probability, label)
        .groupBy(*by)
        .agg(*_auc_aggs())
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str], probability: str, label: str
) -> DataFrame:
    """Compute (n, accuracy, precision, recall, f1, roc_auc) in one pass over the scored rows."""
    summary = (
        _compute_cumulative_counts(scored_df, by, probability, label)
        .groupBy(*by)
        .agg(*_confusion_matrix_aggs(), *_auc_aggs())
    )
    return _with_rates(summary).selectExpr(
        *by, "n_bad + n_good AS n", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def compute_cutoff_metrics(
    scored_df: DataFrame, by: Sequence[str], probability: str, label: str
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one row per distinct probability.

    `tp` and `fp` count the rows at or above `cutoff`; `cutoff_no` starts at the highest cutoff.
    """
    tp = F.col("running_n_bad")
    fp = F.col("running_n_good")
    return _compute_cumulative_counts(scored_df, by, probability, label).select(
        *by,
        F.col("running_n_cutoffs").alias("cutoff_no"),
        "cutoff",
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, "total_n_bad").alias("recall"),
        ratio_or_zero(fp, "total_n_good").alias("false_positive_rate"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
    )


def estimate_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    probability: str,
    label: str,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Estimate `roc_auc` within `tolerance` from fixed bins over [0, 1], without sorting the rows.

    Only pairs in the same bin can be miscounted, each by at most half a pair, which bounds the
    error. Models whose error bound exceeds `tolerance` fall back to the exact computation.
    """
    bins = (
        _select_scores_and_labels(scored_df, by, probability, label)
        .groupBy(*by, F.expr(f"floor(cutoff * {_AUC_STEPS}) AS step"))
        .agg(*_class_count_aggs(), F.expr("min(cutoff) < max(cutoff) AS blurred"))
    )
    descending_window = Window.partitionBy(*by).orderBy(F.desc("step"))
    exceeds_tolerance = f"try_divide(sum(IF(blurred, n_good * (n_bad / 2), 0)), {_PAIR_COUNT_SQL}) > {tolerance}"
    estimates = checkpoint_to_shared_dir(
        bins.withColumn("running_n_bad", F.sum("n_bad").over(descending_window))
        .groupBy(*by)
        .agg(*_auc_aggs(), F.expr(f"coalesce({exceeds_tolerance}, false) AS doubtful"))
    )
    fallback_keys = estimates.filter("doubtful").select(*by)
    valid_estimates = estimates.filter("NOT doubtful").drop("doubtful")
    if fallback_keys.isEmpty():
        return valid_estimates
    fallback_df = scored_df.join(fallback_keys, list(by), "left_semi")
    return valid_estimates.unionByName(roc_auc(fallback_df, by, probability, label))


def _select_scores_and_labels(
    scored_df: DataFrame, by: Sequence[str], probability: str, label: str
) -> DataFrame:
    class_indicators = f"int({label} = 1) AS n_bad", f"int({label} = 0) AS n_good"
    return scored_df.selectExpr(*by, f"{probability} AS cutoff", *class_indicators)


def _class_count_aggs() -> list[Column]:
    return [F.expr("sum(n_bad) AS n_bad"), F.expr("sum(n_good) AS n_good")]


def _compute_cumulative_counts(
    scored_df: DataFrame, by: Sequence[str], probability: str, label: str
) -> DataFrame:
    """Count each class per distinct probability, with running totals by descending probability."""
    outcomes = _select_scores_and_labels(scored_df, by, probability, label)
    counts = outcomes.groupBy(*by, "cutoff").agg(
        *_class_count_aggs(), F.expr("1 AS n_cutoffs")
    )
    return with_running_totals(
        counts, by, [F.desc("cutoff")], ["n_bad", "n_good", "n_cutoffs"]
    )


def _auc_aggs() -> list[Column]:
    """Return aggregates for class counts and AUC from concordant pairs, counting ties as half."""
    concordant_sql = "sum(n_good * (running_n_bad - n_bad / 2))"
    return [
        *_class_count_aggs(),
        F.expr(f"try_divide({concordant_sql}, {_PAIR_COUNT_SQL}) AS roc_auc"),
    ]


def _confusion_matrix_aggs() -> list[Column]:
    predicted_positive = f"cutoff > {THRESHOLD}"
    return [
        F.expr(f"sum(IF({predicted_positive}, n_bad, 0)) AS tp"),
        F.expr(f"sum(IF({predicted_positive}, n_good, 0)) AS fp"),
        F.expr(f"sum(IF({predicted_positive}, 0, n_bad)) AS fn"),
        F.expr(f"sum(IF({predicted_positive}, 0, n_good)) AS tn"),
    ]


def _with_rates(counts: DataFrame) -> DataFrame:
    rates = {
        "accuracy": ("tp + tn", "tp + fp + fn + tn"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return counts.withColumns(
        {
            name: ratio_or_zero(F.expr(num), F.expr(denom))
            for name, (num, denom) in rates.items()
        }
    )
