"""Drift detection between a model's training data and the data it scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import assign_band
from riskspark.operators.binning import QuantileBinner
from riskspark.operators.woe import class_counts

DECILES = tuple(i / 10 for i in range(1, 10))

# Conventional population stability index (PSI) bands, as (exclusive upper bound, label).
PSI_THRESHOLDS = ((0.1, "stable"), (0.25, "shifting"), (float("inf"), "shifted"))


def compute_psi(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return (feature, n_bins, psi, stability) using baseline deciles and a missing-value bin.

    PSI equals the information value of the bins with the source table as the label. A bin absent
    from one table is given a count of 1 there. PSI is null if either table is empty.
    """
    binner = QuantileBinner(columns, DECILES).fit(baseline_df)
    binned_baseline_df, binned_current_df = (
        binner.transform(df).select(*columns, F.lit(side).alias("side"))
        for side, df in enumerate((baseline_df, current_df))
    )
    counts_df = class_counts(
        binned_baseline_df.union(binned_current_df), columns, "side"
    )
    expected, actual = (
        f"try_divide(greatest({count_col}, 1), sum({count_col}) OVER (PARTITION BY feature))"
        for count_col in ("n_good", "n_bad")
    )
    contributions_df = counts_df.selectExpr(
        "feature", f"({expected} - {actual}) * ln({expected} / {actual}) AS part"
    )
    psi_df = contributions_df.groupBy("feature").agg(
        F.count("*").alias("n_bins"), F.sum("part").alias("psi")
    )
    return psi_df.withColumn("stability", assign_band(F.col("psi"), PSI_THRESHOLDS))
