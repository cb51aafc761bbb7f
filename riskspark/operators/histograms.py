"""Equal-width histograms for distribution charts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import bin_index, finite_or_default
from riskspark.operators.frames import create_small_dataframe
from riskspark.operators.quantiles import (
    ColumnQuantiles,
    compute_column_quantiles,
    quantile_sketch,
)

AMOUNT_BINS = 50
AMOUNT_CAP_QUANTILE = 0.95
ACTIVITY_BINS = 30
ACTIVITY_CAP = 50

_BIN_SCHEMA = "bin int, lower_edge double, upper_edge double"


def compute_histogram(
    df: DataFrame,
    value: Column,
    n_bins: int,
    span: tuple[float | None, float | None] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return (bin, lower_edge, upper_edge, n) for equal-width bins between the min and max value.

    Empty bins are included. Bins are [lower, upper), except the last, which is closed. A constant
    column gets a range of width 1, and an input with no values returns no rows. Pass a precomputed
    (min, max) as `span` to avoid a scan.
    """
    min_value, max_value = span or df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return create_small_dataframe(df.sparkSession, [], f"{_BIN_SCHEMA}, n bigint")
    edges = _edges(min_value, max_value, n_bins)
    counts_df = (
        df.withColumn("_value", value)
        .filter("_value IS NOT NULL")
        .groupBy(bin_index("_value", edges[1:-1]).alias("bin"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    )
    bins_df = create_small_dataframe(
        df.sparkSession, zip(range(n_bins), edges, edges[1:]), _BIN_SCHEMA
    )
    return bins_df.join(F.broadcast(counts_df), "bin", "left").withColumn(
        "n", F.zeroifnull("n")
    )


def _edges(min_value: float, max_value: float, n_bins: int) -> list[float]:
    """Compute bin edges with rational arithmetic, so edges representable as doubles are exact."""
    margin = Fraction(1, 2) if min_value == max_value else 0
    first_edge = Fraction(min_value) - margin
    last_edge = Fraction(max_value) + margin
    return [
        float(first_edge + (last_edge - first_edge) * i / n_bins)
        for i in range(n_bins + 1)
    ]


def amount_histogram(
    transactions: DataFrame,
    rank_error: float | None = None,
    known: ColumnQuantiles | None = None,
) -> DataFrame:
    """Return a histogram of amounts capped at the 95th percentile, which is included as `cap`.

    The cap is exact by default. Set `rank_error` to approximate it in a single scan.
    """
    amount = finite_or_default("amount")
    if rank_error is None:
        known = known or compute_column_quantiles(
            transactions, ["amount"], (0, AMOUNT_CAP_QUANTILE)
        )
        min_amount = known["amount"][0]
        cap = known["amount"][AMOUNT_CAP_QUANTILE]
    else:
        approx_cap = quantile_sketch(amount, [AMOUNT_CAP_QUANTILE], rank_error)[0]
        min_amount, cap = transactions.agg(F.min(amount), approx_cap).first()
    cap_literal = F.lit(cap).cast("double")
    capped_amount = F.when(amount > cap_literal, cap_literal).otherwise(amount)
    return compute_histogram(
        transactions, capped_amount, AMOUNT_BINS, (min_amount, cap)
    ).withColumn("cap", cap_literal)


def log_amount_histogram(transactions: DataFrame) -> DataFrame:
    """Return a histogram of ln(1 + amount) for amounts greater than -1."""
    return compute_histogram(
        transactions, F.log1p(finite_or_default("amount")), AMOUNT_BINS
    )


def activity_histogram(transactions: DataFrame) -> DataFrame:
    """Return a histogram of per-customer transaction counts, capped at ACTIVITY_CAP."""
    activity = F.least(F.count("transaction_id"), F.lit(ACTIVITY_CAP)).alias("activity")
    activity_df = (
        transactions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(activity)
    )
    # At most ACTIVITY_CAP + 1 rows; collect them so the range and bin counts share one scan.
    activity_counts = activity_df.groupBy("activity").count().collect()
    activity_levels = [row.activity for row in activity_counts]
    return compute_histogram(
        create_small_dataframe(
            transactions.sparkSession,
            activity_counts,
            "activity bigint, customers bigint",
        ),
        F.col("activity"),
        ACTIVITY_BINS,
        span=(min(activity_levels, default=None), max(activity_levels, default=None)),
        weight="customers",
    )
