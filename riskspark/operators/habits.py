"""Behavioural features based on transaction time and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.times import is_weekend
from riskspark.operators.profiling import get_top_values


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add `hour_of_day` and `is_weekend` in wall-clock time; both are null if `ts` is null."""
    return transactions.withColumns(
        {"hour_of_day": F.hour("ts"), "is_weekend": is_weekend("ts")}
    )


def compute_customer_time_features(transactions: DataFrame) -> DataFrame:
    """Return each customer's timestamped row count, mean hour, peak hour and weekend share.

    Ties for the peak hour go to the earliest hour.
    """
    hourly_counts_df = (
        with_time_features(transactions.filter("customer_id IS NOT NULL"))
        .groupBy("customer_id", "hour_of_day")
        .agg(F.count("ts").alias("n"), F.sum("is_weekend").alias("n_weekend"))
    )
    # Encode count and hour in one number so that `min` can use a hash aggregate; `mode` and
    # `min_by` over a struct would fall back to sort-based aggregation.
    return hourly_counts_df.groupBy("customer_id").agg(
        F.expr("sum(n) AS n_timed"),
        F.expr("try_divide(sum(hour_of_day * n), sum(n)) AS mean_hour"),
        F.expr("int(pmod(min(hour_of_day - 24 * n), 24)) AS peak_hour"),
        F.expr("try_divide(sum(n_weekend), sum(n)) AS weekend_share"),
    )


def compute_top_category_shares(
    transactions: DataFrame, leading: int = 10
) -> DataFrame:
    """Return each customer's transaction count and share for the overall top `leading` categories.

    All other transactions are grouped under rank 0 with a null category.
    """
    top_categories_df = get_top_values(transactions, "category", leading).selectExpr(
        "rank", "category AS leader"
    )
    counts_df = (
        transactions.filter("customer_id IS NOT NULL")
        .join(
            F.broadcast(top_categories_df), F.col("category") == F.col("leader"), "left"
        )
        .selectExpr(
            "customer_id", "zeroifnull(rank) AS category_rank", "leader AS category"
        )
        .groupBy("customer_id", "category_rank", "category")
        .agg(F.count("*").alias("n"))
    )
    customer_total = F.sum("n").over(Window.partitionBy("customer_id"))
    return counts_df.withColumn("share", F.col("n") / customer_total)
