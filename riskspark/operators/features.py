"""Customer recency, frequency and monetary (RFM) features.

All features are derived from a few mergeable totals per customer, so full tables, single requests,
daily loads, historical snapshots and streams share one feature definition.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions import money
from riskspark.functions.numbers import finite_or_default, log_one_plus, round_cents
from riskspark.functions.times import timestamp_ntz_literal, whole_days_between

DEFAULT_SNAPSHOT = datetime(2024, 1, 1)

# Transaction columns required to compute the features.
INPUT_COLUMNS = ("transaction_id", "customer_id", "amount", "ts", "fraud")

SUMMARY_FEATURES = (
    "transaction_count",
    "total_amount",
    "avg_amount_2dp",
    "std_amount_2dp",
    "fraud_rate",
)
RFM_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "avg_amount",
    "std_amount",
    "monetary_log",
    "frequency_log",
    "recency_log",
    "avg_transaction_value",
)
FEATURES = SUMMARY_FEATURES + RFM_FEATURES

# The sum of the amounts is stored as the components in `money.PARTS`. `amount_m2` is the sum of
# squared deviations from the mean.
_AMOUNT_SUM_COLUMNS = tuple(f"amount_{part}" for part in money.PARTS)
TOTALS_SCHEMA = (
    f"n_ids bigint, n_amounts bigint, {' double, '.join(_AMOUNT_SUM_COLUMNS)} double, amount_m2 double, "
    "n_flags bigint, fraud_sum bigint, last_ts timestamp_ntz"
)
TOTALS_COLUMNS = tuple(field.split()[0] for field in TOTALS_SCHEMA.split(","))


def aggregate_customer_totals(
    transactions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the totals and any `extra_aggs`, grouped by customer and the columns in `by`.

    Rows with a null customer ID are dropped, duplicates are counted, and non-finite amounts are
    treated as missing. Partial aggregation emits one row per group per task, regardless of skew.
    """
    amount = F.col("_amount")
    part_exprs = money.parts_sql("_amount")
    return (
        transactions.filter("customer_id IS NOT NULL")
        .withColumn("_amount", finite_or_default("amount"))
        .groupBy("customer_id", *by)
        .agg(
            F.count("transaction_id").alias("n_ids"),
            F.count(amount).alias("n_amounts"),
            *[
                F.expr(f"sum({sql}) AS amount_{part}")
                for part, sql in part_exprs.items()
            ],
            F.zeroifnull(F.regr_sxx(amount, amount)).alias("amount_m2"),
            F.count("fraud").alias("n_flags"),
            F.zeroifnull(F.sum("fraud")).alias("fraud_sum"),
            F.max("ts").alias("last_ts"),
            *extra_aggs,
        )
    )


def with_request_totals(requests: DataFrame) -> DataFrame:
    """Add totals computed from each row's `transactions` array, without a shuffle."""
    # Shift by the first amount to keep the sum of squares numerically stable.
    deviation = "(t.amount - transactions[0].amount)"
    sum_deviations = f"aggregate(transactions, 0D, (total, t) -> total + {deviation})"
    sum_squares = (
        f"aggregate(transactions, 0D, (total, t) -> total + {deviation} * {deviation})"
    )
    return requests.selectExpr(
        "*",
        "bigint(array_size(transactions)) AS n_ids",
        "bigint(array_size(transactions)) AS n_amounts",
        *[
            f"aggregate(transactions.amount, 0D, (total, x) -> total + {sql}) AS amount_{part}"
            for part, sql in money.parts_sql("x").items()
        ],
        f"greatest(0, {sum_squares} - try_divide(pow({sum_deviations}, 2), size(transactions))) AS amount_m2",
        "bigint(array_size(array_compact(transactions.fraud))) AS n_flags",
        "aggregate(transactions, 0L, (total, t) -> total + coalesce(t.fraud, 0)) AS fraud_sum",
        "array_max(transactions.ts) AS last_ts",
    )


def accumulate_totals(period_totals_df: DataFrame, order_by: str) -> DataFrame:
    """Convert each customer's totals for a few successive periods into running totals."""
    running_window = (
        f"OVER (PARTITION BY customer_id ORDER BY {order_by} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    # The combined M2 is the within-period plus the between-period sum of squares. Period means
    # are shifted by the first mean for numerical stability.
    mean = f"try_divide({money.total_sql(*_AMOUNT_SUM_COLUMNS)}, n_amounts)"
    shifted_df = period_totals_df.selectExpr(
        "*", f"coalesce({mean} - first({mean}, true) {running_window}, 0) AS _shift"
    )
    running_exprs = {
        name: f"sum({name}) {running_window}"
        for name in ("n_ids", "n_amounts", *_AMOUNT_SUM_COLUMNS, "n_flags", "fraud_sum")
    }
    running_exprs["last_ts"] = f"max(last_ts) {running_window}"
    running_exprs[
        "amount_m2"
    ] = f"""greatest(0,
        sum(amount_m2 + n_amounts * _shift * _shift) {running_window}
        - try_divide(pow(sum(n_amounts * _shift) {running_window}, 2), sum(n_amounts) {running_window}))"""
    return shifted_df.withColumns(
        {name: F.expr(sql) for name, sql in running_exprs.items()}
    ).drop("_shift")


def compute_snapshot_totals(
    transactions: DataFrame, snapshots: Sequence[date], known_at: str = "ts"
) -> DataFrame:
    """Compute customer totals over the rows strictly before each `snapshot_date`, in one scan.

    `known_at` is a SQL expression for the time a row becomes visible. A customer appears in every
    snapshot after their first row becomes visible, including those with no new activity.
    """
    snapshot_dates = sorted(set(snapshots))
    period_cases = " ".join(
        f"WHEN {known_at} < TIMESTAMP_NTZ '{day}' THEN {index}"
        for index, day in enumerate(snapshot_dates)
    )
    visible_df = transactions.filter(
        F.expr(known_at) < timestamp_ntz_literal(snapshot_dates[-1])
    )
    periods_df = visible_df.selectExpr("*", f"CASE {period_cases} END AS period")
    totals_df = accumulate_totals(
        aggregate_customer_totals(periods_df, by=["period"]), "period"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    n_periods_to_fill = F.lead("period", default=len(snapshot_dates)).over(
        customer_window
    ) - F.col("period")
    return (
        totals_df.withColumn(
            "days",
            F.slice(F.lit(snapshot_dates), F.col("period") + 1, n_periods_to_fill),
        )
        .withColumn("snapshot_date", F.explode("days"))
        .drop("period", "days")
    )


def with_features(
    totals_df: DataFrame, snapshot: date | str | Column = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Add the FEATURES columns to customer totals, with recency measured as of `snapshot`.

    No imputation or scaling is applied. Transactions after the snapshot are included and give a
    recency of 0, as does a history with no timestamps.
    """
    snapshot_ts = (
        snapshot if isinstance(snapshot, Column) else timestamp_ntz_literal(snapshot)
    )
    recency = F.greatest(F.lit(0), whole_days_between(F.col("last_ts"), snapshot_ts))
    frequency = F.col("n_ids")
    monetary = F.expr(money.total_sql(*_AMOUNT_SUM_COLUMNS))
    mean = F.try_divide(monetary, "n_amounts")
    stddev = F.expr("IF(n_amounts > 1, sqrt(amount_m2 / (n_amounts - 1)), 0)")
    return totals_df.withColumns(
        {
            "transaction_count": frequency,
            "total_amount": round_cents(monetary),
            "avg_amount_2dp": round_cents(mean),
            "std_amount_2dp": round_cents(stddev),
            "fraud_rate": round_cents(F.try_divide("fraud_sum", "n_flags")),
            "recency": recency,
            "frequency": frequency,
            "monetary": monetary,
            "avg_amount": mean,
            "std_amount": stddev,
            "monetary_log": log_one_plus(monetary),
            "frequency_log": F.log1p(frequency),
            "recency_log": F.log1p(recency),
            "avg_transaction_value": F.try_divide(monetary, frequency),
        }
    )


def compute_customer_features(
    transactions: DataFrame, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return one row per customer with the 14 raw FEATURES, using one scan and one shuffle."""
    return with_features(aggregate_customer_totals(transactions), snapshot).select(
        "customer_id", *FEATURES
    )


def compute_rfm_features(
    transactions: DataFrame, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return one row per customer with only the RFM features."""
    return compute_customer_features(transactions, snapshot).select(
        "customer_id", *RFM_FEATURES
    )
