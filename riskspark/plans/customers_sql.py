"""DuckDB SQL for the per-customer feature queries."""

from riskspark.operators.features import FEATURES
from riskspark.plans.profiles_sql import TOP_CATEGORIES

SNAPSHOT = "TIMESTAMP '2024-01-01 00:00:00'"


def features_sql(
    source_sql: str, group_keys: str = "customer_id", snapshot: str = SNAPSHOT
) -> str:
    """Build SQL that computes the 14 features from `source_sql`, grouped by `group_keys`."""
    return f"""
SELECT {group_keys}, frequency AS transaction_count,
       round_even(monetary * 100, 0) / 100 AS total_amount,
       round_even(avg_amount * 100, 0) / 100 AS avg_amount_2dp,
       round_even(std_amount * 100, 0) / 100 AS std_amount_2dp,
       round_even(fraud_mean * 100, 0) / 100 AS fraud_rate,
       recency, frequency, monetary, avg_amount, std_amount,
       CASE WHEN monetary > -1 THEN ln(1 + monetary)
            WHEN monetary = -1 THEN '-inf'::DOUBLE END AS monetary_log,
       ln(1 + frequency) AS frequency_log, ln(1 + recency) AS recency_log,
       monetary / nullif(frequency, 0) AS avg_transaction_value
FROM (SELECT {group_keys}, count(transaction_id) AS frequency, coalesce(sum(x), 0) AS monetary,
             sum(x) / count(x) AS avg_amount, coalesce(stddev_samp(x), 0) AS std_amount,
             sum(fraud)::DOUBLE / count(fraud) AS fraud_mean,
             greatest(0, min(epoch_us({snapshot}) - epoch_us(ts)) // 86400000000) AS recency
      FROM (SELECT *, CASE WHEN isfinite(amount) THEN amount END AS x FROM ({source_sql}))
      WHERE customer_id IS NOT NULL GROUP BY {group_keys})
"""


def impute_medians_sql(source_sql: str) -> str:
    imputed_columns = ", ".join(
        f"""CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE ELSE coalesce(
            (SELECT median({name}::DOUBLE) FROM raw WHERE isfinite({name}::DOUBLE)), 0)
            END AS {name}""" for name in FEATURES
    )
    return f"WITH raw AS MATERIALIZED ({source_sql}) SELECT * REPLACE ({imputed_columns}) FROM raw"


def snapshot_features_sql(start_date: str, interval: str) -> str:
    """Build SQL for the features at each snapshot from `start_date` to `SNAPSHOT`, using only earlier rows."""
    point_in_time_sql = f"""
        SELECT txns.*, moment, moment::DATE AS snapshot_date
        FROM txns JOIN generate_series(TIMESTAMP '{start_date}', {SNAPSHOT}, INTERVAL {interval}) s(moment)
          ON ts < moment"""
    return features_sql(point_in_time_sql, "snapshot_date, customer_id", "moment")


CUSTOMER_FEATURES = features_sql("FROM txns")

RFM_FEATURES = f"""
SELECT * EXCLUDE (transaction_count, total_amount, avg_amount_2dp, std_amount_2dp, fraud_rate)
FROM ({CUSTOMER_FEATURES})
"""

CLEAN_FEATURES = impute_medians_sql(CUSTOMER_FEATURES)

CUSTOMER_FEATURES_UPSERT = f"""
SELECT * FROM ({CUSTOMER_FEATURES})
JOIN (SELECT customer_id, max(loaded_at) AS last_loaded_at FROM txns GROUP BY 1) USING (customer_id)
"""

RFM_MONTHLY_BACKFILL = f"""
SELECT snapshot_date, customer_id, recency, frequency, monetary
FROM ({snapshot_features_sql("2023-02-01", "1 MONTH")})
"""

CUSTOMER_TIME_FEATURES = """
WITH peaks AS (
    SELECT customer_id, hour(ts)::INTEGER AS peak_hour FROM txns WHERE ts IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, peak_hour) = 1)
SELECT customer_id, count(ts) AS n_timed, avg(hour(ts)) AS mean_hour, min(peak_hour) AS peak_hour,
       avg((isodow(ts) >= 6)::INTEGER) AS weekend_share
FROM txns LEFT JOIN peaks USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CATEGORY_FEATURES = f"""
SELECT customer_id, coalesce(leaders.category_rank, 0) AS category_rank, leaders.category,
       count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
FROM txns LEFT JOIN ({TOP_CATEGORIES}) leaders ON txns.category = leaders.category
WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
"""
