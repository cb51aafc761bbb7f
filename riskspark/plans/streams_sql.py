"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from riskspark.plans.customers_sql import features_sql
from riskspark.plans.encodings_sql import woe_sql
from riskspark.plans.exports_sql import CSV_INGEST
from riskspark.plans.scoring_sql import (
    LIVE_MODEL,
    REQUEST_VALIDATION,
    SCORE_BATCH,
    SCORE_CUSTOMERS,
)

_DISTINCT_REQUESTS = "SELECT DISTINCT request_id, received_at FROM score_requests"

SCORE_STREAM = f"""
SELECT * EXCLUDE (accepted, n_bad)
FROM ({REQUEST_VALIDATION}) LEFT JOIN ({SCORE_BATCH}) USING (request_id)
"""

STREAM_LATEST_DECISION = f"""
SELECT customer_id, request_id, received_at, risk_probability, credit_score, risk_grade,
       approval_recommendation
FROM ({SCORE_BATCH}) JOIN ({_DISTINCT_REQUESTS}) USING (request_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1
"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT received_at::DATE AS received_date, coalesce(approval_recommendation, reason) AS outcome,
       count(*) AS n_requests, avg(credit_score) AS mean_score
FROM ({SCORE_STREAM}) JOIN ({_DISTINCT_REQUESTS}) USING (request_id) GROUP BY 1, 2
"""

STREAM_CUSTOMER_SCORES = f"""
SELECT customer_id, recency, frequency, monetary, decisions.* EXCLUDE (customer_id)
FROM ({features_sql(f"FROM txns, ({LIVE_MODEL})", snapshot="snapshot_at")})
JOIN ({SCORE_CUSTOMERS}) decisions USING (customer_id)
"""

STREAM_HOURLY_FRAUD = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount,
       100 * avg(fraud) AS fraud_pct
FROM txns WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_FRAUD_WOE = woe_sql("FROM txns", ["category", "channel"], "fraud")

STREAM_CSV_INGEST = f"""
SELECT file_name, ts::DATE AS txn_date, count(*) AS n_records,
       coalesce(sum(amount), 0) AS total_amount, count(*) FILTER (fraud = 1) AS n_fraud
FROM ({CSV_INGEST}) GROUP BY 1, 2
"""
