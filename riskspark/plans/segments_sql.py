"""DuckDB SQL for the behavioural clustering queries that need no random initialisation."""

from riskspark.plans.customers_sql import RFM_FEATURES, features_sql
from riskspark.plans.scoring_sql import REQUEST_FLATTEN

_RFM_COLUMNS = ("recency", "frequency", "monetary")

OUTCOMES = "SELECT customer_id, defaulted FROM applicants WHERE defaulted IN (0, 1)"


def _scale_features_sql(features_query: str) -> str:
    """Build SQL that imputes and standardises features using customer base statistics."""
    imputed_columns = ", ".join(
        f"""CASE WHEN isfinite(coalesce({col}_log, (SELECT median({col}_log) FROM base)))
                 THEN coalesce({col}_log, (SELECT median({col}_log) FROM base)) ELSE 0 END AS {col}_c"""
        for col in _RFM_COLUMNS
    )
    scaled_columns = ", ".join(
        f"""coalesce(({col}_c - (SELECT avg({col}_c) FROM clean)) / (
                SELECT stddev_pop({col}_c) FROM clean HAVING min({col}_c) < max({col}_c)), 0) AS {col}_z"""
        for col in _RFM_COLUMNS
    )
    return f"""
WITH base AS MATERIALIZED ({RFM_FEATURES}), clean AS MATERIALIZED (SELECT {imputed_columns} FROM base)
SELECT *, {scaled_columns} FROM (SELECT *, {imputed_columns} FROM ({features_query}))
"""


def _rank_segments_sql(members_query: str, segment_col: str) -> str:
    rank_columns = ", ".join(
        f"""rank() OVER (ORDER BY mean_{col} {"DESC" if col == "recency" else "ASC"})
            + (count(*) OVER (PARTITION BY mean_{col}) - 1) / 2 AS {col}_rank"""
        for col in _RFM_COLUMNS
    )
    return f"""
SELECT *, recency_rank + frequency_rank + monetary_rank AS risk_score,
       row_number() OVER (ORDER BY risk_score, {segment_col}) = 1 AS is_riskiest
FROM (SELECT *, {rank_columns} FROM (
    SELECT {segment_col}, count(*) AS n_customers, avg(recency) AS mean_recency,
           avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM ({members_query}) GROUP BY {segment_col}))
"""


_SQUARED_DISTANCE = (
    "pow(recency_z - r, 2) + pow(frequency_z - f, 2) + pow(monetary_z - m, 2)"
)

# Lloyd's algorithm from three preset centroids; `members` hashes membership to detect convergence.
_KMEANS_CTES = f"""
WITH RECURSIVE points AS MATERIALIZED ({_scale_features_sql("FROM base")}),
steps(step, cluster, r, f, m, members, changed) AS (
    SELECT 0, i::INTEGER, (i - 1)::DOUBLE, (1 - i)::DOUBLE, (1 - i)::DOUBLE, NULL::UBIGINT, true
    FROM range(3) t(i)
    UNION ALL
    SELECT step + 1, cluster, coalesce(new_r, r), coalesce(new_f, f), coalesce(new_m, m),
           new_members, bool_or(new_members IS DISTINCT FROM members) OVER ()
    FROM steps LEFT JOIN (
        SELECT cluster, avg(recency_z) AS new_r, avg(frequency_z) AS new_f,
               avg(monetary_z) AS new_m, bit_xor(hash(customer_id)) AS new_members
        FROM (SELECT customer_id, recency_z, frequency_z, monetary_z,
                     arg_min(cluster, ({_SQUARED_DISTANCE}, cluster)) AS cluster
              FROM points, steps GROUP BY ALL)
        GROUP BY cluster) USING (cluster)
    WHERE changed AND step < 300),
centres AS MATERIALIZED (FROM steps QUALIFY step = max(step) OVER ()),
assigned AS MATERIALIZED (
    SELECT points.*, cluster FROM points, (FROM steps QUALIFY step = max(step) OVER () - 1)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_SQUARED_DISTANCE}, cluster) = 1),
ranked AS ({_rank_segments_sql("FROM assigned", "cluster")})
"""

CLUSTER_INPUTS = f"""
SELECT customer_id, recency_z, frequency_z, monetary_z FROM ({_scale_features_sql("FROM base")})
"""

CLUSTERS_FROM_CENTRES = f"""{_KMEANS_CTES}
SELECT customer_id, cluster, {_SQUARED_DISTANCE} AS sq_distance, is_riskiest::INTEGER AS is_high_risk
FROM assigned JOIN centres USING (cluster) JOIN ranked USING (cluster)
"""

PROXY_LABEL_BACKTEST = f"""{_KMEANS_CTES}
SELECT cluster, is_riskiest::INTEGER AS is_high_risk, n_customers, mean_recency, mean_frequency,
       mean_monetary, risk_score, count(defaulted) AS n_labelled, avg(defaulted) AS default_rate
FROM ranked JOIN assigned USING (cluster) LEFT JOIN ({OUTCOMES}) USING (customer_id) GROUP BY ALL
"""

REQUEST_SEGMENTS = f"""{_KMEANS_CTES}
SELECT request_id, customer_id, cluster, coalesce(is_riskiest, false)::INTEGER AS is_high_risk
FROM ({_scale_features_sql(features_sql(REQUEST_FLATTEN, "request_id, customer_id"))}),
     (FROM centres LEFT JOIN ranked USING (cluster))
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_SQUARED_DISTANCE}, cluster) = 1
"""

SEGMENT_RISK_RANK = _rank_segments_sql(
    f"FROM ({RFM_FEATURES}) JOIN applicants USING (customer_id) WHERE segment_id IS NOT NULL",
    "segment_id",
)
