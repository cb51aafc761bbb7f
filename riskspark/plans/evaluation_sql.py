"""DuckDB SQL for the queries that evaluate external scorers and saved models."""

from riskspark.plans.customers_sql import (
    CUSTOMER_FEATURES,
    snapshot_features_sql,
    features_sql,
)
from riskspark.plans.scoring_sql import (
    LIVE_MODEL,
    REQUEST_FLATTEN,
    SCORE_CUSTOMERS,
    decisions_sql,
    score_transactions_sql,
)
from riskspark.plans.segments_sql import OUTCOMES

SCORES_WITH_OUTCOME = f"""
SELECT scorer, reported_probability AS p, defaulted AS y
FROM outside_scores JOIN ({OUTCOMES}) USING (customer_id) WHERE p BETWEEN 0 AND 1
"""


def _classification_metrics_sql(source_sql: str, model: str) -> str:
    return f"""
SELECT {model}, count(*) FILTER (p > 0.5 AND y = 1) AS tp,
       count(*) FILTER (p > 0.5 AND y = 0) AS fp, count(*) FILTER (p <= 0.5 AND y = 1) AS fn,
       count(*) FILTER (p <= 0.5 AND y = 0) AS tn, (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM ({source_sql}) GROUP BY {model}
"""


def _rank_sum_auc_sql(source_sql: str, model: str) -> str:
    """Build SQL for ROC AUC using the Mann-Whitney U statistic, with mean ranks for ties."""
    return f"""
SELECT {model}, count(*) FILTER (y = 1) AS n_bad, count(*) FILTER (y = 0) AS n_good,
       (sum(y * mean_rank) - n_bad * (n_bad + 1) / 2) / nullif(n_bad * n_good, 0) AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY {model} ORDER BY p)
                + (count(*) OVER (PARTITION BY {model}, p) - 1) / 2 AS mean_rank FROM ({source_sql}))
GROUP BY {model}
"""


CLASSIFICATION_METRICS = _classification_metrics_sql(SCORES_WITH_OUTCOME, "scorer")

ROC_AUC = _rank_sum_auc_sql(SCORES_WITH_OUTCOME, "scorer")

SCORE_CUTOFF_METRICS = f"""
SELECT *, coalesce(tp / nullif(max(tp) OVER (PARTITION BY scorer), 0), 0) AS recall,
       coalesce(fp / nullif(max(fp) OVER (PARTITION BY scorer), 0), 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM (SELECT DISTINCT scorer, dense_rank() OVER down AS cutoff_no, p AS cutoff,
             (sum(y) OVER down)::BIGINT AS tp, (sum(1 - y) OVER down)::BIGINT AS fp
      FROM ({SCORES_WITH_OUTCOME}) WINDOW down AS (PARTITION BY scorer ORDER BY p DESC))
"""

MODEL_LEADERBOARD = f"""
WITH judged AS MATERIALIZED (
    SELECT model_version, risk_probability AS p, defaulted AS y
    FROM ({score_transactions_sql("FROM txns", "customer_id", "FROM saved_models")})
    JOIN ({OUTCOMES}) USING (customer_id))
SELECT model_version, coalesce(n_bad + n_good, 0) AS n, coalesce(accuracy, 0) AS accuracy,
       coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall,
       coalesce(f1, 0) AS f1, roc_auc,
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_version) = 1 AS is_best
FROM saved_models
LEFT JOIN ({_classification_metrics_sql("FROM judged", "model_version")}) USING (model_version)
LEFT JOIN ({_rank_sum_auc_sql("FROM judged", "model_version")}) USING (model_version)
"""

GRADE_BACKTEST = f"""
SELECT risk_grade, approval_recommendation, count(*) AS n_customers,
       count(*) / sum(count(*)) OVER () AS share, avg(risk_probability) AS mean_probability,
       avg(credit_score) AS mean_score, count(defaulted) AS n_labelled,
       count(*) FILTER (defaulted = 1) AS n_defaulted, avg(defaulted) AS default_rate
FROM ({SCORE_CUSTOMERS}) LEFT JOIN ({OUTCOMES}) USING (customer_id) GROUP BY 1, 2
"""

MODEL_VERSION_SHIFT = f"""
WITH replayed AS MATERIALIZED (
    {score_transactions_sql(REQUEST_FLATTEN, "request_id, customer_id", "FROM saved_models")})
SELECT older.model_version, older.risk_grade AS old_grade, live.risk_grade AS live_grade,
       count(*) AS n_requests, avg(live.credit_score - older.credit_score) AS mean_score_change
FROM replayed older JOIN replayed live USING (request_id)
WHERE live.model_version = (SELECT max(model_version) FROM saved_models)
  AND older.model_version < live.model_version
GROUP BY 1, 2, 3
"""

_QUARTERLY_FEATURES = f"""
SELECT f.*, model_version FROM ({snapshot_features_sql("2023-04-01", "3 MONTH")}) f, ({LIVE_MODEL})
"""

GRADE_MIGRATION = f"""
WITH graded AS MATERIALIZED ({decisions_sql(_QUARTERLY_FEATURES, "snapshot_date, customer_id")})
SELECT later.snapshot_date, coalesce(earlier.risk_grade, 'new') AS from_grade,
       later.risk_grade AS to_grade, count(*) AS n_customers
FROM graded later LEFT JOIN graded earlier
  ON earlier.customer_id = later.customer_id
 AND earlier.snapshot_date + INTERVAL 3 MONTH = later.snapshot_date
WHERE later.snapshot_date > DATE '2023-04-01' GROUP BY 1, 2, 3
"""

FEATURE_DRIFT = f"""
WITH populations AS (
    SELECT 0 AS side, * EXCLUDE (customer_id) FROM ({CUSTOMER_FEATURES})
    UNION ALL SELECT 1, * EXCLUDE (request_id) FROM ({features_sql(REQUEST_FLATTEN, "request_id")})),
cells AS MATERIALIZED (
    FROM populations UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (side))))),
deciles AS (
    SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM cells WHERE side = 0 AND isfinite(x) GROUP BY feature),
counts AS (
    SELECT feature, IF(isfinite(x), len([edge FOR edge IN edges IF edge < x - 1e-10]), -1) AS bin,
           count(*) FILTER (side = 0) AS n_before, count(*) FILTER (side = 1) AS n_after
    FROM cells LEFT JOIN deciles USING (feature) GROUP BY 1, 2),
shares AS (
    SELECT feature, greatest(n_before, 1) / sum(n_before) OVER (PARTITION BY feature) AS a,
           greatest(n_after, 1) / sum(n_after) OVER (PARTITION BY feature) AS b FROM counts)
SELECT feature, count(*) AS n_bins, sum((a - b) * ln(a / b)) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'shifting'
            ELSE 'shifted' END AS stability
FROM shares GROUP BY feature
"""
