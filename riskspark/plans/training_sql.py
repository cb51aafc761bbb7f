"""DuckDB SQL for the training table and its summary statistics."""

from riskspark.plans.customers_sql import CUSTOMER_FEATURES, impute_medians_sql
from riskspark.plans.profiles_sql import correlation_sql, summary_stats_sql
from riskspark.plans.segments_sql import OUTCOMES

TRAINING_SET = impute_medians_sql(f"""
SELECT * EXCLUDE (defaulted), defaulted AS is_high_risk
FROM ({CUSTOMER_FEATURES}) JOIN ({OUTCOMES}) USING (customer_id)
""")

SPLIT_BALANCE = f"""
WITH sizes AS (
    SELECT count(*) AS total, count(*) FILTER (is_high_risk = 1) AS bad, (total + 4) // 5 AS test,
           IF(total = 0, 0, test * bad // total + (2 * (test * bad % total) > total)::INTEGER)
               AS test_bad
    FROM ({TRAINING_SET}))
SELECT *, n_high_risk / nullif(n, 0) AS high_risk_share FROM (
    SELECT 'test' AS split_name, test AS n, test_bad AS n_high_risk FROM sizes
    UNION ALL SELECT 'train', total - test, bad - test_bad FROM sizes)
"""

FEATURE_PROFILE_BY_OUTCOME = f"""
SELECT is_high_risk, feature, {summary_stats_sql("x")}
FROM (UNPIVOT ({TRAINING_SET}) ON COLUMNS(* EXCLUDE (customer_id, is_high_risk))
      INTO NAME feature VALUE x)
GROUP BY is_high_risk, feature
"""

FEATURE_CORRELATION = f"""
WITH cells AS MATERIALIZED (
    UNPIVOT ({TRAINING_SET}) ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE x)
SELECT a.feature AS column_a, b.feature AS column_b, {correlation_sql("a.x", "b.x")} AS correlation
FROM cells a JOIN cells b USING (customer_id) GROUP BY 1, 2
"""
