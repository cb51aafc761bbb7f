"""DuckDB SQL for the transaction profiling queries."""

from riskspark.plans.exports_sql import CSV_INGEST


def summary_stats_sql(expr: str) -> str:
    return f"""count({expr}) AS n, avg({expr}) AS mean, stddev_samp({expr}) AS std,
        min({expr}) AS min_value, quantile_cont({expr}, 0.25) AS p25,
        quantile_cont({expr}, 0.5) AS p50, quantile_cont({expr}, 0.75) AS p75,
        max({expr}) AS max_value"""


def correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _histogram_sql(values_query: str, num_bins: int) -> str:
    return f"""
WITH v(x) AS ({values_query}),
span AS (
    SELECT min(x) - 0.5 * (min(x) = max(x))::DOUBLE AS low,
           max(x) + 0.5 * (min(x) = max(x))::DOUBLE AS high
    FROM v HAVING count(*) > 0),
counts AS (
    SELECT least(floor((x - low) * {num_bins} / (high - low)), {num_bins - 1}) AS bin, count(*) AS n
    FROM v, span GROUP BY 1)
SELECT b::INTEGER AS bin, low + (high - low) * b / {num_bins} AS lower_edge,
       low + (high - low) * (b + 1) / {num_bins} AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range({num_bins})) AS b FROM span) LEFT JOIN counts ON counts.bin = b
"""


_AMOUNTS = "SELECT amount FROM txns WHERE isfinite(amount)"
_SKEWNESS = """CASE WHEN count(amount) < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0
                    ELSE skewness(amount) END"""

PROFILE_SHAPE = """
SELECT column_name, (row_number() OVER ())::INTEGER AS ordinal,
       CASE WHEN column_type = 'VARCHAR' THEN 'text'
            WHEN column_type LIKE '%INT%' THEN 'integer'
            WHEN column_type IN ('FLOAT', 'DOUBLE') THEN 'float'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' END AS kind,
       (SELECT count(*) FROM txns) AS n_rows, (count(*) OVER ())::INTEGER AS n_columns
FROM (DESCRIBE txns)
"""

PROFILE_MISSING = """
WITH without_nan AS (
    SELECT * REPLACE (IF(isnan(amount), NULL, amount) AS amount, IF(isnan(fee), NULL, fee) AS fee)
    FROM txns),
gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM without_nan)
SELECT * FROM (UNPIVOT gaps ON COLUMNS(*) INTO NAME column_name VALUE n_missing) WHERE n_missing > 0
"""

PROFILE_DESCRIBE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {summary_stats_sql(f"{column}::DOUBLE")}
        FROM txns WHERE isfinite({column}::DOUBLE)"""
    for column in ("amount", "fraud", "fee", "market_code")
)

AMOUNT_STATS = f"""
SELECT count(*) AS n, avg(amount) AS mean_amount, median(amount) AS median_amount,
       {_SKEWNESS} AS skewness
FROM ({_AMOUNTS})
"""

AMOUNT_HISTOGRAM = _histogram_sql(
    f"SELECT least(amount, quantile_cont(amount, 0.95) OVER ()) FROM ({_AMOUNTS})", 50
)

LOG_AMOUNT_HISTOGRAM = _histogram_sql(
    f"SELECT ln(1 + amount) FROM ({_AMOUNTS}) WHERE amount > -1", 50
)

ACTIVITY_HISTOGRAM = _histogram_sql(
    """SELECT least(count(transaction_id), 50) FROM txns
       WHERE customer_id IS NOT NULL GROUP BY customer_id""",
    30,
)

FRAUD_DISTRIBUTION = """
SELECT fraud, count(*) AS n, count(*) / (SELECT count(fraud) FROM txns) AS share,
       (SELECT 100 * avg(fraud) FROM txns) AS fraud_pct
FROM txns WHERE fraud IS NOT NULL GROUP BY fraud
"""

HOURLY_VOLUME = """
SELECT hour(ts)::INTEGER AS hour_of_day, count(*) AS n FROM txns WHERE ts IS NOT NULL GROUP BY 1
"""

CORRELATION_MATRIX = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
               {correlation_sql(a, b)} AS correlation
        FROM txns WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a in ("amount", "fraud")
    for b in ("amount", "fraud")
)

TOP_CATEGORIES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS category_rank,
       category, count(*) AS n
FROM txns WHERE category IS NOT NULL GROUP BY category QUALIFY category_rank <= 10
"""

PROFILE_REPORT = f"""
WITH records AS MATERIALIZED ({CSV_INGEST})
SELECT count(*) AS n_rows,
       8 * count(*) - count(transaction_id) - count(customer_id) - count(channel) - count(memo)
           - count(category) - count(amount) - count(ts) - count(fraud) AS n_missing,
       count(DISTINCT customer_id) AS n_customers,
       avg(amount) AS mean_amount, median(amount) AS median_amount, {_SKEWNESS} AS skewness,
       quantile_cont(amount, 0.95) AS amount_cap, 100 * avg(fraud) AS fraud_pct,
       (SELECT category FROM records WHERE category IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_category,
       (SELECT hour(ts)::INTEGER FROM records WHERE ts IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS busiest_hour,
       (SELECT {correlation_sql("amount", "fraud")} FROM records
        WHERE amount IS NOT NULL AND fraud IS NOT NULL) AS amount_fraud_corr
FROM records
"""
