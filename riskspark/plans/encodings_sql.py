"""DuckDB SQL for the categorical encoding queries."""

from collections.abc import Sequence

from riskspark.plans.segments_sql import OUTCOMES
from riskspark.plans.training_sql import TRAINING_SET

_APPLICATION_CATEGORICAL_COLUMNS = (
    "signup_channel",
    "district",
    "occupation",
    "housing",
    "employer",
)
_APPLICANT_CATEGORICAL_COLUMNS = (*_APPLICATION_CATEGORICAL_COLUMNS, "reminder_stage")
_NUMERIC_COLUMNS = ("age", "monthly_income", "debt_ratio", "term_months")


def woe_sql(source_sql: str, columns: Sequence[str], label: str) -> str:
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, {name}::VARCHAR AS category,
                   count(*) FILTER ({label} = 0) AS n_good, count(*) FILTER ({label} = 1) AS n_bad
            FROM labelled GROUP BY 2""" for name in columns
    )
    return f"""
WITH labelled AS MATERIALIZED ({source_sql})
SELECT feature, category, n_good, n_bad, ln(g / b) AS woe, (g - b) * ln(g / b) AS iv_part FROM (
    SELECT *, IF(category IS NULL, 5, greatest(n_good, 5))
                  / nullif(sum(n_good) OVER (PARTITION BY feature), 0) AS g,
              IF(category IS NULL, 5, greatest(n_bad, 5))
                  / nullif(sum(n_bad) OVER (PARTITION BY feature), 0) AS b
    FROM ({counts_sql}))
"""


def _information_value_sql(weights_sql: str) -> str:
    return f"""
SELECT feature, count(*) AS n_categories, sum(iv_part) AS iv,
       CASE WHEN iv < 0.02 THEN 'Not useful' WHEN iv < 0.1 THEN 'Weak' WHEN iv < 0.3 THEN 'Medium'
            WHEN iv < 0.5 THEN 'Strong' ELSE 'Suspicious' END AS predictive_power
FROM ({weights_sql}) GROUP BY feature
"""


def _woe_lookup_sql(column: str) -> str:
    return f"""coalesce((SELECT woe FROM weights w WHERE feature = '{column}'
                         AND w.category IS NOT DISTINCT FROM t.{column}), 0)"""


def _unpivot_categories_sql(table: str, key: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT {key}, {position} AS place, '{name}' AS feature,
                   coalesce({name}, 'missing') AS category FROM {table}"""
        for position, name in enumerate(columns)
    )


def _one_hot_ctes(columns: Sequence[str]) -> str:
    return f"""
slots AS (
    SELECT *, (row_number() OVER (ORDER BY place, category) - 1)::INTEGER AS slot
    FROM (SELECT DISTINCT place, category FROM ({_unpivot_categories_sql("applicants", "customer_id", columns)}))),
matches AS (
    FROM ({_unpivot_categories_sql("new_applicants", "application_id", columns)})
    LEFT JOIN slots USING (place, category))
"""


def _standardise_sql(slot: int, column: str) -> str:
    imputed_expr = f"""IF(isfinite({column}::DOUBLE), {column}, (
        SELECT coalesce(median({column}::DOUBLE), 0)
        FROM applicants WHERE isfinite({column}::DOUBLE)))"""
    return f"""
SELECT application_id, {slot} AS slot, '{column}' AS slot_name, ({imputed_expr} - centre) / spread
FROM new_applicants, (SELECT avg(x) AS centre, IF(min(x) < max(x), stddev_pop(x), 1) AS spread
                      FROM (SELECT {imputed_expr} AS x FROM applicants))
"""


WOE_TABLE = woe_sql("FROM applicants", _APPLICANT_CATEGORICAL_COLUMNS, "defaulted")

IV_SUMMARY = f"""
SELECT *, (row_number() OVER (ORDER BY iv DESC, feature))::INTEGER AS iv_rank
FROM ({_information_value_sql(WOE_TABLE)})
"""

WOE_ENCODE = f"""
WITH weights AS MATERIALIZED ({WOE_TABLE})
SELECT customer_id, age, monthly_income, debt_ratio, term_months, segment_id, defaulted,
       {", ".join(f"{_woe_lookup_sql(name)} AS {name}" for name in _APPLICANT_CATEGORICAL_COLUMNS)}
FROM applicants t
"""

WOE_TRANSFORM = f"""
WITH weights AS MATERIALIZED ({WOE_TABLE})
SELECT application_id, customer_id,
       {", ".join(f"{_woe_lookup_sql(name)} AS {name}" for name in _APPLICATION_CATEGORICAL_COLUMNS)}
FROM new_applicants t
"""

TXN_FRAUD_WOE_ENCODE = f"""
WITH weights AS MATERIALIZED (
    {woe_sql("FROM txns", ["category", "product_id", "channel"], "fraud")})
SELECT transaction_id, category, product_id, channel, {_woe_lookup_sql("category")} AS category_woe,
       {_woe_lookup_sql("product_id")} AS product_woe, {_woe_lookup_sql("channel")} AS channel_woe
FROM txns t
"""

TXN_DEFAULT_IV = _information_value_sql(
    woe_sql(
        f"""SELECT *, hour(ts) AS hour_of_day, isodow(ts) >= 6 AS is_weekend
            FROM txns JOIN ({OUTCOMES}) USING (customer_id)""",
        ["category", "product_id", "channel", "hour_of_day", "is_weekend"],
        "defaulted",
    )
)

_QUARTILE_BINS = f"""
SELECT is_high_risk, len([cut FOR cut IN quantile_cont(recency, [0.25, 0.5, 0.75]) OVER ()
                          IF cut < t.recency]) AS recency,
       len([cut FOR cut IN quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER ()
            IF cut < t.frequency]) AS frequency,
       len([cut FOR cut IN quantile_cont(monetary, [0.25, 0.5, 0.75]) OVER ()
            IF cut < t.monetary]) AS monetary
FROM ({TRAINING_SET}) t
"""

RFM_QUARTILE_WOE = f"""
SELECT feature, category::INTEGER AS bin, n_good, n_bad, woe, iv_part
FROM ({woe_sql(_QUARTILE_BINS, ["recency", "frequency", "monetary"], "is_high_risk")})
"""

ONE_HOT = f"""
WITH {_one_hot_ctes(_APPLICATION_CATEGORICAL_COLUMNS)}
SELECT application_id, (SELECT count(*) FROM slots)::INTEGER AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS ones
FROM matches GROUP BY application_id
"""

PREPROCESS_MATRIX = f"""
WITH {_one_hot_ctes(_APPLICATION_CATEGORICAL_COLUMNS[:4])}
SELECT application_id, slot + 4 AS slot, feature || '=' || category AS slot_name,
       1::DOUBLE AS slot_value
FROM matches WHERE slot IS NOT NULL
UNION ALL {" UNION ALL ".join(_standardise_sql(slot, name) for slot, name in enumerate(_NUMERIC_COLUMNS))}
"""
