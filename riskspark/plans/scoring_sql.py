"""DuckDB SQL for the request validation and credit decision queries."""

from riskspark.operators.features import FEATURES
from riskspark.plans.customers_sql import features_sql
from riskspark.plans.exports_sql import parse_number_sql, parse_timestamp_sql

LIVE_MODEL = "FROM saved_models ORDER BY model_version DESC LIMIT 1"

DECISION_COLUMNS = """
    p AS risk_probability, trunc(850 - p * 550)::INTEGER AS credit_score,
    CASE WHEN p < 0.2 THEN 'A' WHEN p < 0.4 THEN 'B' WHEN p < 0.6 THEN 'C'
         WHEN p < 0.8 THEN 'D' WHEN p <= 1 THEN 'E' END AS risk_grade,
    CASE WHEN p < 0.4 THEN 'Approve' WHEN p < 0.8 THEN 'Review'
         WHEN p <= 1 THEN 'Decline' END AS approval_recommendation
"""

_TERM_VALUE = (
    "CASE term.feature "
    + " ".join(f"WHEN '{feature}' THEN {feature}" for feature in FEATURES)
    + " END"
)


def decisions_sql(features_query: str, keys: str) -> str:
    """Build SQL that scores each `features_query` row with the model for its `model_version`."""
    return f"""
SELECT {keys}, {DECISION_COLUMNS} FROM (
    SELECT *, 1 / (1 + exp(least(700, -(intercept + coalesce(list_sum([
               term.weight * IF(isfinite({_TERM_VALUE}), {_TERM_VALUE}, term.fill_value)
               FOR term IN terms
               IF term.feature IN {FEATURES} AND term.fill_value IS NOT NULL]), 0))))) AS p
    FROM ({features_query}) JOIN saved_models USING (model_version))
"""


def score_transactions_sql(
    txns_query: str, keys: str, models_query: str = LIVE_MODEL
) -> str:
    """Build SQL that scores transactions, grouped by `keys`, with each model in `models_query`."""
    keys = f"model_version, {keys}"
    return decisions_sql(
        features_sql(f"FROM ({txns_query}), ({models_query})", keys, "snapshot_at"),
        keys,
    )


REQUEST_ENVELOPES = """
SELECT request_id, received_at, doc ->> '$.customer_id' AS customer_id,
       json_extract(doc, '$.transactions[*]') AS elements,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(doc, '$.customer_id') IS DISTINCT FROM 'VARCHAR'
              OR json_type(doc, '$.transactions') IS DISTINCT FROM 'ARRAY' THEN 'bad_request'
            WHEN len(elements) = 0 THEN 'empty' END AS fault
FROM (SELECT DISTINCT request_id, received_at, TRY_CAST(payload AS JSON) AS doc FROM score_requests)
"""


def _field_error_sql(field: str, valid_condition: str, *, required: bool) -> str:
    type_expr = f"json_type(e, '$.{field}')"
    missing_case = (
        f"{type_expr} IS NULL THEN 'missing'"
        if required
        else f"{type_expr} IS NULL THEN NULL"
    )
    allowed_condition = (
        valid_condition if required else f"{type_expr} = 'NULL' OR {valid_condition}"
    )
    error_expr = f"CASE WHEN {missing_case} WHEN {allowed_condition} THEN NULL ELSE 'invalid' END"
    return f"struct_pack(field_name := '{field}', problem := {error_expr})"


def _string_field_error_sql(field: str, *, required: bool) -> str:
    return _field_error_sql(
        field, f"json_type(e, '$.{field}') = 'VARCHAR'", required=required
    )


REQUEST_ELEMENTS = f"""
WITH elements AS (
    SELECT request_id, customer_id, unnest(elements) AS e,
           generate_subscripts(elements, 1)::INTEGER - 1 AS txn_index
    FROM ({REQUEST_ENVELOPES}) WHERE fault IS NULL),
typed AS (
    SELECT *, {parse_number_sql("(e ->> '$.Amount')")} AS amount,
           {parse_timestamp_sql("(e ->> '$.TransactionStartTime')")} AS ts,
           {parse_number_sql("(e ->> '$.FraudResult')")} AS flag,
           CASE WHEN json_type(e, '$.FraudResult') IS NULL THEN 0
                WHEN flag = floor(flag) THEN TRY_CAST(flag AS INTEGER) END AS fraud
    FROM elements)
SELECT request_id, txn_index, customer_id, e ->> '$.TransactionId' AS transaction_id, amount, ts,
       e ->> '$.ProductCategory' AS category, fraud,
       CASE WHEN json_type(e) IS DISTINCT FROM 'OBJECT'
            THEN [struct_pack(field_name := '*', problem := 'invalid')]
            ELSE [fault FOR fault IN [
                {_string_field_error_sql("TransactionId", required=True)},
                {_string_field_error_sql("CustomerId", required=True)},
                {_field_error_sql("Amount", "amount IS NOT NULL", required=True)},
                {_field_error_sql("TransactionStartTime", "ts IS NOT NULL", required=True)},
                {_string_field_error_sql("ProductCategory", required=False)},
                {_field_error_sql("FraudResult", "fraud IS NOT NULL", required=False)}
            ] IF fault.problem IS NOT NULL] END AS faults
FROM typed
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, received_at, fault, coalesce(n_off, 0)::INTEGER AS n_off,
       coalesce(n_off_strict, 0)::INTEGER AS n_off_strict
FROM ({REQUEST_ENVELOPES}) LEFT JOIN (
    SELECT request_id, count(*) FILTER (len(faults) > 0) AS n_off,
           count(*) FILTER (len(faults) > 0 OR amount <= 0) AS n_off_strict
    FROM ({REQUEST_ELEMENTS}) GROUP BY request_id) USING (request_id)
"""

REQUEST_VALIDATION = f"""
SELECT request_id, fault IS NULL AND n_off = 0 AS accepted,
       CASE WHEN n_off > 0 THEN 'bad_transaction' ELSE fault END AS reason, n_off AS n_bad
FROM ({VALIDATED_REQUESTS})
"""

REQUEST_VALIDATION_STRICT = f"""
SELECT request_id, fault IS NULL AND n_off_strict = 0 AS accepted,
       CASE WHEN n_off_strict > 0 THEN 'bad_transaction' ELSE fault END AS reason,
       n_off_strict AS n_bad, n_off = 0 AND n_off_strict > 0 AS only_strict
FROM ({VALIDATED_REQUESTS})
"""

REQUEST_FIELD_ERRORS = f"""
SELECT request_id, txn_index, unnest(faults, recursive := true) FROM ({REQUEST_ELEMENTS})
"""

REQUEST_FLATTEN = f"""
SELECT * EXCLUDE (faults) FROM ({REQUEST_ELEMENTS})
QUALIFY max(len(faults)) OVER (PARTITION BY request_id) = 0
"""

SCORE_BATCH = f"""
SELECT * EXCLUDE (model_version) FROM ({score_transactions_sql(REQUEST_FLATTEN, "request_id, customer_id")})
"""

SCORE_CUSTOMERS = f"SELECT * EXCLUDE (model_version) FROM ({score_transactions_sql('FROM txns', 'customer_id')})"

DECISION_REASONS = f"""
WITH effects AS (
    SELECT customer_id, term.feature AS feature, {_TERM_VALUE} AS feature_value,
           sum(term.weight * ({_TERM_VALUE} - term.fill_value)) AS added_log_odds
    FROM ({features_sql(f"FROM txns, ({LIVE_MODEL})", snapshot="snapshot_at")}),
         (SELECT unnest(terms) AS term FROM ({LIVE_MODEL}))
    GROUP BY 1, 2, 3)
SELECT customer_id, risk_grade,
       (row_number() OVER (PARTITION BY customer_id ORDER BY added_log_odds DESC, feature))::INTEGER
           AS reason_rank, feature, feature_value, added_log_odds
FROM effects JOIN ({SCORE_CUSTOMERS}) USING (customer_id)
WHERE approval_recommendation <> 'Approve' AND isfinite(feature_value) AND added_log_odds > 0
QUALIFY reason_rank <= 3
"""

CREDIT_DECISIONS = f"""
SELECT score_id, customer_id, {DECISION_COLUMNS}
FROM (SELECT *, CASE WHEN reported_probability BETWEEN 0 AND 1 THEN reported_probability END AS p
      FROM outside_scores)
"""

DECISION_VALIDATION = """
SELECT scorer, count(*) AS n_scores, count(*) - count(p) AS n_missing,
       count(*) FILTER (p NOT BETWEEN 0 AND 1) AS n_bad_probability,
       count(*) FILTER (trunc(850 - p * 550) NOT BETWEEN 300 AND 850) AS n_bad_score,
       count(*) FILTER (p BETWEEN 0 AND 1) AS n_valid
FROM (SELECT scorer, IF(isnan(reported_probability), NULL, reported_probability) AS p
      FROM outside_scores)
GROUP BY scorer
"""
