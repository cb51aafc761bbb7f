"""DuckDB SQL for the queries on the raw CSV exports."""

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_RECORD_PATTERN = "^" + ",".join([_FIELD_PATTERN] * 8) + "$"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMEZONE_PATTERN = "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def parse_number_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}')
                     AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_timestamp_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}?') AND {expr} NOT LIKE '0000%'
                    THEN TRY_CAST(regexp_replace({expr}, '{_TIMEZONE_PATTERN}$', '') AS TIMESTAMP) END"""


SPLIT_LINES = f"""
WITH matched AS (
    SELECT *, regexp_matches(line_text, '{_RECORD_PATTERN}') AS well_shaped,
           regexp_extract(line_text, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) m
    FROM txn_csv_lines)
SELECT file_name, line_no, line_text, well_shaped,
       [CASE WHEN t NOT IN ('', 'NA', 'NaN', 'null') THEN t END FOR t IN
           [CASE WHEN q LIKE '"%' THEN replace(q[2:-2], '""', '"') ELSE q END
            FOR q IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g, m.h]]] AS texts
FROM matched
"""

VALIDATED_LINES = f"""
SELECT file_name, line_no, texts[1] AS transaction_id, texts[2] AS customer_id,
       texts[3] AS channel, texts[4] AS memo, texts[5] AS category,
       {parse_number_sql("texts[6]")} AS amount, {parse_timestamp_sql("texts[7]")} AS ts,
       CASE WHEN regexp_full_match(texts[8], '[+-]?[0-9]+')
            THEN TRY_CAST(texts[8] AS INTEGER) END AS fraud,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN NOT well_shaped THEN 'shape'
            WHEN texts[6] IS NOT NULL AND amount IS NULL THEN 'amount'
            WHEN texts[7] IS NOT NULL AND ts IS NULL THEN 'time'
            WHEN texts[8] IS NOT NULL AND fraud IS NULL THEN 'fraud'
            ELSE 'accepted' END AS verdict
FROM ({SPLIT_LINES})
"""

CSV_INGEST = f"SELECT * EXCLUDE (line_no, verdict) FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'"

CSV_PREVIEW = f"""
SELECT * EXCLUDE (verdict) FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'
ORDER BY file_name, line_no LIMIT 5
"""

CSV_LOAD_AUDIT = f"""
SELECT file_name,
       count(*) FILTER (verdict <> 'header') AS n_lines,
       count(*) FILTER (verdict = 'empty') AS n_empty,
       count(*) FILTER (verdict = 'shape') AS n_bad_shape,
       count(*) FILTER (verdict = 'amount') AS n_bad_amount,
       count(*) FILTER (verdict = 'time') AS n_bad_time,
       count(*) FILTER (verdict = 'fraud') AS n_bad_fraud,
       count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM ({VALIDATED_LINES}) GROUP BY file_name
"""

CSV_SCHEMA_INFERENCE = f"""
WITH cells AS (
    SELECT file_name, unnest(texts) AS cell,
           unnest(['TransactionId', 'CustomerId', 'Channel', 'Memo', 'ProductCategory', 'Amount',
                   'TransactionStartTime', 'FraudResult']) AS column_name
    FROM ({SPLIT_LINES}) WHERE line_no <> 1 AND well_shaped)
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '{NUMBER_PATTERN}')) THEN 'float'
            ELSE 'text' END AS inferred_type,
       count(cell) AS n_values, count(*) - count(cell) AS n_null
FROM cells GROUP BY file_name, column_name
"""

TIME_FEATURES = f"""
SELECT transaction_id, customer_id, ts, hour(ts)::INTEGER AS hour_of_day,
       (isodow(ts) >= 6)::INTEGER AS is_weekend
FROM ({CSV_INGEST})
"""
