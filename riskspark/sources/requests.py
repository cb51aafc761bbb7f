"""Scoring requests: JSON documents that each contain one customer's transaction history.

Requests are parsed and validated row by row. This avoids a shuffle, works the same in batch and
streaming, and lets callers drop the payload before shuffling to deduplicate redeliveries.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskspark.functions import parsing
from riskspark.operators.frames import with_columns_evaluated_once
from riskspark.session import configured
from riskspark.sources.arrival import line_in_split
from riskspark.sources.tables import SCHEMAS

FORMATS = ("parquet", "jsonl")
_REQUEST_COLUMNS = ["request_id", "received_at", "payload"]


def _string_variant_or_null(value: Column) -> Column:
    """Return the variant if it is a JSON string, otherwise null. Callers decode it if needed."""
    return F.when(F.schema_of_variant(value) == "STRING", value)


def _parse_variant_text(value: Column, parser: Callable[[Column], Column]) -> Column:
    """Parse a JSON value from its string form, so quoted and unquoted numbers are equivalent."""
    return _evaluate_once(F.try_variant_get(value, "$", "string"), parser)


def _number(value: Column) -> Column:
    return _parse_variant_text(value, parsing.parse_number)


def _parse_timestamp(value: Column) -> Column:
    return _parse_variant_text(value, parsing.parse_wall_clock)


def _parse_fraud_flag(value: Column) -> Column:
    """Parse a fraud flag. A missing field defaults to 0; an explicit JSON null stays null."""
    return F.when(F.isnull(value), 0).otherwise(
        _parse_variant_text(value, parsing.parse_whole_number)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func`, evaluating `value` once. Spark skips subexpression elimination in lambdas."""
    return F.get(F.transform(F.array(value), func), 0)


class TransactionField(NamedTuple):
    """A transaction field: its JSON name, column name and a parser that returns null on failure."""

    name: str
    column: str
    read: Callable[[Column], Column]
    required: bool

    def is_sent(self, value: Column) -> Column:
        """Return whether the field is present. JSON null counts as absent for optional fields."""
        is_present = F.isnotnull(value)
        return is_present if self.required else is_present & ~F.is_variant_null(value)

    def fails(self, txn_alias: str) -> str:
        """Return a SQL predicate that is true if this field of a parsed transaction is invalid."""
        is_null = f"{txn_alias}.{self.column} IS NULL"
        return (
            is_null
            if self.required
            else f"({is_null} AND {txn_alias}.{self.column}_sent)"
        )


TRANSACTION_SCHEMA = (
    TransactionField(
        "TransactionId", "transaction_id", _string_variant_or_null, required=True
    ),
    TransactionField(
        "CustomerId", "stated_customer_id", _string_variant_or_null, required=True
    ),
    TransactionField("Amount", "amount", _number, required=True),
    TransactionField("TransactionStartTime", "ts", _parse_timestamp, required=True),
    TransactionField(
        "ProductCategory", "category", _string_variant_or_null, required=False
    ),
    TransactionField("FraudResult", "fraud", _parse_fraud_flag, required=False),
)


def read_requests(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read (request_id, received_at, payload) using `spark.read` or `spark.readStream`.

    For `jsonl`, each line is a payload and `received_at` is the file modification time. The ID is
    the payload's `request_id`, falling back to the file path and line position if it is missing or
    unreadable. Identical lines without an ID are thus separate requests, each with a response.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"requests are read from {' or '.join(FORMATS)}, not {file_format}"
        )
    if file_format == "parquet":
        return (
            reader.schema(SCHEMAS["score_requests"])
            .parquet(path)
            .select(_REQUEST_COLUMNS)
        )
    lines_df = reader.text(path).select(
        "value", "_metadata.*", line_in_split().alias("line")
    )
    fallback_id = "concat(file_path, ':', file_block_start, ':', line)"
    return lines_df.selectExpr(
        f"coalesce(get_json_object(value, '$.request_id'), {fallback_id}) AS request_id",
        "CAST(file_modification_time AS timestamp_ntz) AS received_at",
        "value AS payload",
    )


def request_parsing_context(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that allows duplicate JSON keys, keeping the last value.

    Spark reads this setting at both planning and execution time, so build and run request parsing
    queries inside the block. Not needed for sessions created by `build_session`.
    """
    return configured(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_requests(
    requests_df: DataFrame, *, positive_amounts: bool = False
) -> DataFrame:
    """Add `customer_id`, the parsed `transactions`, a rejection `reason` and `n_bad` to each row.

    `reason` is null for valid requests, otherwise the first match among malformed (not a JSON
    object), bad_request (no customer ID or transaction array), empty and bad_transaction. `n_bad`
    counts the invalid transactions in a bad_transaction request. With `positive_amounts`, amounts
    of 0 or less are also invalid, and `only_strict` flags requests rejected by that rule alone.
    """
    parsed_df = requests_df.select(
        "*", F.inline(F.array(_parse_payload(F.col("payload"))))
    )
    violates_schema = " OR ".join(field.fails("t") for field in TRANSACTION_SCHEMA)
    is_invalid = (
        f"{violates_schema} OR t.amount <= 0" if positive_amounts else violates_schema
    )
    n_invalid = f"zeroifnull(array_size(filter(transactions, t -> {is_invalid})))"
    n_bad = f"IF(customer_id IS NULL, 0, {n_invalid})"
    reason = """
        CASE WHEN NOT is_object THEN 'malformed'
             WHEN customer_id IS NULL OR transactions IS NULL THEN 'bad_request'
             WHEN size(transactions) = 0 THEN 'empty'
             WHEN n_bad > 0 THEN 'bad_transaction' END
    """
    validated_df = with_columns_evaluated_once(
        parsed_df, n_bad=F.expr(n_bad)
    ).withColumn("reason", F.expr(reason))
    if positive_amounts:
        only_strict = f"n_bad > 0 AND NOT exists(transactions, t -> {violates_schema})"
        validated_df = validated_df.withColumn("only_strict", F.expr(only_strict))
    return validated_df.drop("is_object")


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Redeliveries are identical and are combined map-side."""
    return df.dropDuplicates(["request_id"])


def flatten(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per transaction, using the request's `customer_id`."""
    txn_struct = """struct(string(t.transaction_id) AS transaction_id, t.amount, t.ts,
                        string(t.category) AS category, t.fraud)"""
    accepted_df = parsed_df.filter("reason IS NULL").selectExpr(
        "request_id",
        "customer_id",
        f"transform(transactions, t -> {txn_struct}) AS transactions",
    )
    exploded_df = deduplicate_requests(accepted_df).selectExpr(
        "*", "posexplode(transactions) AS (txn_index, t)"
    )
    return exploded_df.select("request_id", "txn_index", "customer_id", "t.*")


def explode_field_errors(parsed_df: DataFrame) -> DataFrame:
    """Return one row per transaction field error, with field `*` for a non-object transaction."""
    rejected_df = parsed_df.filter("reason = 'bad_transaction'").select(
        "request_id", "transactions"
    )
    exploded_df = deduplicate_requests(rejected_df).selectExpr(
        "*", "posexplode(transactions) AS (txn_index, t)"
    )
    error_entries = ", ".join(
        f"'{field.name}', IF(t.is_object AND {field.fails('t')}, "
        f"IF(t.{field.column}_sent, 'invalid', 'missing'), NULL)"
        for field in TRANSACTION_SCHEMA
    )
    errors_by_field = f"map('*', IF(t.is_object, NULL, 'invalid'), {error_entries})"
    return exploded_df.selectExpr(
        "request_id",
        "txn_index",
        f"explode({errors_by_field}) AS (field_name, problem)",
    ).filter("problem IS NOT NULL")


def _parse_payload(payload: Column) -> Column:
    """Parse a JSON payload into a struct of (is_object, customer_id, transactions).

    Leaf fields are first read as variants to distinguish missing from null and string from number.
    """
    # The JSON parser stops after the first value and ignores trailing content. To detect that, wrap
    # the payload in an array with its hash as a sentinel, which must parse as the second element.
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(","), sentinel, F.lit("]"))
    )
    txn_fields = ", ".join(f"{field.name}: variant" for field in TRANSACTION_SCHEMA)
    payload_schema = (
        f"struct<customer_id: variant, transactions: array<struct<{txn_fields}>>>"
    )

    def unwrap_payload(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", payload_schema))

    def parse_fields(request: Column) -> Column:
        return F.struct(
            F.isnotnull(request).alias("is_object"),
            _string_variant_or_null(request["customer_id"])
            .cast("string")
            .alias("customer_id"),
            F.transform(request["transactions"], _parse_transaction).alias(
                "transactions"
            ),
        )

    return _evaluate_once(_evaluate_once(wrapped, unwrap_payload), parse_fields)


def _parse_transaction(element: Column) -> Column:
    columns = [F.isnotnull(element).alias("is_object")]
    for field in TRANSACTION_SCHEMA:
        value = element[field.name]
        columns.append(field.read(value).alias(field.column))
        columns.append(field.is_sent(value).alias(f"{field.column}_sent"))
    return F.struct(*columns)
