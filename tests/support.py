"""Test helpers for comparing results and building small inputs."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskspark.operators.frames import create_small_dataframe
from riskspark.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run SQL in DuckDB over views of the tables in `data_dir` (the lender's by default)."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(table_path(data_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _get_column_types(table: pa.Table) -> list:
    return [[t.value_type] if pa.types.is_list(t) else t for t in table.schema.types]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding error cannot reorder them."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(zip(*[column.to_pylist() for column in columns]), key=sort_key)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC by comparing every pair of positive and negative examples."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final AQE plan once an action has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def create_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    rows = [[record.get(column) for column in columns] for record in records]
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def txn(customer_id, amount=1.0, ts="2023-12-01 10:00", **overrides) -> dict:
    """Build a record for the transaction table."""
    return {
        "transaction_id": "t",
        "customer_id": customer_id,
        "amount": amount,
        "ts": ts and datetime.fromisoformat(ts),
        "fraud": 0,
        "loaded_at": datetime(2024, 1, 1),
    } | overrides


def element(**overrides) -> dict:
    """Build a transaction for a request payload, omitting any field set to `...`."""
    fields = {
        "TransactionId": "t1",
        "CustomerId": "other",
        "Amount": 100.0,
        "TransactionStartTime": "2023-12-01T10:00:00Z",
    } | overrides
    return {name: value for name, value in fields.items() if value is not ...}


def payload(*transactions, customer_id="A") -> str:
    return json.dumps({"customer_id": customer_id, "transactions": transactions})


def make_request_record(
    request_id: str, raw_payload: str | None, received_at: str = "2024-01-05 09:00"
) -> dict:
    """Build a record for the request table."""
    timestamp = datetime.fromisoformat(received_at)
    return {"request_id": request_id, "received_at": timestamp, "payload": raw_payload}
