"""Exact profiling statistics. Numeric statistics use finite values only; duplicates are counted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from riskspark.functions.numbers import corrected_skewness, finite_or_default, quoted
from riskspark.operators.frames import (
    get_columns_of_type,
    explode_literal_rows,
    create_small_dataframe,
    summarise_columns,
)
from riskspark.operators.quantiles import (
    QUARTILES,
    ColumnQuantiles,
    compute_column_quantiles,
    compute_exact_quantiles,
)

SUMMARY_QUANTILES = (0, *QUARTILES, 1)

_TYPE_NAMES = (
    (StringType, "text"),
    (IntegralType, "integer"),
    (FractionalType, "float"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)
_DESCRIBE_SCHEMA = (
    "column_name string, n bigint, mean double, std double, "
    "min_value double, p25 double, p50 double, p75 double, max_value double"
)


def shape(table: DataFrame) -> DataFrame:
    """Return one row per column with its name, position and type, plus the table's dimensions."""

    def get_type_name(data_type: DataType) -> str:
        matches = (name for types, name in _TYPE_NAMES if isinstance(data_type, types))
        return next(matches, data_type.typeName())

    columns = [
        {
            "column_name": field.name,
            "ordinal": ordinal,
            "kind": get_type_name(field.dataType),
        }
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    exploded = explode_literal_rows(
        columns, "column_name string, ordinal int, kind string"
    )
    row_count_df = table.agg(F.count("*").alias("n_rows"))
    return row_count_df.select(
        exploded, "n_rows", F.lit(len(columns)).alias("n_columns")
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column, omitting columns that have none."""

    def count_missing(field: StructField) -> Column:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        return F.expr(
            f"count_if({name} IS NULL{f' OR isnan({name})' if is_float else ''})"
        )

    counts = [
        {"column_name": F.lit(f.name), "n_missing": count_missing(f)}
        for f in table.schema
    ]
    return summarise_columns(table, counts).filter("n_missing > 0")


def describe(
    table: DataFrame,
    columns: Sequence[str] | None = None,
    known: ColumnQuantiles | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column.

    `columns` defaults to all numeric columns. Pass `known` to reuse precomputed quantiles.
    """
    names = get_columns_of_type(table, NumericType) if columns is None else columns
    known = known or compute_column_quantiles(table, names, SUMMARY_QUANTILES)
    quantiles = {(name,): [known[name][q] for q in SUMMARY_QUANTILES] for name in names}
    rows = _describe(
        table, {(name,): finite_or_default(name) for name in names}, quantiles
    )
    return create_small_dataframe(table.sparkSession, rows, _DESCRIBE_SCHEMA)


def describe_by_class(
    table: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the `describe` statistics for each observed class of a 0/1 label."""
    in_class = {value: F.col(label) == value for value in (0, 1)}
    series = {
        (v, name): F.when(in_class[v], finite_or_default(name))
        for v in in_class
        for name in columns
    }
    rows = _describe(
        table, series, compute_exact_quantiles(table, series, SUMMARY_QUANTILES)
    )
    return create_small_dataframe(
        table.sparkSession, rows, f"{label} int, {_DESCRIBE_SCHEMA}"
    ).filter("n > 0")


def _describe(
    table: DataFrame, series: dict[tuple, Column], quantiles: dict
) -> list[tuple]:
    """Return a (*key, count, mean, stddev, *quantiles) tuple for each series."""
    stacked = F.posexplode(F.array(*series.values()).cast("array<double>"))
    values = table.select(stacked.alias("series", "value"))
    summary = values.groupBy("series").agg(
        F.count("value"), F.avg("value"), F.stddev("value")
    )
    moments = {index: stats for index, *stats in summary.collect()}
    return [
        (*key, *moments.get(index, (0, None, None)), *quantiles[key])
        for index, key in enumerate(series)
    ]


def amount_stats(
    transactions: DataFrame, known: ColumnQuantiles | None = None
) -> DataFrame:
    """Return one row with the count, mean, exact median and bias-corrected skewness of `amount`."""
    amount = finite_or_default("amount")
    median = (known or compute_column_quantiles(transactions, ["amount"], [0.5]))[
        "amount"
    ][0.5]
    return transactions.agg(
        F.count(amount).alias("n"),
        F.avg(amount).alias("mean_amount"),
        F.lit(median).cast("double").alias("median_amount"),
        corrected_skewness(amount).alias("skewness"),
    )


def fraud_distribution(transactions: DataFrame) -> DataFrame:
    """Return the row count and share per fraud flag value, plus the overall fraud percentage."""
    counts = (
        transactions.filter("fraud IS NOT NULL")
        .groupBy("fraud")
        .agg(F.count("*").alias("n"))
    )
    return counts.selectExpr(
        "*",
        "n / sum(n) OVER () AS share",
        "100 * (sum(double(fraud) * n) OVER () / sum(n) OVER ()) AS fraud_pct",
    )


def hourly_volume(transactions: DataFrame) -> DataFrame:
    """Count transactions for each observed hour of day, ordered by hour."""
    by_hour = transactions.filter("ts IS NOT NULL").groupBy(
        F.hour("ts").alias("hour_of_day")
    )
    # limit(24) drops no rows, but lets Spark sort without a second shuffle.
    return by_hour.agg(F.count("*").alias("n")).orderBy("hour_of_day").limit(24)


def get_top_values(table: DataFrame, column: str, top_n: int = 10) -> DataFrame:
    """Return (rank, column, n) for the most frequent non-null values; ties are ordered by value."""
    value = F.col(quoted(column))
    order_by = (F.desc("n"), value)
    counts = (
        table.filter(F.isnotnull(value)).groupBy(value).agg(F.count("*").alias("n"))
    )
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("rank")
    return counts.orderBy(*order_by).limit(top_n).select(rank, "*")
