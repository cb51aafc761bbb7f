"""Single-pass, fixed-memory approximations for tables where exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskspark.functions.numbers import finite_or_default, quoted
from riskspark.operators.frames import (
    get_columns_of_type,
    create_small_dataframe,
    summarise_columns,
)
from riskspark.operators.profiling import get_top_values
from riskspark.operators.quantiles import quantile_sketch

RANK_ERROR = 0.001

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# A frequent-items sketch of this size has a count error of at most 0.022% of the rows.
_ITEMS_TRACKED = 10_000


def estimate_percentiles(
    df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return (column_name, pct, n, estimate) over the finite values of every numeric column."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        {
            "column_name": F.lit(name),
            "n": F.count(finite_or_default(name)),
            "estimates": quantile_sketch(
                finite_or_default(name), probabilities, rank_error
            ),
        }
        for name in get_columns_of_type(df, NumericType)
    ]
    exploded_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "position", "pct"
    )
    summary_df = summarise_columns(df, summaries).select("*", exploded_percentiles)
    return summary_df.selectExpr(
        "column_name", "pct", "n", "estimates[position] AS estimate"
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return (column_name, n_values, n_distinct) per string column; `n_distinct` is approximate."""

    def build_summary(name: str) -> dict:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.expr(f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))")
        return {
            "column_name": F.lit(name),
            "n_values": F.count(quoted(name)),
            "n_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(hashed, _LOG2_REGISTERS)
            ),
        }

    return summarise_columns(
        df, [build_summary(name) for name in get_columns_of_type(df, StringType)]
    )


def estimate_top_values(df: DataFrame, column: str, top_n: int = 10) -> DataFrame:
    """Approximate `get_top_values`, returning (rank, column, n) without shuffling the long tail.

    The sketch only reports values whose counts exceed its error bound. Falls back to exact counts
    if it reports fewer than `top_n`.
    """
    quoted_column = quoted(column)
    sketch_expr = f"approx_top_k({quoted_column}, {top_n}, {_ITEMS_TRACKED})"
    top_items = (
        df.filter(f"{quoted_column} IS NOT NULL").selectExpr(sketch_expr).first()[0]
    )
    if len(top_items) < top_n:
        return get_top_values(df, column, top_n)
    sorted_items = sorted(top_items, key=lambda entry: (-entry["count"], entry["item"]))
    rows = [(rank, *entry) for rank, entry in enumerate(sorted_items, start=1)]
    value_type = df.schema[column].dataType.simpleString()
    return create_small_dataframe(
        df.sparkSession, rows, f"rank int, {quoted_column} {value_type}, n bigint"
    )
