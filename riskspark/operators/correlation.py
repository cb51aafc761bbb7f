"""Pearson correlation matrices in long format. Constant columns yield null instead of an error."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import finite_or_default, quoted
from riskspark.operators.cleaning import Standardiser
from riskspark.operators.frames import create_small_dataframe, summarise_columns


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_a, column_b, n, correlation), using the rows where both values are finite.

    Runs one scan with separate aggregates per pair. Intended for a few columns with missing values.
    """
    pair_aggs = {}
    for a, b in combinations_with_replacement(columns, 2):
        pair_aggs[a, b] = pair_aggs[b, a] = _pearson(a, b)
    summaries = [
        {"column_a": F.lit(a), "column_b": F.lit(b), **pair_aggs[a, b]}
        for a, b in product(columns, repeat=2)
    ]
    return summarise_columns(df, summaries)


def _pearson(a: str, b: str) -> dict[str, Column]:
    x = F.when(F.isnotnull(finite_or_default(b)), finite_or_default(a))
    y = F.when(F.isnotnull(finite_or_default(a)), finite_or_default(b))
    # Compare min and max, as rounding error can give a constant column a non-zero variance.
    both_non_constant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    raw_corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped_corr = (
        F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_corr))
    )
    return {"n": F.count(x), "correlation": F.when(both_non_constant, clamped_corr)}


def complete_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_a, column_b, correlation) for many columns with no missing values.

    The correlation of standardised columns is the mean of their product. Grouping by the first
    column of each pair needs only one aggregate expression per column instead of one per pair.
    """
    scaled_df = Standardiser(columns).fit(df).transform(df)
    quoted_names = [quoted(name) for name in columns]
    mean_products = F.expr(
        "array(" + ", ".join(f"avg(_value * {name})" for name in quoted_names) + ")"
    )
    exploded_df = scaled_df.select(
        F.posexplode(F.array(*quoted_names)).alias("_index", "_value"), *quoted_names
    )
    matrix = dict(exploded_df.groupBy("_index").agg(mean_products).collect())
    # A constant column standardises to all zeros, so even its diagonal entry is zero.
    non_constant_indices = {index for index, row in matrix.items() if row[index] > 0}

    def get_correlation(a: int, b: int) -> float | None:
        if a not in non_constant_indices or b not in non_constant_indices:
            return None
        return 1.0 if a == b else max(-1.0, min(1.0, matrix[min(a, b)][max(a, b)]))

    pairs = product(range(len(columns)), repeat=2)
    return create_small_dataframe(
        df.sparkSession,
        [(columns[a], columns[b], get_correlation(a, b)) for a, b in pairs],
        "column_a string, column_b string, correlation double",
    )
