"""Numeric expressions with explicit handling of missing values, ties and boundaries."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return a SQL expression for the exact double value, including infinities."""
    return f"double('{float(value)!r}')"


def finite_or_default(name: str, default: float | None = None) -> Column:
    """Cast the named column to double, replacing null, NaN and infinities with `default`."""
    return F.expr(finite_or_default_sql(name, default))


def finite_or_default_sql(name: str, default: float | None = None) -> str:
    value = f"double({quoted(name)})"
    default_sql = "NULL" if default is None else double_literal(default)
    return f"IF(abs({value}) < double('inf'), {value}, {default_sql})"


def logistic(intercept: str, terms: Iterable[tuple[str, str]]) -> Column:
    """Compute 1 / (1 + exp(-z)) for z = intercept + sum(weight * value), from SQL expressions."""
    log_odds = " + ".join(
        [intercept, *[f"{weight} * {value}" for weight, value in terms]]
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def round_cents(value: Column) -> Column:
    """Round to two decimals by applying half-even rounding to 100 * value.

    0.125 gives 0.12 and 1.015 gives 1.01, whereas `round` gives 0.13 and `bround` gives 1.02.
    """
    return F.rint(value * 100) / 100


def log_one_plus(value: Column) -> Column:
    """Compute ln(1 + value), with -inf at -1 (where `log1p` returns null) and null below -1."""
    return F.when(value == -1, -math.inf).otherwise(F.log1p(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def assign_band(value: Column, bands: Iterable[tuple[float, str]]) -> Column:
    """Return the name of the first (limit, name) band with value < limit; nulls propagate."""
    return F.coalesce(*[F.when(value < limit, name) for limit, name in bands])


def bin_index(
    name: str, edges: Sequence[float], *, edge_goes_up: bool = True
) -> Column:
    """Return the column's zero-based bin index given ascending inner `edges`; nulls propagate.

    Uses a binary search with comparisons only, so rounding cannot move a value across a bin edge.
    """
    value = quoted(name)
    comparison_op = "<" if edge_goes_up else "<="

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{value} {comparison_op} {double_literal(edges[mid])}"
        return f"IF({condition}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(f"IF({value} IS NULL, NULL, {build_search_sql(0, len(edges))})")


def corrected_skewness(value: Column) -> Column:
    """Aggregate to bias-corrected skewness; null for fewer than three values, 0 if constant."""
    n = F.count(value).cast("double")
    return (
        F.when(n < 3, None)
        .when(F.min(value) == F.max(value), 0.0)
        .otherwise(F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2))
    )
