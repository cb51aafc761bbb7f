"""Exact quantiles without sorting or collecting the values.

Spark's `percentile` and `median` hold every distinct value in one task. Here each pass is a plain
aggregation into a bounded number of buckets. The counts identify the bucket that contains a target
position, and the next pass splits only that bucket. Two or three passes are typical, and since a
double has 53 bits of precision, six are enough for any data.
"""

import math
from bisect import bisect_right
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import finite_or_default
from riskspark.operators.frames import create_small_dataframe

Name = TypeVar("Name", bound=Hashable)

QUARTILES = (0.25, 0.5, 0.75)
FAN_OUT = 4096

# The first pass uses log-scale buckets, each 3% wide. No double has a logarithm below -745.
_FIRST_BUCKET = "IF(value = 0, 0, signum(value) * rint((ln(abs(value)) + 746) * 32))"


class _Bucket(NamedTuple):
    """The range [`start`, `stop`) of sorted positions in a series, with its min and max values."""

    series: int
    start: int
    stop: int
    low: float
    high: float


# Quantiles by column and probability.
ColumnQuantiles = Mapping[str, Mapping[float, float | None]]


def compute_column_quantiles(
    table: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> ColumnQuantiles:
    """Compute exact quantiles of each column's finite values, for reuse across summaries."""
    quantiles = compute_exact_quantiles(
        table, {name: finite_or_default(name) for name in columns}, probabilities
    )
    return {
        name: dict(zip(probabilities, values)) for name, values in quantiles.items()
    }


def compute_exact_quantiles(
    table: DataFrame, series: Mapping[Name, Column], probabilities: Sequence[float]
) -> dict[Name, list[float | None]]:
    """Compute exact quantiles of several numeric expressions in shared passes over `table`.

    Quantile q lies at position q * (n - 1) of the sorted values and is interpolated linearly. Nulls
    and NaNs are ignored, infinities are included, and an empty series gives None for each quantile.
    """
    if not series:
        return {}
    stacked = F.posexplode(F.array(*series.values()).cast("array<double>"))
    values = table.select(stacked.alias("series", "value")).filter(
        "value <= double('inf')"
    )
    first_pass = values.selectExpr("*", "0L AS start", f"{_FIRST_BUCKET} AS bucket")
    buckets = _count_buckets(first_pass)

    sizes = {bucket.series: bucket.stop for bucket in buckets}
    positions = {
        index: [Fraction(str(q)) * (size - 1) for q in probabilities]
        for index, size in sizes.items()
    }
    targets = {
        (index, round_fn(position))
        for index in positions
        for position in positions[index]
        for round_fn in (math.floor, math.ceil)
    }
    resolved = _find_values_at_positions(values, buckets, targets)

    def interpolate_quantiles(index: int) -> list[float | None]:
        if index not in positions:
            return [None] * len(probabilities)
        return [
            _interpolate(
                resolved[index, math.floor(pos)],
                resolved[index, math.ceil(pos)],
                pos - int(pos),
            )
            for pos in positions[index]
        ]

    return {name: interpolate_quantiles(index) for index, name in enumerate(series)}


def estimate_quantiles(
    table: DataFrame,
    series: Mapping[Name, Column],
    probabilities: Sequence[float],
    rank_error: float,
) -> dict[Name, list[float | None]]:
    """Approximate `compute_exact_quantiles` in one pass, within a normalised `rank_error`."""
    sketches = [
        quantile_sketch(value, probabilities, rank_error) for value in series.values()
    ]
    estimates = table.agg(*sketches).first() if sketches else ()
    return {
        name: values or [None] * len(probabilities)
        for name, values in zip(series, estimates)
    }


def quantile_sketch(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that estimates the quantiles of a double column with a KLL sketch.

    The result is an array, or null if there are no values. A sketch of size k has a rank error
    below 3 / k with 99% confidence; k is set to five times the size that bound requires.
    """
    sketch = F.kll_sketch_agg_double(value, math.ceil(15 / rank_error))
    ranks = F.lit([float(q) for q in probabilities])
    return F.when(F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))


def _find_values_at_positions(
    values: DataFrame, buckets: list[_Bucket], targets: set[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    """Find the value at each (series, position), splitting buckets until it is a bucket bound."""
    resolved = {}
    while True:
        buckets_to_split = set()
        for series, position in targets - resolved.keys():
            bucket = buckets[bisect_right(buckets, (series, position, math.inf)) - 1]
            if position == bucket.start or bucket.low == bucket.high:
                resolved[series, position] = bucket.low
            elif position == bucket.stop - 1:
                resolved[series, position] = bucket.high
            else:
                buckets_to_split.add(bucket)
        if not buckets_to_split:
            return resolved
        buckets = _split_buckets(values, buckets_to_split)


def _split_buckets(values: DataFrame, buckets: Iterable[_Bucket]) -> list[_Bucket]:
    """Split each bucket into equal-width sub-buckets, or by distinct value if it is small.

    `buckets` contains at most one bucket per target position.
    """
    schema = "series int, start bigint, stop bigint, low double, high double"
    bounds = F.broadcast(create_small_dataframe(values.sparkSession, buckets, schema))
    bucket_sql = f"rint((value - low) / (high - low) * {FAN_OUT})"
    in_range_df = values.join(bounds, "series").filter("value BETWEEN low AND high")
    return _count_buckets(
        in_range_df.selectExpr(
            "*", f"IF(stop - start <= {FAN_OUT}, value, {bucket_sql}) AS bucket"
        )
    )


def _count_buckets(values: DataFrame) -> list[_Bucket]:
    """Count values per `bucket` and assign consecutive positions from its parent's `start`."""
    counts = values.groupBy("series", "start", "bucket").agg(
        F.count("value"), F.min("value"), F.max("value")
    )
    buckets, offsets = [], {}
    for series, range_start, _, size, low, high in sorted(counts.collect()):
        start = offsets.get((series, range_start), range_start)
        offsets[series, range_start] = start + size
        buckets.append(_Bucket(series, start, start + size, low, high))
    return buckets


def _interpolate(lower: float, upper: float, weight: Fraction) -> float:
    if lower == upper:
        return lower
    if math.isinf(lower) or math.isinf(upper):
        return lower + upper
    return float(Fraction(lower) * (1 - weight) + Fraction(upper) * weight)
