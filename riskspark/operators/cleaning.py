"""Estimators for imputing and standardising numeric columns.

MLlib's built-in stages give different results: its imputer approximates the median and keeps
infinities, and its scaler divides by the sample standard deviation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import double_literal, finite_or_default, quoted
from riskspark.operators.frames import summarise_columns
from riskspark.operators.quantiles import estimate_quantiles, compute_exact_quantiles
from riskspark.operators.stages import FittedStage, Learner


@dataclass(eq=False)
class MedianImputer(Learner):
    """Computes the median of each column's finite values, or 0 if there are none.

    Medians are exact by default. Set `rank_error` to approximate them in a single scan.
    """

    columns: Sequence[str]
    rank_error: float | None = None

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        finite_cols = {name: finite_or_default(name) for name in self.columns}
        if self.rank_error is None:
            quantiles = compute_exact_quantiles(dataset, finite_cols, [0.5])
        else:
            quantiles = estimate_quantiles(dataset, finite_cols, [0.5], self.rank_error)
        return MedianImputerModel(
            {name: median or 0.0 for name, (median,) in quantiles.items()}
        )


@dataclass(eq=False)
class MedianImputerModel(FittedStage):
    """Imputes columns in place, producing finite doubles. `medians` preserves column order."""

    medians: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: finite_or_default(name, median)
                for name, median in self.medians.items()
            }
        )

    def fill_report(self, dataset: DataFrame) -> DataFrame:
        """Summarise the imputation of `dataset` as (feature, n_finite, n_filled, fill_value)."""
        summaries = [
            {
                "feature": F.lit(name),
                "n_finite": F.count(finite_or_default(name)),
                "n_filled": F.count_if(F.isnull(finite_or_default(name))),
                "fill_value": F.lit(median),
            }
            for name, median in self.medians.items()
        ]
        return summarise_columns(dataset, summaries)


@dataclass(eq=False)
class Standardiser(Learner):
    """Computes the mean and population stddev of finite columns; constant ones are only centred."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "StandardiserModel":
        stat_exprs = [
            f"array(min({name}), max({name}), avg({name}), stddev_pop({name}))"
            for name in map(quoted, self.columns)
        ]
        column_stats = dataset.selectExpr(*stat_exprs).first() if stat_exprs else ()
        means, scales = {}, {}
        for name, (min_value, max_value, mean, stddev) in zip(
            self.columns, column_stats
        ):
            # Compare min and max, as rounding error can give a constant column a non-zero stddev.
            means[name], scales[name] = (
                (min_value or 0.0, 1.0) if min_value == max_value else (mean, stddev)
            )
        return StandardiserModel(means, scales)


@dataclass(eq=False)
class StandardiserModel(FittedStage):
    """Centres and scales columns in place."""

    means: dict[str, float]
    scales: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_scaling_sql(name: str) -> str:
            mean = double_literal(self.means[name])
            scale = double_literal(self.scales[name])
            return f"({quoted(name)} - {mean}) / {scale}"

        return dataset.withColumns(
            {name: F.expr(build_scaling_sql(name)) for name in self.means}
        )
