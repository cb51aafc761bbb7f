"""Equal-frequency binning of numeric columns, so they can be weighted like categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskspark.functions.numbers import bin_index, finite_or_default
from riskspark.operators.quantiles import QUARTILES, compute_exact_quantiles
from riskspark.operators.stages import FittedStage, Learner


@dataclass(eq=False)
class QuantileBinner(Learner):
    """Fits bin edges at the exact quantiles `cuts` of each column's finite values."""

    columns: Sequence[str]
    cuts: Sequence[float] = QUARTILES

    def _fit(self, dataset: DataFrame) -> "QuantileBins":
        quantiles = compute_exact_quantiles(
            dataset, {name: finite_or_default(name) for name in self.columns}, self.cuts
        )
        return QuantileBins(
            {name: [] if None in edges else edges for name, edges in quantiles.items()}
        )


@dataclass(eq=False)
class QuantileBins(FittedStage):
    """Maps finite values to a bin index (the number of edges strictly below), and others to null."""

    edges: dict[str, list[float]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        finite_df = dataset.withColumns(
            {name: finite_or_default(name) for name in self.edges}
        )
        return finite_df.withColumns(
            {
                name: bin_index(name, self.edges[name], edge_goes_up=False)
                for name in self.edges
            }
        )
