"""One-hot encoding, and a feature matrix of scaled numeric columns followed by encoded categories.

The vocabulary is stored as a DataFrame and applied with joins. MLlib's `StringIndexer` would
collect it on the driver, which does not scale to high-cardinality columns such as employer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import feature as mllib
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.numbers import quoted
from riskspark.operators.cleaning import (
    MedianImputer,
    MedianImputerModel,
    Standardiser,
    StandardiserModel,
)
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.operators.lookups import join_lookup, estimate_lookup_bytes
from riskspark.operators.running import with_running_totals
from riskspark.operators.stages import FittedStage, Learner

# Placeholder category for nulls; indistinguishable from the same literal string in the data.
MISSING_CATEGORY = "missing"


def _category_or_missing(name: str) -> Column:
    return F.expr(f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')")


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Assigns each category a vector index (slot), ordered by column and then by code point."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "OneHotModel":
        columns = list(self.columns)
        categories = F.array(*map(_category_or_missing, columns)).cast("array<string>")
        vocab_df = dataset.select(
            F.posexplode(categories).alias("position", "category")
        ).distinct()
        indexed_df = with_running_totals(
            vocab_df.selectExpr("*", "1 AS n"), [], vocab_df.columns, ["n"]
        )
        slots = checkpoint_to_shared_dir(
            indexed_df.select(
                F.expr("int(running_n - 1) AS slot"),
                F.get(F.lit(columns).cast("array<string>"), "position").alias(
                    "feature"
                ),
                "category",
            )
        )
        sizes_df = slots.groupBy("feature").agg(
            F.array(F.count("*"), estimate_lookup_bytes("category"))
        )
        sizes = dict.fromkeys(columns, (0, 0)) | dict(sizes_df.collect())
        return OneHotModel(
            slots.withColumn("slot_name", F.concat_ws("=", "feature", "category")),
            widths={name: width for name, (width, _) in sizes.items()},
            n_bytes={name: n_bytes for name, (_, n_bytes) in sizes.items()},
        )


@dataclass(eq=False)
class OneHotModel(FittedStage):
    """Fills null categories, adds `<column>_slot` per column and lists the active slots in `ones`.

    An unseen category gets a null slot and is omitted from `ones`.
    """

    slots: DataFrame
    widths: dict[str, int]
    n_bytes: dict[str, int]

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumns(
            {name: _category_or_missing(name) for name in self.widths}
        )
        for name in self.widths:
            lookup_df = self.slots.filter(F.col("feature") == name)
            lookup_df = lookup_df.select(
                "category", F.col("slot").alias(f"{name}_slot")
            )
            df = join_lookup(df, name, lookup_df, "category", self.n_bytes[name])
        slots = F.array(*[quoted(f"{name}_slot") for name in self.widths]).cast(
            "array<int>"
        )
        return df.withColumn("ones", F.array_compact(slots))


@dataclass(eq=False)
class Preprocessor(Learner):
    """Fits an imputer and scaler on `numeric` columns and a one-hot encoder on `categorical`."""

    numeric: Sequence[str]
    categorical: Sequence[str]

    def _fit(self, dataset: DataFrame) -> "PreprocessorModel":
        imputer = MedianImputer(self.numeric).fit(dataset)
        scaler = Standardiser(self.numeric).fit(imputer.transform(dataset))
        return PreprocessorModel(
            imputer, scaler, OneHotEncoder(self.categorical).fit(dataset)
        )


@dataclass(eq=False)
class PreprocessorModel(FittedStage):
    """Assembles the preprocessed columns into the MLlib vector column `features`."""

    imputer: MedianImputerModel
    scaler: StandardiserModel
    encoder: OneHotModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = self._prepare(dataset)
        slot_offset = 0
        vector_cols = []
        for name, width in self.encoder.widths.items():
            # Unseen values map to an extra last index, which MLlib drops. Setting the cardinality
            # in the column metadata saves MLlib a scan to compute it.
            index = F.coalesce(F.col(f"{name}_slot") - slot_offset, F.lit(width))
            metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
            df = df.withColumn("_index", index).withMetadata("_index", metadata)
            mllib_encoder = mllib.OneHotEncoder(
                inputCol="_index", outputCol=f"{name}_block"
            )
            df = mllib_encoder.fit(df).transform(df).drop("_index", f"{name}_slot")
            vector_cols.append(f"{name}_block")
            slot_offset += width
        input_cols = [*self.imputer.medians, *vector_cols]
        assembler = mllib.VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(df).drop("ones", *vector_cols)

    def entries(self, dataset: DataFrame, key_col: str) -> DataFrame:
        """Return the feature matrix in long format: (key, slot, slot_name, slot_value).

        Scales to any number of slots. Numeric slots are always included, and categorical slots
        only where the value is 1.
        """
        numeric_cols = list(self.imputer.medians)
        cells = [
            F.struct(F.lit(slot), F.lit(name), quoted(name))
            for slot, name in enumerate(numeric_cols)
        ]
        for name in self.encoder.widths:
            slot = F.col(quoted(f"{name}_slot")) + len(numeric_cols)
            cells.append(
                F.struct(slot, F.concat(F.lit(f"{name}="), quoted(name)), F.lit(1.0))
            )
        cell_schema = "struct<slot: int, slot_name: string, slot_value: double>"
        exploded = F.inline(F.array(*[cell.cast(cell_schema) for cell in cells]))
        return (
            self._prepare(dataset).select(key_col, exploded).filter("slot IS NOT NULL")
        )

    def _prepare(self, dataset: DataFrame) -> DataFrame:
        return self.encoder.transform(
            self.scaler.transform(self.imputer.transform(dataset))
        )
