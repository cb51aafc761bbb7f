"""Base classes for dataclass `pyspark.ml` stages that can be chained and saved with MLlib stages."""

import json
from dataclasses import fields

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskspark.sources import files


class Learner(Estimator):
    """An estimator whose parameters are its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model, MLReadable, MLWritable):
    """A model whose state is its dataclass fields.

    Plain values are saved as JSON, nested stages as subdirectories and DataFrames as Parquet, so
    state that grows with the data stays distributed. Nothing is pickled.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_class = type(self.stage)
        values, tables, stages = {}, [], []
        for field in fields(self.stage):
            value = getattr(self.stage, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(files.join(path, field.name))
                tables.append(field.name)
            elif isinstance(value, MLWritable):
                value.save(files.join(path, field.name))
                stages.append(field.name)
            else:
                values[field.name] = value
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "uid": self.stage.uid,
            "values": values,
            "tables": tables,
            "stages": stages,
        }
        # Write the metadata last so that its presence marks a complete save.
        metadata_path = files.join(path, "metadata", "part-00000")
        files.write_text(self.sparkSession, metadata_path, json.dumps(metadata))


class _StageReader(MLReader):
    def __init__(self, kind: type[FittedStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FittedStage:
        spark = self.sparkSession
        expected_class_name = f"{self.kind.__module__}.{self.kind.__name__}"
        metadata = DefaultParamsReader.loadMetadata(path, spark, expected_class_name)
        state = metadata["values"]
        for name in metadata["tables"]:
            state[name] = spark.read.parquet(files.join(path, name))
        for name in metadata["stages"]:
            state[name] = DefaultParamsReader.loadParamsInstance(
                files.join(path, name), spark
            )
        return self.kind(**state)
