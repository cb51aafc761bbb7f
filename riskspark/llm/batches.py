"""Helpers for running NumPy and Arrow code on executors in batches of a few megabytes."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskspark.llm import worker
from riskspark.llm.tables import other_columns
from riskspark.sources import files

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]

_contexts_with_library = weakref.WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python can read it."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Mapping],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `input_col`.

    Only `input_col` is serialised to Python. Existing columns with the same names are replaced.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))
    step_id = uuid.uuid4().hex
    distribute_package(df.sparkSession)

    @F.arrow_udf(struct)
    def compute_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with worker.running(step_id):
            for columns in (
                compute(values[chunk])
                for values in arrays
                for chunk in iter_slices(values)
            ):
                children = [
                    _to_arrow_array(columns[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(children, fields=fields)

    # Wrap the UDF in a generator so filters on the new columns don't make Spark evaluate it twice.
    return df.select(
        *other_columns(df, struct.names), F.inline(F.array(compute_udf(input_col)))
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterator[Mapping]], schema: str
) -> DataFrame:
    """Map each partition to any number of rows; `transform` yields columns keyed by name."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    step_id = uuid.uuid4().hex
    distribute_package(df.sparkSession)

    def map_partition(batches: Batches) -> Batches:
        with worker.running(step_id):
            for columns in transform(batches):
                arrays = [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, struct)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices of about `SLICE_BYTES` over texts or lists, never splitting a value."""
    if pa.types.is_list(values.type):
        byte_sizes = 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        byte_sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = np.cumsum(byte_sizes, dtype=np.int64) // SLICE_BYTES
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(package), package)
    path = files.join(
        files.new_run_dir(spark, "library"), f"{package}-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(context)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, name: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
