"""Read and write CSV with a header and any schema, using the export rules to parse values."""

from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DatetimeType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from riskspark.functions import parsing
from riskspark.functions.numbers import finite_or_default, quoted
from riskspark.operators.frames import summarise_columns
from riskspark.sources.csv_exports import NULL_TEXTS

# Corrupt record column: the raw text of a record whose field count differs from the header's.
RAW_RECORD = "_raw_record"
# Multiline CSV files are not splittable (one task per file), so exports are capped at this size.
MAX_FILE_BYTES = 128 * 2**20
# Maximum size of a quoted number, date or timestamp plus its delimiter, excluding the time zone.
_FIXED_FIELD_BYTES = 48


class ColumnProfile(NamedTuple):
    """Inferred type and statistics of a string column, computed over all its values.

    `inferred_type` is the narrowest of empty, integer, float and text that fits every value.
    Timestamp columns are reported as text and have a `busiest_hour` (the earliest hour on ties).
    Other text columns have `n_chars`.
    """

    column_name: str
    inferred_type: str
    n_rows: int
    n_missing: int
    n_chars: int | None
    busiest_hour: int | None
    fits_long: bool


def read_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV into nullable string columns named by the header, plus `RAW_RECORD`.

    With `multi_line`, quoted fields may contain line breaks, and each file is read by one task.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "recursiveFileLookup": True,
    }
    names = spark.read.options(**options).csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, RAW_RECORD]]
    )
    raw_df = spark.read.options(**options).csv(
        path, schema, enforceSchema=False, columnNameOfCorruptRecord=RAW_RECORD
    )
    columns = {name: F.col(quoted(name)) for name in names}
    return raw_df.withColumns(
        {n: F.when(~c.isin(*NULL_TEXTS), c) for n, c in columns.items()}
    )


def profile_columns(df: DataFrame) -> list[ColumnProfile]:
    """Profile every column of an all-string DataFrame in a single scan."""

    def build_aggregates(name: str) -> dict[str, Column]:
        col = F.col(quoted(name))

        def all_match(condition: Column) -> Column:
            return F.count_if(condition) == F.count(col)

        timestamp = parsing.parse_wall_clock(col)
        inferred_type = (
            F.when(F.count(col) == 0, "empty")
            .when(all_match(col.rlike(parsing.INTEGER)), "integer")
            .when(all_match(col.rlike(parsing.DECIMAL_NUMBER)), "float")
            .otherwise("text")
        )
        is_timestamp = all_match(timestamp.isNotNull())
        return {
            "column_name": F.lit(name),
            "inferred_type": inferred_type,
            "n_rows": F.count("*"),
            "n_missing": F.count_if(col.isNull()),
            "n_chars": F.when(
                (inferred_type == "text") & ~is_timestamp, F.sum(F.length(col))
            ),
            "busiest_hour": F.when(
                is_timestamp, F.mode(F.hour(timestamp), deterministic=True)
            ),
            "fits_long": all_match(F.length(col) <= 18),
        }

    summary_df = summarise_columns(df, list(map(build_aggregates, df.columns)))
    return [ColumnProfile(*row) for row in summary_df.collect()]


def with_inferred_types(df: DataFrame, profiles: list[ColumnProfile]) -> DataFrame:
    """Cast numeric columns and parse timestamps as wall-clock time, dropping the time zone."""

    def cast_column(profile: ColumnProfile) -> Column:
        col = F.col(quoted(profile.column_name))
        if profile.inferred_type == "integer" and profile.fits_long:
            return col.cast("bigint")
        if profile.inferred_type in ("integer", "float"):
            return col.cast("double")
        return col if profile.busiest_hour is None else parsing.parse_wall_clock(col)

    return df.select(
        *[cast_column(profile).alias(profile.column_name) for profile in profiles]
    )


def export_csv(
    df: DataFrame, output_dir: str, zone: str = "", max_file_bytes: int = MAX_FILE_BYTES
) -> str:
    """Write a DataFrame in the merchant export format to `output_dir`, which must not exist.

    Timestamps are suffixed with `zone`. To mimic different source systems, nulls and non-finite
    numbers are written as one of the `NULL_TEXTS` markers, chosen by row hash.

    The records in a file total at most `max_file_bytes`, unless it holds a single record. Spark
    limits files by record count, so records of very different sizes go to separate files.
    """
    row_hash = F.hash(*map(quoted, df.columns))
    null_marker = F.get(
        F.lit(list(NULL_TEXTS)), F.pmod(row_hash, F.lit(len(NULL_TEXTS)))
    )

    def format_field(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, TimestampNTZType | TimestampType):
            return F.concat(
                F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(zone)
            )
        if isinstance(field.dataType, DoubleType | FloatType):
            return finite_or_default(field.name).cast("string")
        return value.cast("string")

    def estimate_max_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, NumericType | DatetimeType):
            return F.lit(_FIXED_FIELD_BYTES + len(zone.encode()))
        # Any character may be a quote, which escaping doubles. A null marker takes up to 4 bytes.
        return (
            2 * F.coalesce(F.octet_length(format_field(field)), F.lit(2)).cast("long")
            + 3
        )

    # Sum in batches to avoid a deeply nested expression on wide tables.
    record_bytes = sum(map(sum, batched(map(estimate_max_bytes, df.schema), 32)))
    # Size buckets: up to 4 KB, 64 KB, 1 MB and so on.
    size_bucket = F.greatest(F.ceil(F.log2(record_bytes) / 4), F.lit(3))
    max_sizes = dict(df.groupBy(size_bucket).agg(F.max(record_bytes)).collect()) or {
        0: 1
    }

    string_cols = [
        F.coalesce(format_field(f), null_marker).alias(f.name) for f in df.schema
    ]
    trim_options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for index, (bucket, max_record_bytes) in enumerate(max_sizes.items()):
        bucket_df = df.filter(size_bucket == bucket) if len(max_sizes) > 1 else df
        writer = bucket_df.select(*string_cols).write.mode(
            "append" if index else "error"
        )
        writer = writer.option(
            "maxRecordsPerFile", max(max_file_bytes // max_record_bytes, 1)
        )
        writer.csv(
            output_dir,
            header=True,
            quoteAll=True,
            escape='"',
            emptyValue="",
            **trim_options
        )
    return output_dir
