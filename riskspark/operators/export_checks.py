"""Data quality checks for CSV exports stored as (file_name, line_no, line_text) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.parsing import DECIMAL_NUMBER, INTEGER
from riskspark.operators.frames import with_columns_evaluated_once
from riskspark.sources import csv_exports
from riskspark.sources.csv_exports import REASONS, RECORD_COLUMNS, STANDARD_HEADER

# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
INFERRED_TYPES = ("empty", "integer", "float", "text")


def get_accepted_records(
    lines_df: DataFrame, header: str = STANDARD_HEADER
) -> DataFrame:
    """Return (file_name, line_no) and the typed fields for every line that passes validation."""
    parsed_df = csv_exports.parse_lines(lines_df.filter("line_no <> 1"), header)
    return parsed_df.filter("reason IS NULL").select(
        "file_name", "line_no", *RECORD_COLUMNS
    )


def preview_records(
    lines_df: DataFrame, n_records: int = 5, header: str = STANDARD_HEADER
) -> DataFrame:
    """Return the first `n_records` accepted records in file order."""
    return (
        get_accepted_records(lines_df, header)
        .orderBy("file_name", "line_no")
        .limit(n_records)
    )


def audit_load(lines_df: DataFrame, header: str = STANDARD_HEADER) -> DataFrame:
    """Count each file's accepted lines and its rejected lines by reason, excluding the header."""
    conditions = {
        "n_lines": "true",
        **{f"n_{reason}": f"reason = '{reason}'" for reason in REASONS},
        "n_accepted": "reason IS NULL",
    }
    count_exprs = [
        F.expr(f"count_if(line_no <> 1 AND {sql}) AS {name}")
        for name, sql in conditions.items()
    ]
    return (
        csv_exports.parse_lines(lines_df, header).groupBy("file_name").agg(*count_exprs)
    )


def infer_field_types(lines_df: DataFrame, header: str = STANDARD_HEADER) -> DataFrame:
    """Infer the narrowest type per file and field, skipping lines with the wrong field count."""
    field_names = csv_exports.field_names(header)
    fields = csv_exports.split_fields(F.col("line_text"))
    values_df = (
        with_columns_evaluated_once(lines_df.filter("line_no <> 1"), fields=fields)
        .filter(F.size("fields") == len(field_names))
        .select("file_name", F.posexplode("fields").alias("position", "field"))
        .withColumn("text", csv_exports.field_text("field"))
    )
    text = F.col("text")
    type_index = (
        F.when(F.isnull(text), INFERRED_TYPES.index("empty"))
        .when(~text.rlike(DECIMAL_NUMBER), INFERRED_TYPES.index("text"))
        .when(text.rlike(INTEGER), INFERRED_TYPES.index("integer"))
        .otherwise(INFERRED_TYPES.index("float"))
    )
    summary_df = values_df.groupBy("file_name", "position").agg(
        F.get(F.lit(field_names), "position").alias("column_name"),
        F.get(F.lit(list(INFERRED_TYPES)), F.max(type_index)).alias("inferred_type"),
        F.count(text).alias("n_values"),
        F.count_if(F.isnull(text)).alias("n_null"),
    )
    return summary_df.drop("position")
