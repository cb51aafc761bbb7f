import pandas as pd
import pyarrow.parquet as pq
from pytest import approx

from riskspark.jobs.profile import profile_any_csv
from riskspark.operators.frames import create_small_dataframe
from riskspark.sources.any_csv import RAW_RECORD, export_csv, read_records

# The last record is deliberately truncated.
EXPORT_CSV = '''Amount,Shop.No,When,Note,Unused
1.5,7,2023-05-01T23:00:00+03:00,"two
lines",
null,NA,2023-05-01 23:59:59.5,NaN,""
-2e1,-9,2023-05-02T04:00:00Z," é""x""",NA
,12345678901234567890,NaN,Null,null
3,1
'''


def test_schema_inference_and_profiling_use_all_values(spark, tmp_path):
    (tmp_path / "any.csv").write_text(EXPORT_CSV)
    profile_df = profile_any_csv(
        spark, str(tmp_path / "any.csv"), str(tmp_path), multi_line=True
    )
    columns = (
        "inferred_type n_rows n_missing min_value p50 n_chars busiest_hour".split()
    )
    assert profile_df.orderBy("ordinal").select("column_name", *columns).collect() == [
        ("Amount", "float", 4, 2, -20, -9.25, None, None),
        ("Shop.No", "integer", 4, 1, -9, 7, None, None),
        ("When", "text", 4, 1, None, None, None, 23),
        ("Note", "text", 4, 1, None, None, 18, None),
        ("Unused", "empty", 4, 4, None, None, None, None),
    ]
    (rejected,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert rejected.record.strip() == "3,1"


def test_special_characters_round_trip_through_csv(spark, folder):
    texts = [
        " a ",
        'say "hi"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "back\\",
        '\\"',
        "#x",
        '""',
    ]
    df = create_small_dataframe(
        spark, list(zip(texts, texts)), "a string, b string"
    ).coalesce(1)
    actual_df = read_records(spark, export_csv(df, f"{folder}/out"), multi_line=True)
    assert actual_df.drop(RAW_RECORD).collect() == df.collect()


def test_export_limits_file_size_and_isolates_oversized_record(spark, tmp_path):
    note = """repeat('é"\\n', CASE WHEN id = 0 THEN 30000 WHEN id < 40 THEN 2000 ELSE 9 END)"""
    df = spark.range(0, 9000, 1, 1).selectExpr("string(id)", f"{note} AS note")
    exported = export_csv(df, str(tmp_path / "out"), max_file_bytes=100_000)
    *sizes, largest_size = sorted(
        path.stat().st_size for path in (tmp_path / "out").glob("*.csv")
    )
    header_size = len('"id","note"\n')
    assert max(sizes) <= header_size + 100_000 and len(sizes) < 20
    assert largest_size == header_size + len('"0",""\n') + 5 * 30_000
    actual_df = read_records(spark, exported, multi_line=True).drop(RAW_RECORD)
    assert sorted(actual_df.collect()) == sorted(df.collect())


def test_empty_dataframe_is_exported_with_header(spark, folder):
    exported = export_csv(
        create_small_dataframe(spark, [], "a string, b double"), f"{folder}/out"
    )
    actual_df = read_records(spark, exported, multi_line=True).drop(RAW_RECORD)
    assert (actual_df.columns, actual_df.collect()) == (["a", "b"], [])
