from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from riskspark.operators.cleaning import MedianImputerModel
from riskspark.operators.frames import create_small_dataframe
from riskspark.session import run_concurrently, configured
from riskspark.sources import files
from riskspark.sources.keyed_table import KeyedTable
from riskspark.sources.outputs import (
    append_run_history,
    overwrite_partitions,
    save_model,
    write_table,
)

SCHEMA = "key string, value int"


def test_upserts_keep_latest_row_per_key_across_compaction(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ["key"], compact_every=3)
    expected = {}
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()
    for i in range(7):
        updates = {"always": i, None: -i, f"only in {i}": None}
        table.upsert(
            create_small_dataframe(spark, updates.items(), SCHEMA), f"change {i}"
        )
        expected |= updates
        assert dict(table.read().collect()) == expected
    reopened_df = KeyedTable(spark, folder, SCHEMA, ["key"]).read()
    assert reopened_df.count() == len(expected)
    assert (
        max(Counter(path.split("/")[-2] for path in reopened_df.inputFiles()).values())
        <= 3
    )


def test_single_key_read_and_compaction_touch_only_its_bucket(spark, folder):
    table = KeyedTable(spark, folder, SCHEMA, ["key"], compact_every=1, buckets=5)
    table.upsert(
        create_small_dataframe(spark, [(str(n), n) for n in range(100)], SCHEMA), "all"
    )
    initial_files = set(table.read().inputFiles())
    update_df = create_small_dataframe(spark, [("7", -1)], SCHEMA)
    bucket_files = set(table.read(only=update_df).inputFiles())
    assert (len(initial_files), len(bucket_files)) == (5, 1)
    table.upsert(update_df, "one")
    reopened = KeyedTable(spark, folder, SCHEMA, ["key"])
    assert initial_files - set(reopened.read().inputFiles()) == bucket_files
    assert (
        reopened.read(only=update_df).collect() == [("7", -1)]
        and reopened.read().count() == 100
    )


def test_uncommitted_files_are_not_read(spark, folder, monkeypatch):
    table = KeyedTable(spark, folder, SCHEMA, ["key"])
    table.upsert(create_small_dataframe(spark, [("a", 1)], SCHEMA), "first")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "write_text", None)
        table.upsert(
            create_small_dataframe(spark, [("a", 2), ("b", 2)], SCHEMA), "second"
        )
    reopened = KeyedTable(spark, folder, SCHEMA, ["key"])
    assert reopened.read().collect() == [("a", 1)]
    reopened.upsert(create_small_dataframe(spark, [("a", 3)], SCHEMA), "second")
    assert reopened.read().collect() == [("a", 3)]


def test_rerun_appends_history_and_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for run_index in range(2):
        df = spark.range(1).select(F.lit(run_index).alias("n"))
        assert append_run_history(df, str(tmp_path)).collect() == [(run_index,)]
        assert write_table(df, str(tmp_path), "latest").collect() == [(run_index,)]
    history_df = spark.read.parquet(str(tmp_path / "run_history")).orderBy("run_id")
    assert [row.n for row in history_df.collect()] == [0, 1]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_failed_rerun_preserves_previous_outputs(spark, folder, monkeypatch):
    valid_df = spark.range(1).selectExpr("id", "7 AS day")
    failing_df = valid_df.withColumn("id", F.raise_error("disk full").cast("bigint"))
    write_table(valid_df, folder, "table")
    overwrite_partitions(valid_df, folder, "days", "day")
    model_path = save_model(MedianImputerModel({"x": 1.0}), folder, "model")

    with pytest.raises(Exception, match="disk full"):
        write_table(failing_df, folder, "table")
    with pytest.raises(Exception, match="disk full"):
        overwrite_partitions(failing_df, folder, "days", "day")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "write_text", None)
        save_model(MedianImputerModel({"x": 2.0}), folder, "model")

    for name in ("table", "days"):
        assert spark.read.parquet(f"{folder}/{name}").collect() == [(0, 7)]
    assert MedianImputerModel.load(model_path).medians == {"x": 1.0}


def test_unmanaged_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "decisions").mkdir()
    (tmp_path / "decisions" / "minutes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path), "decisions")
    assert (tmp_path / "decisions" / "minutes.txt").read_text() == "kept"


def _mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_dir(_mock_cluster_session({}))
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert files.new_run_dir(session, "job").startswith("hdfs:///shared/")
    assert session.sparkContext.chosen == ["hdfs:///shared"]


def test_local_mode_reuses_shared_dir():
    context = Mock(master="local[2]", **{"getCheckpointDir.return_value": None})
    session = SimpleNamespace(sparkContext=context, conf={})
    shared_dir = files.get_shared_dir(session)
    context.getCheckpointDir.return_value = f"{shared_dir}/a-subfolder-of-sparks"
    assert files.get_shared_dir(session) == shared_dir


def test_session_config_is_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with configured(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
