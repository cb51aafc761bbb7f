import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from riskspark.llm import batches, worker
from tests.llm.support import documents
from tests.support import get_physical_plan


def test_slices_cover_all_values_without_splitting_any(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    values = pa.array(["abcd", None, "abcd", "x" * 50, "", "abcd"])
    assert list(batches.iter_slices(values)) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert list(batches.iter_slices(values[:0])) == []


def test_worker_cache_is_invalidated_when_step_changes():
    instances = []
    for step in "aaba":
        with worker.running(step):
            instances.append(worker.kept("table", object))
    assert instances[0] is instances[1] and len(set(instances)) == 3


def test_computed_columns_are_evaluated_once_and_handle_invalid_utf8(spark):
    # Deliberately append an invalid UTF-8 byte.
    docs = documents(spark, ["", "ab"]).withColumn(
        "text", F.expr("text || string(X'FF')")
    )
    lengths_df = batches.with_computed_columns(
        docs,
        batches.sanitize_text(),
        lambda texts: {"n": pc.utf8_length(texts)},
        "n long",
    )
    filtered_df = lengths_df.filter("n > 1").select("doc_id", "n")
    assert filtered_df.collect() == [(1, 3)]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
