import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm import queries
from riskspark.llm.sharding import permute_index, shuffle_into_shards
from riskspark.session import configured
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import get_physical_plan


def test_permute_index_is_bijective(spark):
    sizes = [1, 2, 3, 5, 10, 17, 64, 101, 993]
    permuted_dfs = [
        spark.range(0, n, 1, 1).select(F.lit(n), permute_index(F.col("id"), n, 7))
        for n in sizes
    ]
    actual = reduce(DataFrame.union, permuted_dfs).collect()
    assert sorted(map(tuple, actual)) == [
        (n, index) for n in sizes for index in range(n)
    ]


def test_permutes_large_range_without_overflow(spark):
    size = 10**12 + 1
    actual = (
        spark.range(size - 2000, size)
        .select(permute_index(F.col("id"), size, 2**40))
        .collect()
    )
    indices = {index for (index,) in actual}
    assert (
        len(indices) == 2000 and 0 <= min(indices) < size // 100 < max(indices) < size
    )


def test_shard_assignments_depend_on_seed_but_not_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(i % 7, str(i)) for i in range(200)]
    docs = documents(spark, rows, clashing="shard row id number key")

    def collect_assignments(df, seed):
        return Counter(shuffle_into_shards(df, 5, seed).collect())

    baseline = collect_assignments(docs, 1)
    assert sorted(5 * row.slot + row.shard for row in baseline) == list(
        range(len(rows))
    )
    assert Counter(row[:2] for row in baseline) == Counter(rows)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_assignments(docs.repartition(3), 1)
            == baseline
            != collect_assignments(docs, 2)
        )


def test_handles_empty_input_and_map_columns(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []
    tagged_df = documents(spark, ["a"]).withColumn(
        "tags", F.create_map("text", "doc_id")
    )
    assert shuffle_into_shards(tagged_df, 4).collect() == [(0, "a", {"a": 0}, 0, 0)]


def test_shards_are_balanced_and_shuffled_without_python_udfs(spark, tiny, tiny_texts):
    result_df = queries.shard_assignments(spark, tiny)
    rows = sorted(result_df.collect())
    encoded = {doc_id: text.encode() for doc_id, text in tiny_texts.items()}
    assert {row[:3] for row in rows} == {
        (i, len(b) + 1, zlib.crc32(b)) for i, b in encoded.items()
    }
    positions = [16 * row.slot + row.shard for row in rows]
    assert sorted(positions) == list(range(len(rows)))
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 0.25
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
