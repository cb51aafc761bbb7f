import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskspark.llm import queries, queries_sql
from riskspark.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, run_sql

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n b",
    "a\x0bb",
    " a b",
    "\n\na b",
    "A b",
    "a b",
    "ab",
]
ROWS = EDGE_CASE_ROWS + list(
    enumerate(WHITESPACE_VARIANTS * 3 + ["hot"] * 400, start=100)
)


def brute_force_duplicate_groups(rows) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return list(groups.values())


@pytest.mark.parametrize(
    ("salts", "digest"),
    [(None, sha256), (1, sha256), (3, lambda text: F.length(text) % 2)],
    ids=["usual", "one salt", "colliding digests"],
)
def test_duplicate_groups_match_brute_force(spark, salts, digest):
    docs = documents(spark, ROWS, clashing="content digest salt kept").repartition(5)
    actual = find_exact_duplicates(docs, salts, digest).drop("digest").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, group[0][0], len(group), index == 0)
        for group in brute_force_duplicate_groups(ROWS)
        for index, (doc_id, _) in enumerate(group)
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_deduplication_keeps_one_unchanged_row_per_group(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("riskspark.llm.tables.MAX_BROADCAST_KEYS", broadcast_keys)
    actual = drop_exact_duplicates(
        documents(spark, ROWS, clashing="digest row")
    ).collect()
    expected = [
        (*group[0], "theirs", "theirs") for group in brute_force_duplicate_groups(ROWS)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_exact_duplicates_match_reference_sql(spark, small):
    expected = run_sql(queries_sql.EXACT_DUPLICATES, small, ["documents"])
    assert_same_rows(queries.exact_duplicates(spark, small), expected)
