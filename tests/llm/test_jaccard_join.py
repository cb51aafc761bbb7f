import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from riskspark.llm import jaccard_join, queries
from riskspark.llm.cliques import is_close
from riskspark.llm.components import connected_components, local_components
from riskspark.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_similar_documents,
)
from riskspark.llm.path_recall import runs_needed
from riskspark.llm.shingles import min_hash_samples, shingle_sets
from riskspark.llm.tables import stored
from riskspark.operators.frames import create_small_dataframe
from riskspark.session import configured
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text


def connected_components_by_brute_force(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def classes_by_brute_force(texts: dict[int, str]) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * len(shingles[a] | shingles[b])
    ]
    degree = Counter(node for edge in edges for node in edge)
    cluster_ids = connected_components_by_brute_force(shingles, edges)
    return sorted((doc_id, cluster_ids[doc_id], degree[doc_id]) for doc_id in shingles)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded() -> dict[int, str]:
    """Return a corpus with several kinds of overlap.

    Includes a large near-duplicate cluster, a chain of overlapping texts, texts that share a
    passage, and pairs around the similarity threshold.
    """
    words = generate_text(400, 2).split()
    texts = [
        apply_random_edits(generate_text(150, 1), seed % 4, seed) for seed in range(120)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(50, 3)} {generate_text(50, seed)}" for seed in range(200, 280)
    ]
    texts += [
        generate_text(size, seed)
        for seed in range(300, 330)
        for size in (104, 84 - seed % 2)
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def test_minhash_estimates_jaccard_similarity():
    sets = shingle_sets(pa.array([generate_text(5004), generate_text(4004)]), 5)
    estimates = [np.equal(*min_hash_samples(sets, seed)).mean() for seed in range(40)]
    assert np.mean(estimates) == approx(0.8, abs=0.02) and np.std(estimates) < 0.05


def test_required_runs_increase_with_recall_and_depth():
    assert (
        runs_needed(0.8, 0.9, 1)
        < runs_needed(0.8, 0.99, 1)
        < runs_needed(0.8, 0.99, 20)
    )
    assert runs_needed(1.0, 0.99, 20) == 1
    with pytest.raises(ValueError, match="recall"):
        runs_needed(0.8, 1.0, 1)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(40, 140), 2) for _ in range(60)),
    ]
    expected = connected_components_by_brute_force(range(140), edges)
    assert local_components(140, *np.array(edges).T).tolist() == list(expected.values())
    edges_df = create_small_dataframe(
        spark, [(max(e), min(e)) for e in edges], "id long, root long"
    )
    actual = sorted(connected_components(edges_df).collect())
    assert actual == [(node, root) for node, root in expected.items() if node != root]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(bucket_sets=12, block_sets=16, block_shingles=3000, seed=1),
    ],
    ids=["usual", "deep splits and many tiles"],
)
def test_clusters_and_degrees_match_brute_force(spark, crowded, settings, monkeypatch):
    monkeypatch.setattr("riskspark.llm.jaccard_join.PLANNED_DEPTH", 3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = cluster_similar_documents(
            documents(spark, crowded.items()), settings
        ).collect()
    assert sorted(actual) == classes_by_brute_force(crowded)


@given(st.lists(st.sets(st.integers(0, 179), max_size=12), min_size=2, max_size=8))
def test_sets_close_to_same_core_are_pairwise_similar(diffs):
    core = set(range(90))
    sets = [core ^ diff for diff in diffs]
    clique = [s for s in sets if is_close(np.array(sorted(s)), np.arange(90), 0.8)]
    assert all(5 * len(a & b) >= 4 * len(a | b) for a, b in combinations(clique, 2))


def test_clique_membership_threshold_is_inclusive():
    # Two sets shifted by 5 in opposite directions have a Jaccard similarity of exactly 80/100.
    assert [
        is_close(np.arange(90) + shift, np.arange(90), 0.8) for shift in (-5, 5, 6)
    ] == [1, 1, 0]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    tables = {}

    def stored_spy(df, purpose):
        tables[purpose] = stored(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(jaccard_join, "stored", stored_spy)
    original, size = generate_text(200, 1), 3000
    rows = [(doc_id, f"{original} edit{doc_id}") for doc_id in range(size)]
    # Add one text that is similar to every clique member but too far from the core to be a
    # member itself, and one unrelated text.
    rows += [
        (size, f"{original} {generate_text(40, 2)}"),
        (size + 1, generate_text(200, 3)),
    ]
    actual = cluster_similar_documents(
        documents(spark, rows), JoinSettings(block_sets=64)
    ).collect()
    assert sorted(actual) == [
        *((i, 0, size) for i in range(size + 1)),
        (size + 1, size + 1, 0),
    ]
    assert (
        tables["cliques"].count() == size and tables["candidates"].count() < 1.1 * size
    )


def test_loosely_similar_documents_avoid_per_tile_join_fanout(spark, monkeypatch):
    dataframe_cls, lookups = type(spark.range(0)), []

    def join_spy(left, right, on=None, how=None, original_join=dataframe_cls.join):
        joined_df = original_join(left, right, on, how)
        if how is None and on == "id":
            lookups.append(joined_df)
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    texts = {
        doc_id: apply_random_edits(generate_text(200, 1), 3, doc_id)
        for doc_id in range(400)
    }
    settings = JoinSettings(bucket_sets=64, block_sets=8)
    actual = cluster_similar_documents(
        documents(spark, texts.items()), settings
    ).collect()
    assert sorted(actual) == classes_by_brute_force(texts)
    assert max(df.count() for df in lookups) < 20 * len(texts)
    assert max(df.count() for df in lookups if "samples" in df.columns) <= len(texts)


def test_duplicate_rows_and_ids_give_same_result_with_and_without_cliques(spark):
    original = generate_text(200, 1)
    rows = [(doc_id, apply_random_edits(original, 1, doc_id)) for doc_id in range(40)]
    rows += [
        rows[0],
        (40, rows[1][1]),
        (2, generate_text(200, 2)),
        (3, apply_random_edits(original, 1, 99)),
    ]
    without_cliques, with_cliques = (
        sorted(
            cluster_similar_documents(
                documents(spark, rows), JoinSettings(block_sets=block_size)
            ).collect()
        )
        for block_size in (512, 8)
    )
    assert with_cliques == without_cliques and (4, 0, 42) in without_cliques


def test_similarity_query_matches_brute_force(spark, small):
    rows = pq.read_table(f"{small}/documents.parquet").to_pylist()
    expected = classes_by_brute_force({row["doc_id"]: row["text"] for row in rows})
    assert sorted(queries.similarity_classes(spark, small).collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, apply_random_edits(EDGE_CASE_ROWS[3][1], 100, 0)),
        (10, generate_text(39, seed=5)),
    ]
    docs = documents(spark, rows, clashing="id size path class_id")
    actual = Counter(map(tuple, cluster_similar_documents(docs).collect()))
    blank = [(doc_id, 1, 2) for doc_id in (1, 2, 3)]
    singletons = [(i, i, 0) for i in (6, 6, -7, 2**62)]
    clustered = [(4, 4, 1), (9, 4, 1), (5, 5, 2), (5, 5, 2), (10, 5, 2)]
    assert actual == Counter(blank + singletons + clustered)
    deduplicated = Counter(row[:2] for row in drop_near_duplicates(docs).collect())
    assert deduplicated == Counter(row for row in rows if row[0] not in (2, 3, 9, 10))


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
