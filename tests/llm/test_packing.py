import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from riskspark.llm import queries
from riskspark.llm.cutting_stock import plan_patterns, solve_relaxation
from riskspark.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import EDGE_CASE_ROWS, crc_of_ids, documents


def sequence_lengths(pieces, capacity: int) -> list[int]:
    """Assert that sequences have no gaps or overlaps and return their unpadded lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 100), st.integers(1, 30) | st.integers(1, 10**11), max_size=12
    ),
    st.sampled_from([7, 32, 100]),
)
def test_patterns_respect_capacity_and_pack_each_item_once(histogram, max_classes):
    packed_counts = Counter()
    for pattern in plan_patterns(histogram, 100, max_classes):
        assert 0 < pattern.filled <= 100 and pattern.copies > 0
        packed_counts.update(
            {length: n * pattern.copies for length, n in pattern.items.items()}
        )
    assert packed_counts == histogram


@pytest.mark.parametrize("seed", range(5))
def test_column_generation_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(range(6, 19), 3, replace=False))
    demand = rng.integers(9, 9999, 3)
    all_patterns = [
        p for p in itertools.product(range(5), repeat=3) if 0 < sizes @ p <= 25
    ]
    bases = np.array(list(itertools.combinations(all_patterns, 3)), float).transpose(
        0, 2, 1
    )
    basic_solutions = np.linalg.inv(bases[np.abs(np.linalg.det(bases)) > 0.5]) @ demand
    patterns, amounts = solve_relaxation(sizes, demand, 25)
    assert amounts @ patterns == approx(demand, abs=1e-3)
    feasible = basic_solutions[(basic_solutions > -1e-9).all(axis=1)]
    assert amounts.sum() == approx(feasible.sum(axis=1).min(), abs=0.5)


def test_patterns_beat_first_fit_decreasing_on_its_worst_case():
    # First-fit decreasing needs 11,000 bins for this input.
    patterns = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(pattern.copies for pattern in patterns) == 9000


def test_each_token_is_packed_exactly_once(spark, tiny, tiny_texts, library_ids):
    pieces = sorted(queries.packed_pieces(spark, tiny).collect())
    packed_counts = Counter()
    ids_by_doc = {doc_id: library_ids(text) for doc_id, text in tiny_texts.items()}
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc_of_ids(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(sequence_lengths(pieces, 2048)) <= packed_counts.total() // 2048 + 2


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary, library_ids):
    docs = documents(spark, EDGE_CASE_ROWS, clashing="ids length start rank offset")
    packed_df = pack_documents(docs, vocabulary, capacity=300)
    pieces = packed_df.collect()
    sequence_lengths(pieces, 300)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id], "<u2")[piece.offset :][
            : piece.length
        ]
        actual.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in enumerate(library_ids(text))
    )
    repacked_df = pack_documents(docs.repartition(5), vocabulary, capacity=300)
    assert Counter(repacked_df.collect()) == Counter(pieces)


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(0.05, 165), (1, 300)])
def test_short_documents_are_split_only_to_meet_padding_limit(
    spark, vocabulary, max_padding, n_sequences
):
    docs = documents(spark, ["a " * 54] * 300)
    pieces = pack_documents(
        docs, vocabulary, capacity=100, max_padding=max_padding
    ).collect()
    assert len(sequence_lengths(pieces, 100)) == n_sequences
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(pieces):
        ids_by_doc[piece.doc_id] += piece.ids
    assert (
        Counter(ids_by_doc.values()).most_common() == [(ids_by_doc[0], 300)]
        and len(ids_by_doc[0]) == 110
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
