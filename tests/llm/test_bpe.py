import hashlib
import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskspark.llm import queries, word_cache
from riskspark.llm.arrays import Ragged, lengths_to_offsets
from riskspark.llm.bpe import AutomatonTokenizer, decode_documents, encode_documents
from riskspark.llm.merge_automaton import MergeAutomaton
from riskspark.llm.tokens import DEFAULT_TOKENIZER
from riskspark.operators.frames import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x85",
    "\x1f",
    "Σ",
    "é",
    "aa",
    "!!!",
]
TEXTS = st.lists(
    st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text()
    return AutomatonTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def apply_merges_in_order(word, merges) -> list[int]:
    for left, right, merged in merges:
        output = []
        for token in word:
            if token == right and output[-1:] == [left]:
                output[-1] = merged
            else:
                output.append(token)
        word = output
    return word


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 6:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    automaton = MergeAutomaton([0, 1], merges)

    words = [
        word for size in range(9) for word in itertools.product([0, 1], repeat=size)
    ]
    symbols = Ragged(
        np.array(sum(words, ())), lengths_to_offsets(list(map(len, words)))
    )
    actual = [row.tolist() for row in automaton.encode(symbols).rows()]
    assert actual == [apply_merges_in_order(word, merges) for word in words]
    for path in itertools.product(range(len(vocab)), repeat=2):
        word = [symbol for token in path for symbol in vocab[token]]
        assert automaton.accepts(path) == (
            apply_merges_in_order(word, merges) == list(path)
        )


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string())).to_lists()
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_encoding_concatenated_tokens_matches_reference_tokenizer(both):
    tokenizer, reference = both
    tokens = sorted(token.removesuffix("</w>") for token in reference.get_vocab())
    rng = random.Random(0)
    text = " ".join(
        "".join(rng.choices(tokens, k=rng.randint(1, 3))) for _ in range(15_000)
    )
    assert (
        tokenizer.encode(pa.array([text])).values.tolist() == reference.encode(text).ids
    )


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_word_cache_preserves_token_ids(vocabulary, library_ids, texts):
    actual = vocabulary.encode(pa.array(texts, pa.string()), end_id=1)
    assert [row.tolist() for row in actual.rows()] == list(map(library_ids, texts))


@pytest.mark.parametrize("odd", ["", "\x01", "end\x01", "\x85", "\u0301a"])
def test_uncached_words_are_split_despite_delimiter_collisions(
    vocabulary, library_ids, odd
):
    text = " ".join([odd, *(f"new{i}{odd.encode().hex()}" for i in range(2500)), odd])
    assert vocabulary.encode(pa.array([text]), end_id=1).values.tolist() == library_ids(
        text
    )


def test_word_cache_handles_hash_collisions(monkeypatch):
    def encode_as_bytes(words):
        return Ragged.from_binary(pa.array(words, pa.string()), np.uint8)

    monkeypatch.setattr(word_cache, "SLOT_BITS", 2)
    monkeypatch.setattr(word_cache, "POOL_IDS", 300)
    cache = word_cache.WordCache(encode_as_bytes)
    rng = random.Random(0)
    similar_words = [
        "a" * size + suffix
        for size in (0, 6, 7, 8, 13, 14, 15, 16)
        for suffix in ("a", "b", "a\0")
    ]
    for _ in range(300):
        words = rng.choices(similar_words, k=6)
        assert (
            bytes(cache(pa.array([" ".join(words)])).values.tolist())
            == "".join(words).encode()
        )


def test_rejects_unsupported_tokenizer_definitions(tokenizer_dir):
    spec = json.loads((tokenizer_dir / DEFAULT_TOKENIZER).read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        AutomatonTokenizer(json.dumps(spec))
    with pytest.raises(ValueError, match="earlier tokens"):
        MergeAutomaton([0], [(0, 2, 1), (0, 0, 2)])


def test_handles_edge_case_rows(spark, vocabulary, library_ids):
    docs = documents(spark, EDGE_CASE_ROWS, clashing="ids").coalesce(1)
    actual = encode_documents(docs, vocabulary).collect()
    assert actual == [
        (doc_id, text, library_ids(text)[:-1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert encode_documents(docs.limit(0), vocabulary).collect() == []

    ids_df = create_small_dataframe(
        spark, [[None], [[]], [[0, None, -5, 10**6, 256]]], "ids array<int>"
    )
    decoded = decode_documents(ids_df.coalesce(1), vocabulary).collect()
    assert [row.decoded for row in decoded] == ["", "", "! !</w>"]


def test_round_trip_digests_match_reference_tokenizer(
    spark, tiny, tiny_texts, tokenizer_dir
):
    reference = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    expected = []
    for doc_id, text in sorted(tiny_texts.items()):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(output.encode()).hexdigest() for output in outputs]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, tiny).collect()) == expected
