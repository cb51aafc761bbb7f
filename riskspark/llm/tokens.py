"""Batch tokenization using a Hugging Face `tokenizers` definition file."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskspark.llm import worker
from riskspark.llm.arrays import Ragged, lengths_to_offsets
from riskspark.llm.word_cache import Encode, WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Keep batches small: an `Encoding` takes nearly a kilobyte even for a single word.
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 32
_WORD_END = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that only the driver needs access to the file."""

    definition: Broadcast
    sha256: str
    id_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load the definition from `path`, defaulting to the word tokenizer in `TOKENIZER_DIR`."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_bytes()
        spec = json.loads(content)
        vocab_size = len(spec["model"]["vocab"]) + len(spec["added_tokens"])
        return cls(
            spark.sparkContext.broadcast(content.decode()),
            hashlib.sha256(content).hexdigest(),
            id_bytes=2 if vocab_size <= 2**16 else 4,
        )

    def built[Built](self, factory: Callable[[str], Built]) -> Built:
        """Return `factory(definition)`, cached across tasks in each Python worker."""
        return worker.kept(
            (self.sha256, factory), lambda: factory(self.definition.value)
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Tokenize each text without adding special tokens, and append `end_id`."""
        ids, offsets = self.built(_make_library_encoder)(texts)
        return Ragged(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


def token_id_dtype(id_bytes: int) -> np.dtype:
    """Return the unsigned little-endian dtype used to serialize token ids."""
    return np.dtype(f"<u{id_bytes}")


def load_plain_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_text_encoder(
    tokenizer: Tokenizer, encode: Encode
) -> Callable[[pa.Array], Ragged]:
    """Wrap `encode` in a word cache if that yields the same ids; otherwise encode whole texts."""
    if _ignores_white_space(tokenizer):
        return WordCache(encode)
    return lambda texts: encode(texts.to_pylist())


def _make_library_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    tokenizer = load_plain_tokenizer(definition)
    encode = _encode_words if _ignores_white_space(tokenizer) else _encode_texts
    return make_text_encoder(tokenizer, partial(encode, tokenizer))


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Ragged:
    rows = [
        encoding.ids
        for batch in batched(texts, _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    ids = np.fromiter(chain.from_iterable(rows), np.uint32)
    return Ragged(ids, lengths_to_offsets([len(row) for row in rows]))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Ragged:
    """Encode words in concatenated batches to amortize the tokenizer's per-text overhead.

    The output is split on a delimiter appended to each word. If the delimiter has no unique token
    id, fall back to encoding each word separately.
    """
    delimiter_ids = _encode_texts(tokenizer, [_WORD_END]).values
    if len(delimiter_ids) == 1:
        texts = [
            f" {_WORD_END} ".join([*batch, ""])
            for batch in batched(words, _WORDS_PER_TEXT)
        ]
        ids = _encode_texts(tokenizer, texts).values
        word_ends = np.flatnonzero(ids == delimiter_ids[0])
        if len(word_ends) == len(words):
            return Ragged(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            )
    return _encode_texts(tokenizer, words)


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words: it emits no tokens and no token spans it."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = ["New", "York", "2", "5", "-", "-", "it", "'s", "é"]
    expected_ids = list(chain.from_iterable(map(encode, words)))
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return all(content.split() == [content] for content in added_tokens) and all(
        encode(separator.join(["", *words, ""])) == expected_ids
        for separator in [*" \t\n\v\f\r", "  "]
    )
