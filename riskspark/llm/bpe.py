"""Byte-level BPE encoding and decoding using an automaton compiled from a tokenizer's merges.

Texts are normalised and pre-tokenized with the tokenizer's own rules. Token ids are read from the
automaton's path instead of applying merges one by one. No function here requires a shuffle.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from riskspark.llm.arrays import Ragged, lengths_to_offsets
from riskspark.llm.batches import sanitize_text, with_computed_columns
from riskspark.llm.merge_automaton import MergeAutomaton
from riskspark.llm.tokens import Vocabulary, load_plain_tokenizer, make_text_encoder

# Placeholders for added tokens start here, above every code point in the byte-level alphabet.
_FIRST_PLACEHOLDER = 0x200


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column matching the `tokenizers` library's output without special tokens.

    No truncation or padding is applied. Null or empty text produces an empty list. Rows are encoded
    independently, so duplicate rows get identical ids and empty input gives empty output. An
    existing `ids` column is replaced.
    """

    def encode(texts: pa.Array) -> dict:
        return {"ids": vocabulary.built(AutomatonTokenizer).encode(texts).to_lists()}

    return with_computed_columns(docs, sanitize_text(), encode, "ids array<int>")


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` text column, keeping special tokens.

    Null and unknown ids are skipped. A null or empty list decodes to an empty string.
    """

    def decode(ids: pa.Array) -> dict:
        return {"decoded": vocabulary.built(AutomatonTokenizer).decode(ids)}

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return with_computed_columns(df, ids, decode, "decoded string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `decoded` in one pass, to inspect tokenization and any round-trip loss."""

    def round_trip(texts: pa.Array) -> dict:
        tokenizer = vocabulary.built(AutomatonTokenizer)
        ids = tokenizer.encode(texts).to_lists()
        return {"ids": ids, "decoded": tokenizer.decode(ids)}

    return with_computed_columns(
        docs, sanitize_text(), round_trip, "ids array<int>, decoded string"
    )


class AutomatonTokenizer:
    """A compiled BPE tokenizer. Rejects definitions that it cannot reproduce exactly."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._stand_ins = {
            text: chr(_FIRST_PLACEHOLDER + i) for i, text in enumerate(added_tokens)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")

        # Map code points to base symbols: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.full((2, _FIRST_PLACEHOLDER + len(added_tokens)), -1)
        for char in ByteLevel.alphabet():
            self._symbols[:, ord(char)] = vocab[char], vocab[char + suffix]
        self._symbols[:, _FIRST_PLACEHOLDER:] = list(added_tokens.values())

        pairs = [
            pair.split(" ") if type(pair) is str else pair
            for pair in spec["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.automaton = MergeAutomaton(
            self._symbols[self._symbols >= 0].tolist(), merges
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self._labels = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)]
        )
        tokenizer = load_plain_tokenizer(definition)
        self._normalised = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        self.encode = make_text_encoder(tokenizer, self._encode)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids with the tokenizer's decoder, or join tokens with spaces if it has none."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._labels.take(np.minimum(flat_ids, len(self._labels) - 1))
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row) for row in token_lists.to_pylist()], pa.string()
        )

    def _encode(self, texts: list[str]) -> Ragged:
        words, text_offsets = [], [0]
        for text in texts:
            for part in self._added.split(text):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                elif part:
                    words += [word for word, _ in self._split(self._normalised(part))]
            text_offsets.append(len(words))

        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = lengths_to_offsets([len(word) for word in words])
        symbols = self._symbols[0, code_points]
        word_ends = word_offsets[1:] - 1
        symbols[word_ends] = self._symbols[1, code_points[word_ends]]
        ids = self.automaton.encode(Ragged(symbols, word_offsets))
        return Ragged(ids.values, ids.offsets[text_offsets])


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers can be compiled")
    unsupported_options = ["dropout", "ignore_merges", "continuing_subword_prefix"]
    unsupported_options += ["single_word", "lstrip", "rstrip", "normalized"]
    for config in [model, *spec["added_tokens"]]:
        for option in filter(config.get, unsupported_options):
            raise ValueError(f"tokenizers with the option {option} cannot be compiled")
