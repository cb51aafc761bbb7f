"""Replace PII with format-preserving pseudonyms, without a shuffle or a lookup table.

Pseudonyms come from a keyed permutation, so the mapping is deterministic across documents and runs,
collision-free, and reversible only with the key.
"""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.batches import with_computed_columns
from riskspark.llm.feistel import FeistelCipher
from riskspark.llm.pii_formats import FORMATS

PII_KINDS = frozenset(kind for kind, _, _ in FORMATS)
MIN_KEY_BYTES = 16

_SPAN_TYPE = "struct<kind: string, start: long, end: long>"
_RESULT_SCHEMA = f"text string, n_replaced long, replaced array<{_SPAN_TYPE}>"


def pseudonymise(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Pseudonymise PII in `text` and add `n_replaced` and `replaced` (spans in the output text).

    Covers email and IP addresses, phone, card, bank account and social security numbers, access
    keys, and dates from 1900 to 2099. Spans are zero-based, end-exclusive code point offsets. Text
    outside them, such as an invalid date, is unchanged. When matches overlap, the earlier entry in
    `FORMATS` takes precedence.

    Null and empty texts pass through with no spans. Each text is processed independently and
    without truncation, so duplicate rows get identical results and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """
    return _rewrite_documents(docs, FeistelCipher(key), kinds)


def restore(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymise`. Restored dates may differ in padding or abbreviation."""
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True), kinds)


def rewrite_text(
    text: str, cipher: FeistelCipher, kinds: Collection[str] = PII_KINDS
) -> tuple[str, list[dict]]:
    """Return the text with its PII values permuted, and their spans in the output."""
    replacements, masked_text = [], text
    for kind, pattern, rewrite in FORMATS:

        def record_and_mask(match, kind=kind, rewrite=rewrite) -> str:
            if (pseudonym := rewrite(cipher, match)) is None:
                return match[0]
            if kind in kinds:
                replacements.append((*match.span(), kind, pseudonym))
            return "\0" * len(match[0])

        masked_text = pattern.sub(record_and_mask, masked_text)

    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(replacements):
        parts += [text[cursor:start], pseudonym]
        new_start = start + shift
        spans.append(
            {"kind": kind, "start": new_start, "end": new_start + len(pseudonym)}
        )
        cursor = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _rewrite_documents(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if len(cipher.key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    if unknown := set(kinds) - PII_KINDS:
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown)}")
    rewrite = partial(_rewrite_batch, cipher, frozenset(kinds))
    return with_computed_columns(
        docs, F.make_valid_utf8("text"), rewrite, _RESULT_SCHEMA
    )


def _rewrite_batch(
    cipher: FeistelCipher, kinds: Collection[str], texts: pa.Array
) -> dict:
    # Every format contains a digit or "@". Prefilter to avoid converting other texts to Python.
    is_candidate = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
    rewritten, spans = [], [[]] * len(texts)
    for index in np.flatnonzero(is_candidate).tolist():
        text, spans[index] = rewrite_text(texts[index].as_py(), cipher, kinds)
        rewritten.append(text)
    return {
        "text": pc.replace_with_mask(
            texts, is_candidate, pa.array(rewritten, texts.type)
        ),
        "n_replaced": list(map(len, spans)),
        "replaced": spans,
    }
