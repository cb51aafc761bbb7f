"""Repetition quality filters based on the fraction of text in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrays import (
    ROLLING_BASE,
    Ragged,
    mixed,
    lengths_to_offsets,
    rolling_hashes,
    row_sums,
    split_words,
)
from riskspark.llm.batches import sanitize_text, with_computed_columns

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet. Shares are fractions of `word_chars`."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_share: float = 0.2
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and filter results to each row, without a shuffle.

    Words are delimited by ASCII whitespace and lines by line feeds.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (see `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `dup_line_chars`: word characters in those lines.
    - `n_repeat_words`: words covered by repeated 8-grams, including the first occurrence.
    - `dup_<n>gram_chars`: word characters in n-grams that duplicate an earlier one. Characters
      covered by overlapping n-grams are counted once.
    - `base_failed`: the document has too few words or too many repeated words.
    - `failed_rules`: metrics whose fraction of `word_chars` exceeds the threshold.
    - `kept`: all checks passed.

    Null or empty text has zero counts and fails the minimum length check. A fraction equal to its
    threshold passes. Each text is evaluated independently and without truncation, so duplicate rows
    get identical results and empty input gives empty output. Existing columns with the output names
    are overwritten.
    """
    widths = sorted({WINDOW_WORDS, *rules.max_ngram_shares})
    metric_cols = [*_COUNT_COLUMNS, *map(_coverage_column_name, widths)]
    schema = ", ".join(f"{name} long" for name in metric_cols)
    docs_with_metrics = with_computed_columns(
        docs, sanitize_text(), partial(_measure, widths), schema
    )

    limits = {"dup_line_chars": rules.max_line_share}
    limits |= {
        _coverage_column_name(width): limit
        for width, limit in rules.max_ngram_shares.items()
    }
    violations = [
        F.when(F.try_divide(name, "word_chars") > limit, name)
        for name, limit in limits.items()
    ]
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return docs_with_metrics.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "failed_rules": F.array_compact(F.array(*violations)),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def _coverage_column_name(width: int) -> str:
    return f"dup_{width}gram_chars"


def _measure(widths: list[int], texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = lengths_to_offsets(pc.list_value_length(line_lists).to_numpy())
    words, line_word_offsets = split_words(lines)
    text_word_offsets = line_word_offsets[line_offsets]
    word_lengths = pc.utf8_length(words).to_numpy()

    line_chars = row_sums(word_lengths, line_word_offsets)
    is_duplicate_line = _mark_duplicate_lines(lines, line_offsets) & (line_chars > 0)
    text_bytes = Ragged.from_binary(texts, np.uint8)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    metrics = {
        "n_words": np.diff(text_word_offsets),
        "word_chars": row_sums(line_chars, line_offsets),
        "n_symbols": np.diff(
            np.flatnonzero(is_symbol[text_bytes.values]).searchsorted(
                text_bytes.offsets
            )
        ),
        "n_dup_lines": row_sums(is_duplicate_line, line_offsets),
        "dup_line_chars": row_sums(line_chars * is_duplicate_line, line_offsets),
    }
    for width, starts, is_repeat in _find_duplicate_ngrams(
        words, text_word_offsets, widths
    ):
        covered = _covered_words(starts[is_repeat], width, len(words))
        metrics[_coverage_column_name(width)] = row_sums(
            word_lengths[covered], covered.searchsorted(text_word_offsets)
        )
        if width == WINDOW_WORDS:
            covered = _covered_words(starts, width, len(words))
            metrics["n_repeat_words"] = np.diff(covered.searchsorted(text_word_offsets))
    return metrics


def _factorize_per_text(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode strings as integers, with one code per distinct (text index, string) pair."""
    text_prefix = np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets))
    return text_prefix | values.dictionary_encode().indices.to_numpy()


def _mark_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(_factorize_per_text(lines, offsets), return_index=True)[1]
    ] = False
    return is_duplicate


def _find_duplicate_ngrams(
    words: pa.Array, offsets: np.ndarray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, starts, is_repeat) for the duplicated n-grams of each width.

    `starts` holds the start index of every occurrence, and `is_repeat` marks all but the first
    occurrence of each n-gram.

    An n-gram can only be duplicated if its prefix is, so all windows are hashed only at the smallest
    width. The rolling hashes of the duplicates are then extended one word at a time.
    """
    word_hashes = mixed(_factorize_per_text(words, offsets))
    ngram_hashes = rolling_hashes(word_hashes, widths[0])
    starts = np.arange(len(ngram_hashes))
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    for width in range(widths[0], widths[-1] + 1):
        in_bounds = starts + width <= text_end[starts]
        starts = starts[in_bounds]
        ngram_hashes = ngram_hashes[in_bounds]
        if width > widths[0]:
            ngram_hashes = ngram_hashes * ROLLING_BASE + word_hashes[starts + width - 1]
        sorted_hashes = np.sort(ngram_hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        has_duplicate = pc.is_in(ngram_hashes, duplicate_hashes).to_numpy(
            zero_copy_only=False
        )
        starts = starts[has_duplicate]
        ngram_hashes = ngram_hashes[has_duplicate]
        if width in widths:
            is_repeat = np.ones(len(starts), bool)
            is_repeat[np.unique(ngram_hashes, return_index=True)[1]] = False
            yield width, starts, is_repeat


def _covered_words(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    covered = np.zeros(n_words, bool)
    for offset in range(width):
        covered[starts + offset] = True
    return np.flatnonzero(covered)
