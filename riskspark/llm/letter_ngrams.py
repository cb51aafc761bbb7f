"""Hashed character n-gram features and linear SVMs for text classification."""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

HASH_BITS = 16
N_FEATURES = 2**HASH_BITS
MAX_NGRAM_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_SIZE = 2**16

# The indices and values of a text's nonzero features.
SparseVector = tuple[np.ndarray, np.ndarray]


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed feature indices of all n-grams of one to four symbols, in blocks.

    Letters are lowercased, and each run of other characters collapses to one boundary symbol.
    A text without letters yields nothing.
    """
    symbols = _symbol_table().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    symbols = symbols[np.append(True, (symbols[1:] | symbols[:-1]) > 0)] + np.uint32(1)
    if len(symbols) == 1:
        return
    for start in range(0, len(symbols), _BLOCK_SIZE):
        window = symbols[start : start + _BLOCK_SIZE + MAX_NGRAM_LENGTH - 1]
        hashes = [window * _HASH_MULTIPLIER]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + window[offset:]) * _HASH_MULTIPLIER)
        yield np.concatenate([ngrams[:_BLOCK_SIZE] for ngrams in hashes]) >> (
            32 - HASH_BITS
        )


def vectorize_text(text: str) -> SparseVector:
    """Return n-gram counts divided by sqrt(total count), so margins grow with text length."""
    blocks = list(ngram_features(text)) or [np.zeros(0, np.uint32)]
    features, counts = np.unique(np.concatenate(blocks), return_counts=True)
    return features, (counts / np.sqrt(max(counts.sum(), 1))).astype(np.float32)


def compute_margins(weights: np.ndarray, blocks: Sequence[np.ndarray]) -> np.ndarray:
    """Return the dot product of each weight row with a text's vector, given its feature blocks."""
    total = sum(weights.take(block, axis=1).sum(axis=1) for block in blocks)
    return total / np.sqrt(sum(map(len, blocks)))


def fit_svm(
    vectors: Sequence[SparseVector],
    labels: Sequence[int],
    cost: float,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit SVM weights with squared hinge loss by dual coordinate descent (Hsieh et al. 2008)."""
    weights = np.zeros(N_FEATURES, np.float32)
    duals = np.zeros(len(vectors))
    ridge = 1 / (2 * cost)
    hessian_diag = [float(values @ values) + ridge for _, values in vectors]
    rng = np.random.default_rng(0)
    for epoch in range(max_epochs):
        # Most examples lie far outside the margin, so revisit those only every fifth epoch.
        is_full_pass = epoch % 5 == 0
        max_gradient = 0.0
        for i in rng.permutation(np.flatnonzero((duals > 0) | is_full_pass)).tolist():
            (features, values), label, dual = vectors[i], labels[i], float(duals[i])
            gradient = label * float(weights.take(features) @ values) - 1 + ridge * dual
            if step := max(-gradient / hessian_diag[i], -dual):
                duals[i] += step
                weights[features] += step * label * values
                max_gradient = max(max_gradient, abs(gradient))
        if is_full_pass and max_gradient < 0.1:
            break
    return weights


@cache
def _symbol_table() -> np.ndarray:
    """Return a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))
