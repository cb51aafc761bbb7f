"""Hashed word shingles, MinHash signatures and pairwise set intersection sizes."""

from collections.abc import Sequence
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from riskspark.llm.arrays import mixed, lengths_to_offsets, rolling_hashes, split_words

N_SAMPLES = 128

_BLOCK_SIZE = 2048


@cache
def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction, so rounding cannot exclude pairs that meet it exactly."""
    return Fraction(threshold).limit_denominator(10**6)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A shorter text, including an empty one, yields a single shingle of all its words.
    """
    words, offsets = split_words(texts)
    encoded_words = words.dictionary_encode()
    unique_words = encoded_words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    hashes = hashes[encoded_words.indices.to_numpy()]
    shingles = mixed(rolling_hashes(hashes, width))

    sets = []
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        if stop - start < width:
            sets.append(
                np.array([xxhash.xxh3_64_intdigest(hashes[start:stop])], np.uint64)
            )
        else:
            sorted_hashes = np.sort(shingles[start : stop - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
    return sets


def min_hash_samples(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Return each set's MinHash signature: its minimum under `N_SAMPLES` random permutations.

    The probability that two sets match on a given sample equals their Jaccard similarity.
    """
    multipliers = (
        mixed(np.arange(N_SAMPLES) + seed * N_SAMPLES).astype(np.uint32)[:, None] | 1
    )

    def min_hash(members: np.ndarray) -> np.ndarray:
        return members[(multipliers * members.astype(np.uint32)).argmin(axis=1)]

    samples = np.empty((len(sets), N_SAMPLES), np.uint64)
    for row, members in enumerate(sets):
        samples[row] = min_hash(members[:_BLOCK_SIZE])
        for start in range(_BLOCK_SIZE, len(members), _BLOCK_SIZE):
            samples[row] = min_hash(
                np.concatenate([samples[row], members[start : start + _BLOCK_SIZE]])
            )
    return samples


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between the `left` and `right` sets.

    Computed as a product of incidence matrices, restricted to members that occur in at least two
    sets. An entry that pairs a set with itself therefore counts only those members.
    """
    members = np.concatenate(sets)
    order = members.argsort()
    members = members[order]
    is_first = np.ones(len(members) + 1, bool)
    is_first[1:-1] = members[1:] != members[:-1]
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_indices = (
        lengths_to_offsets([len(s) for s in sets]).searchsorted(
            order[is_shared], side="right"
        )
        - 1
    )
    column_indices = np.cumsum(is_first[:-1][is_shared]) - 1

    counts = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    n_columns = column_indices[-1] + 1 if len(column_indices) else 0
    for block_start in range(0, n_columns, _BLOCK_SIZE):
        start, stop = column_indices.searchsorted(
            [block_start, block_start + _BLOCK_SIZE]
        )
        incidence = np.zeros(
            (len(sets), min(_BLOCK_SIZE, n_columns - block_start)), np.float32
        )
        incidence[set_indices[start:stop], column_indices[start:stop] - block_start] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
