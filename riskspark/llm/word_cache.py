"""Word-by-word tokenization with vectorized cache lookups for previously seen words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from riskspark.llm.arrays import ROLLING_BASE, Ragged, lengths_to_offsets, split_words

# The hash table and token id pool together use about 130 MB per Python worker.
SLOT_BITS = 22
POOL_IDS = 2**23

Encode = Callable[[list[str]], Ragged]

# A slot holds a word's bytes and length packed into two integers, plus its range in the id pool.
_SLOT = np.dtype([("head", "<u8"), ("tail", "<u8"), ("start", "<u4"), ("count", "<u4")])
_LONGEST_WORD = 15
_HEAD_MASKS = np.array([256 ** min(size, 8) - 1 for size in range(17)], np.uint64)
_TAIL_MASKS = np.array(
    [256 ** min(max(size - 8, 0), 7) - 1 for size in range(17)], np.uint64
)


class WordCache:
    """Direct-mapped cache of token ids per word. A slot collision evicts the older entry.

    Lookups compare the full word, so results always match `encode`. Words longer than
    `_LONGEST_WORD` bytes are never cached.
    """

    def __init__(self, encode: Encode):
        self._encode = encode
        self._start_over()

    def __call__(self, texts: pa.Array) -> Ragged:
        words, text_offsets = split_words(texts)
        head, tail, sizes = _build_cache_keys(words)
        slots = (
            (head ^ head >> 29) + tail * ROLLING_BASE
        ) * ROLLING_BASE >> 64 - SLOT_BITS
        entries = self._table.take(slots.view(np.int64))
        misses = np.flatnonzero((entries["head"] != head) | (entries["tail"] != tail))

        uncached_words = words.take(misses).dictionary_encode()
        new_ids = self._encode(
            uncached_words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = uncached_words.indices.to_numpy()
        extents = (
            self._pooled(new_ids.values) + new_ids.offsets[codes],
            new_ids.lengths[codes],
        )
        entries[misses] = np.rec.fromarrays(
            [head[misses], tail[misses], *extents], _SLOT
        )
        cacheable = misses[sizes[misses] <= _LONGEST_WORD]
        self._table[slots[cacheable]] = entries[cacheable]

        counts = entries["count"].astype(np.int64)
        offsets = lengths_to_offsets(counts)
        pool_indices = np.repeat(entries["start"] - offsets[:-1], counts) + np.arange(
            offsets[-1]
        )
        ids = self._pool.take(pool_indices)
        if self._used >= POOL_IDS:
            self._start_over()
        return Ragged(ids, offsets[text_offsets])

    def _pooled(self, ids: np.ndarray) -> int:
        """Append token ids to the pool and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return start

    def _start_over(self) -> None:
        self._table = np.zeros(2**SLOT_BITS, _SLOT)
        self._pool, self._used = np.empty(POOL_IDS, np.uint32), 0


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's head (first 8 bytes), tail (next 7 bytes and size) and size (capped at 16)."""
    word_bytes = Ragged.from_binary(words, np.uint8)
    starts = word_bytes.offsets[:-1]
    sizes = np.minimum(word_bytes.lengths, _LONGEST_WORD + 1)
    padded = np.concatenate([word_bytes.values, np.zeros(16, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    head = uint64_windows[starts] & _HEAD_MASKS.take(sizes)
    tail = (
        uint64_windows[starts + 8] & _TAIL_MASKS.take(sizes)
        | sizes.astype(np.uint64) << 56
    )
    return head, tail, sizes
