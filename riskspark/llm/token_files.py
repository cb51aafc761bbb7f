"""File format for token ids: one Zstandard frame per document, using a shared dictionary.

    header   magic, bytes per token id, SHA-256 of the dictionary
    frames   each document's token ids as little-endian unsigned integers, compressed independently
    index    per document: document id, frame end offset and token count
    footer   document count

All numbers are little-endian. Documents are sorted by ascending id, so a point lookup needs only
an index search and a single frame read.
"""

import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"ZTOKENS1"
# Sentinel for a null document id. Sorts first, matching Spark's null ordering.
NULL_DOC_ID = -(2**63)

_HEADER = struct.Struct("<8sB32s")
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("n_tokens", "<u4")])
_FOOTER = struct.Struct("<Q")


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most `max_bytes`, or return an empty one if data is insufficient."""
    if len(samples) < 16 or sum(map(len, samples)) < 4096:
        return b""
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=6, level=level
    ).as_bytes()


def _to_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


class TokenFileWriter:
    """Streaming writer for one token file. Documents must be added in ascending id order."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(
            level,
            dict_data=_to_zstd_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        self.entries: list[tuple[int, int, int]] = []
        self.size = stream.write(
            _HEADER.pack(MAGIC, id_bytes, hashlib.sha256(dictionary).digest())
        )

    def add(self, doc_id: int, token_ids: bytes) -> None:
        self.size += self._stream.write(self._compressor.compress(token_ids))
        self.entries.append((doc_id, self.size, len(token_ids) // self._id_bytes))

    def finish(self) -> np.ndarray:
        """Write the index and footer, and return the index. The file is unreadable until then."""
        index = np.array(self.entries, _INDEX_ENTRY)
        self.size += self._stream.write(index.tobytes() + _FOOTER.pack(len(index)))
        return index


class TokenFileReader:
    """Random-access reader for one token file. Validates the dictionary against the header digest."""

    def __init__(self, stream: BinaryIO, dictionary: bytes):
        magic, self.id_bytes, digest = _HEADER.unpack(stream.read(_HEADER.size))
        if magic != MAGIC:
            raise ValueError("this is not a token file")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the token file was written with another dictionary")
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor(_to_zstd_dictionary(dictionary))

        stream.seek(-_FOOTER.size, 2)
        index_size = (
            _FOOTER.unpack(stream.read(_FOOTER.size))[0] * _INDEX_ENTRY.itemsize
        )
        stream.seek(-_FOOTER.size - index_size, 2)
        self.index = np.frombuffer(stream.read(index_size), _INDEX_ENTRY)
        self._bounds = np.append(_HEADER.size, self.index["end"])

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        """Yield serialized token ids for index positions [`start`, `stop`), using a single read."""
        bounds = (self._bounds[start : stop + 1] - self._bounds[start]).tolist()
        self._stream.seek(int(self._bounds[start]))
        frames = memoryview(self._stream.read(bounds[-1]))
        for frame_start, frame_end in zip(bounds, bounds[1:]):
            yield self._decompressor.decompress(frames[frame_start:frame_end])
