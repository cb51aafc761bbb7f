"""Compressed storage for a tokenized corpus, written and read on the executors.

A store is a directory containing `dictionary.zdict`, files in the `token_files` format under
`tokens/`, and a Parquet `manifest` with one row per file. Each task attempt writes uniquely named
files, and only those from the committed attempt are recorded in the manifest. Readers rely solely
on the manifest, so executor loss at worst leaves orphaned files.

The directory must be accessible to both Spark and PyArrow: a shared mount, HDFS or S3.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.arrays import Ragged, lengths_to_offsets
from riskspark.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    iter_slices,
    sanitize_text,
)
from riskspark.llm.tables import get_shuffle_partitions
from riskspark.llm.token_files import (
    NULL_DOC_ID,
    TokenFileReader,
    TokenFileWriter,
    train_dictionary,
)
from riskspark.llm.tokens import END_ID, Vocabulary, token_id_dtype
from riskspark.operators.running import with_running_totals
from riskspark.sources import files

DICTIONARY_FILE = "dictionary.zdict"
MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, file_no int, "
    "n_docs long, n_tokens long, n_bytes long, tokenizer_sha256 string"
)


@dataclass(frozen=True)
class StoreSettings:
    """Compression and file size settings for a token store.

    The dictionary is trained on at most `sample_docs` excerpts of up to `sample_bytes` each, which
    affect only the compression ratio. Files roll over on reaching `file_bytes` or `file_docs`.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_docs: int = 2_000
    sample_bytes: int = 4_096
    file_bytes: int = 256 * 2**20
    file_docs: int = 500_000


def write_token_store(
    docs_df: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    settings: StoreSettings = StoreSettings(),
) -> DataFrame:
    """Tokenize documents, write them to a new store in `doc_id` order and return the manifest.

    Each document ends with `end_id` and occupies one frame regardless of length. Null or empty
    text is stored as just `end_id`. Null ids sort first. Rows with duplicate ids are all stored,
    ordered by text. Empty input produces a store with no token files. Columns other than `doc_id`
    and `text` are ignored.
    """
    spark = docs_df.sparkSession
    store_dir = files.qualify_path(spark, store_dir)
    if files.list_dir(spark, store_dir):
        raise FileExistsError(f"{store_dir} is not empty")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    serialize = partial(_serialize_documents, vocabulary, end_id)

    samples = _sample_for_dictionary(texts_df, serialize, settings)
    dictionary = train_dictionary(samples, settings.dictionary_bytes, settings.level)
    files.write_bytes(spark, files.join(store_dir, DICTIONARY_FILE), dictionary)
    files.make_dir(spark, files.join(store_dir, "tokens"))

    def write_files(batches: Batches) -> Iterator[dict]:
        documents = serialize(batches)
        for file_no, first_doc in enumerate(documents):
            row = _write_file(
                store_dir,
                chain([first_doc], documents),
                dictionary,
                vocabulary,
                settings,
            )
            yield {
                name: [value] for name, value in (row | {"file_no": file_no}).items()
            }

    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(sorted_df, write_files, MANIFEST_SCHEMA).write.parquet(
        files.join(store_dir, "manifest")
    )
    return read_manifest(spark, store_dir)


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(files.join(store_dir, "manifest"))


def read_token_store(
    spark: SparkSession, store_dir: str, id_bytes: int = 4
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, where `start` is its global token offset.

    `ids` is binary with `id_bytes` bytes per token id, regardless of the width used on disk.
    """
    store_dir = files.qualify_path(spark, store_dir)
    order_by = ["first_doc_id", "file_no"]
    manifest_df = read_manifest(spark, store_dir).withColumn("store", F.lit(store_dir))
    file_offsets_df = with_running_totals(
        manifest_df, ["store"], order_by, ["n_tokens"]
    ).selectExpr("file", "running_n_tokens - n_tokens AS start")

    def read_files(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(store_dir, row["file"], row["start"], id_bytes)

    repartitioned_df = file_offsets_df.repartition(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        repartitioned_df,
        read_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def fetch_document(spark: SparkSession, store_dir: str, doc_id: int) -> np.ndarray:
    """Return the token ids of the first document with `doc_id`, decompressing only its frame.

    Raises `KeyError` if there is no such document.
    """
    store_dir = files.qualify_path(spark, store_dir)
    in_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
    row = (
        read_manifest(spark, store_dir)
        .filter(in_range)
        .orderBy("first_doc_id", "file_no")
        .first()
    )
    if row is None:
        raise KeyError(doc_id)
    with _open(store_dir, row.file) as stream:
        reader = TokenFileReader(stream, _read_dictionary(store_dir))
        position = int(reader.index["doc_id"].searchsorted(doc_id))
        if reader.index["doc_id"][position] != doc_id:
            raise KeyError(doc_id)
        return np.frombuffer(
            next(reader.read(position, position + 1)), token_id_dtype(reader.id_bytes)
        )


def _serialize_documents(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[tuple]:
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(NULL_DOC_ID).to_pylist()
        for chunk in iter_slices(batch["text"]):
            ids = vocabulary.encode(batch["text"][chunk], end_id)
            yield from zip(
                doc_ids[chunk],
                ids.to_binary(token_id_dtype(vocabulary.id_bytes)).to_pylist(),
            )


def _sample_for_dictionary(
    texts_df: DataFrame, serialize, settings: StoreSettings
) -> list[bytes]:
    """Return serialized token id excerpts from a uniform, hash-based sample of the corpus."""

    def extract_excerpts(batches: Batches) -> Iterator[dict]:
        yield {
            "ids": list({ids[: settings.sample_bytes] for _, ids in serialize(batches)})
        }

    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(texts_df.count(), 1)))
    sample_df = map_batches(
        texts_df.filter(hash_bucket < settings.sample_docs),
        extract_excerpts,
        "ids binary",
    )
    return [
        bytes(row.ids)
        for row in sample_df.orderBy(F.xxhash64("ids")).take(settings.sample_docs)
    ]


def _write_file(
    store_dir: str,
    documents: Iterator[tuple],
    dictionary: bytes,
    vocabulary: Vocabulary,
    settings: StoreSettings,
) -> dict:
    """Write documents to a new token file until it is full, and return its manifest entry."""
    name = f"tokens/{uuid.uuid4().hex}.ztok"
    file_system, path = _resolve_path(store_dir, name)
    with file_system.open_output_stream(path, buffer_size=2**20) as stream:
        writer = TokenFileWriter(
            stream, dictionary, vocabulary.id_bytes, settings.level
        )
        for doc_id, ids in documents:
            writer.add(doc_id, ids)
            if (
                writer.size >= settings.file_bytes
                or len(writer.entries) >= settings.file_docs
            ):
                break
        index = writer.finish()
    return {
        "file": name,
        "first_doc_id": int(index["doc_id"][0]),
        "last_doc_id": int(index["doc_id"][-1]),
        "n_docs": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
        "n_bytes": writer.size,
        "tokenizer_sha256": vocabulary.sha256,
    }


def _read_file(
    store_dir: str, name: str, base_offset: int, id_bytes: int
) -> Iterator[dict]:
    with _open(store_dir, name) as stream:
        reader = TokenFileReader(stream, _read_dictionary(store_dir))
        offsets = lengths_to_offsets(reader.index["n_tokens"])
        batch_starts = np.flatnonzero(
            np.diff(offsets[1:] // SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(reader.index)]):
            values = np.frombuffer(
                b"".join(reader.read(start, stop)), token_id_dtype(reader.id_bytes)
            )
            ids = Ragged(values, offsets[start : stop + 1] - offsets[start])
            if ids.offsets[-1] != len(values):
                raise ValueError(f"the index of {name} does not match its frames")
            doc_ids = reader.index["doc_id"][start:stop].copy()
            yield {
                "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_DOC_ID),
                "start": base_offset + offsets[start:stop],
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(token_id_dtype(id_bytes)),
            }


def _read_dictionary(store_dir: str) -> bytes:
    with _open(store_dir, DICTIONARY_FILE) as stream:
        return stream.read()


def _open(store_dir: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(store_dir, name)
    return file_system.open_input_file(path)


def _resolve_path(store_dir: str, name: str) -> tuple[FileSystem, str]:
    """Resolve a file under a Hadoop-style URI to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", store_dir
    ).groups()
    file_system, root = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority or ''}/"
    )
    return file_system, files.join(root.rstrip("/") + path, name)
