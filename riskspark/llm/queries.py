"""Queries that run each corpus operator on a full table, with the signature (spark, data_dir).

For operators with large outputs, the query returns lengths and checksums instead, so runs or
implementations can be compared row by row.
"""

import warnings
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.arrays import Ragged
from riskspark.llm.batches import with_computed_columns
from riskspark.llm.bpe import encode_and_decode
from riskspark.llm.exact_dedup import find_exact_duplicates
from riskspark.llm.jaccard_join import cluster_similar_documents
from riskspark.llm.language_id import fit_language_model, identify_languages
from riskspark.llm.main_text import extract_main_text
from riskspark.llm.packing import pack_documents
from riskspark.llm.pseudonyms import pseudonymise
from riskspark.llm.repetition import evaluate_repetition
from riskspark.llm.sharding import shuffle_into_shards
from riskspark.llm.token_store import read_token_store, write_token_store
from riskspark.llm.tokens import Vocabulary, token_id_dtype
from riskspark.sources.files import new_run_dir
from riskspark.sources.tables import read_with_inferred_schema

N_SHARDS = 16
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.riskspark.pseudonyms.secret"
_DEMO_KEY = "a public key, for trials only"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing menus, ads, comments and other boilerplate."""
    extracted = extract_main_text(read_with_inferred_schema(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    vocabulary = Vocabulary.load(spark)
    pieces = pack_documents(_texts(spark, data_dir), vocabulary)
    return with_piece_checksums(pieces, vocabulary).drop("ids")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    evaluated = evaluate_repetition(_texts(spark, data_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    return find_exact_duplicates(_texts(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards balanced by row count and return their assignments.

    Changing the shard count reassigns all rows, so `grown_shard` is always null.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = _texts(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    assignments = shuffle_into_shards(doc_stats, N_SHARDS)
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store and summarise the data read back."""
    store_dir = new_run_dir(spark, "token-store")
    write_token_store(_texts(spark, data_dir), store_dir, Vocabulary.load(spark))
    restored = read_token_store(spark, store_dir, id_bytes=4)
    return restored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return encode_and_decode(
        _texts(spark, data_dir), Vocabulary.load(spark)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the replaced spans."""
    return pseudonymise(_texts(spark, data_dir), get_pseudonym_key(spark))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_with_inferred_schema(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_similar_documents(_texts(spark, data_dir))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or warn and fall back to the insecure demo key."""
    if not (key := spark.conf.get(PSEUDONYM_KEY_SETTING, None)):
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms"
        )
    return (key or _DEMO_KEY).encode()


def with_piece_checksums(pieces: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of each piece's token ids as 32-bit little-endian integers."""
    storage_dtype = token_id_dtype(vocabulary.id_bytes)

    def compute_checksums(binary_ids: pa.Array) -> dict:
        ids, offsets = Ragged.from_binary(binary_ids, storage_dtype)
        return {
            "ids_crc32": list(
                map(zlib.crc32, Ragged(ids.astype("<u4"), offsets).rows())
            )
        }

    return with_computed_columns(
        pieces, F.col("ids"), compute_checksums, "ids_crc32 long"
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
