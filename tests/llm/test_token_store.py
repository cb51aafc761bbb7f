import io
import shutil

import numpy as np
import pytest
import zstandard

from riskspark.llm import queries
from riskspark.llm.token_files import TokenFileReader, TokenFileWriter, train_dictionary
from riskspark.llm.token_store import (
    StoreSettings,
    fetch_document,
    read_token_store,
    write_token_store,
)
from riskspark.session import configured
from tests.llm.support import EDGE_CASE_ROWS, crc_of_ids, documents, generate_text


def serialize_token_file(arrays: list[bytes], dictionary: bytes) -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, dictionary, id_bytes=2, level=3)
    for doc_id, ids in enumerate(arrays):
        writer.add(doc_id, ids)
    writer.finish()
    return stream.getvalue()


@pytest.fixture(scope="module")
def short_arrays(library_ids) -> list[bytes]:
    return [
        np.array(library_ids(generate_text(30, seed)), "<u2").tobytes()
        for seed in range(700)
    ]


def test_dictionary_improves_compression_of_unseen_short_documents(short_arrays):
    dictionary = train_dictionary(short_arrays[:500], 16_384, 3)
    unseen = short_arrays[500:]
    content = serialize_token_file(unseen, dictionary)
    assert len(content) < 0.9 * len(serialize_token_file(unseen, b""))
    assert (
        list(TokenFileReader(io.BytesIO(content), dictionary).read(7, 9)) == unseen[7:9]
    )


def test_reader_rejects_mismatched_dictionary_and_corrupt_frames(short_arrays):
    dictionary = train_dictionary(short_arrays, 4096, 3)
    content = bytearray(serialize_token_file(short_arrays[:1], dictionary))
    with pytest.raises(ValueError, match="another dictionary"):
        TokenFileReader(io.BytesIO(content), b"")
    # Flip one bit to simulate corruption.
    content[80] ^= 1
    with pytest.raises(zstandard.ZstdError):
        list(TokenFileReader(io.BytesIO(content), dictionary).read(0, 1))


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, vocabulary, library_ids
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(20, doc_id)) for doc_id in range(200, 100, -2)
    ]
    docs_df = documents(spark, rows, clashing="ids file start")
    store_dir = str(tmp_path / "a store%20")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_store(
            docs_df, store_dir, vocabulary, settings=StoreSettings(file_docs=3)
        )
    assert manifest.count() >= len(rows) / 3
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        f"{store_dir}/{manifest.first().file}", f"{store_dir}/tokens/orphan.ztok"
    )

    offset = 0
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    actual = read_token_store(spark, store_dir).orderBy("start").collect()
    for row, (doc_id, text) in zip(actual, sorted_rows, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (*row[:3], ids) == (doc_id, offset, len(ids), library_ids(text))
        offset += len(ids)

    assert fetch_document(spark, store_dir, 150).tolist() == library_ids(
        generate_text(20, 150)
    )
    with pytest.raises(KeyError):
        fetch_document(spark, store_dir, 151)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_dir, vocabulary)


@pytest.mark.parametrize("texts", [[], [None] * 40])
def test_corpus_too_small_to_train_dictionary_round_trips(
    spark, folder, vocabulary, texts
):
    write_token_store(documents(spark, texts), folder, vocabulary)
    actual = read_token_store(spark, folder, id_bytes=2).collect()
    assert sorted(actual) == [(i, i, 1, b"\x01\x00") for i in range(len(texts))]


def test_stored_token_ids_match_reference_tokenizer(
    spark, tiny, tiny_texts, library_ids
):
    offset, expected = 0, []
    for doc_id, text in sorted(tiny_texts.items()):
        ids = library_ids(text)
        expected.append((doc_id, offset, len(ids), crc_of_ids(ids)))
        offset += len(ids)
    assert sorted(queries.stored_tokens(spark, tiny).collect()) == expected
