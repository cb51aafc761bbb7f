from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from riskspark.llm.queries import PSEUDONYM_KEY_SETTING
from riskspark.llm.tables import stored
from riskspark.operators.frames import create_small_dataframe
from riskspark.session import configured
from tests.llm.support import generate_text

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, row string"
)
FRENCH_SYLLABLES = "é è eau oi que ment".split()
# The email address and key are synthetic test values.
ADDRESS = "jo.doe@example.com"
KEY = "a key that is only for this test"


@pytest.fixture(autouse=True)
def keyed_session(spark):
    with configured(spark, {PSEUDONYM_KEY_SETTING: KEY}):
        yield


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, library_ids):
    texts = {doc_id: generate_text(120, doc_id) for doc_id in range(10)}
    texts |= {
        doc_id: generate_text(120, doc_id, FRENCH_SYLLABLES) for doc_id in range(10, 20)
    }
    texts |= {
        20: None,
        21: "12 34",
        22: texts[1].replace(" ", "\n"),
        23: texts[2] + " bade",
    }
    texts |= {24: f"{generate_text(3000, 24)} {ADDRESS} on 3 March 1984"}
    langs = dict.fromkeys(range(10), "en") | dict.fromkeys(range(10, 20), "fr")
    rows = [
        (i, text, langs.get(i), None, text and len(text), "x")
        for i, text in texts.items()
    ]
    docs = source_df = create_small_dataframe(spark, [*rows, rows[5]], SCHEMA)

    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, "unused"), name)
        assert docs.dtypes == source_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = list(range(20))
    assert doc_ids_by_stage == [
        sorted([*clean_ids, 5, 22, 23, 24]),
        [*clean_ids, 23, 24],
        [*clean_ids, 24],
        [*clean_ids, 24],
    ]
    *unchanged, pii_row = final_rows = sorted(docs.collect())
    assert unchanged == rows[:20]
    assert ADDRESS not in pii_row.text and pii_row.n_chars == len(pii_row.text)

    token_ids = defaultdict(list)
    for piece in sorted(corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()):
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u2").tolist()
    assert token_ids == {row.doc_id: library_ids(row.text) for row in final_rows}


def test_near_duplicates_are_looked_up_once_across_runs(spark, monkeypatch):
    dataframe_cls, joins = type(spark.range(0)), []

    def join_spy(*args, original_join=dataframe_cls.join):
        joins.append(original_join(*args))
        return joins[-1]

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    rows = [(doc_id, f"{generate_text(200, 1)} edit{doc_id}") for doc_id in range(400)]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    assert (
        corpus_pipeline.remove_near_copies(spark, docs, "unused").collect() == rows[:1]
    )
    lookups = [df for df in joins if df.columns[0] == "id"]
    assert max(df.count() for df in lookups if "samples" in df.columns) <= len(rows)


def test_empty_corpus_returns_no_pieces(spark, folder):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
