import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from riskspark.llm import queries
from riskspark.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from riskspark.llm.letter_ngrams import (
    N_FEATURES,
    vectorize_text,
    fit_svm,
    compute_margins,
    ngram_features,
)
from riskspark.operators.frames import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import index_by_key

# Synthetic languages with real language codes. Languages in a family differ by a syllable or two.
SYLLABLES = {
    "da": "ik ke og het jeg af øj".split(),
    "nb": "ik ke og het jeg av øy".split(),
    "sv": "ik ke och het jag av øy".split(),
    "es": "la de que ra mi ción".split(),
    "pt": "la de que ra mi ção".split(),
    "ja": "の に は を た 語".split(),
}


def create_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(30, seed, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    return create_labelled_df(
        spark, [*rows, *rows[:1] * 100, (None, "text"), ("da", None), ("es", "123")]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, rows_per_side=30)


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 5)).astype(np.float32)
    labels = np.where(x @ [1, -2, 0, 0, 1] + rng.normal(size=200) > 0, 1, -1)
    actual = fit_svm([(np.arange(5), row) for row in x], labels.tolist(), cost=0.1)[:5]
    expected = np.zeros(5)
    for _ in range(2000):
        expected -= 0.01 * (
            expected - 0.2 * (labels * np.maximum(1 - labels * (x @ expected), 0)) @ x
        )
    assert actual == approx(expected, abs=0.03)


def test_margins_include_all_blocks_of_long_text():
    text = generate_text(25_000)
    weights = np.random.default_rng(1).normal(size=(2, N_FEATURES))
    blocks, (features, values) = list(ngram_features(text)), vectorize_text(text)
    assert len(blocks) > 1 and sum(map(len, blocks)) == 4 * (len(text) + 2) - 6
    assert compute_margins(weights, blocks) == approx(
        weights[:, features] @ values, rel=1e-4
    )


def test_distinguishes_languages_within_a_family(model):
    assert {
        family: classifier.names for family, classifier in model.languages.items()
    } == {
        "germanic": ("da", "nb", "sv"),
        "romance": ("es", "pt"),
        "other": ("ja",),
    }
    for lang, syllables in SYLLABLES.items():
        assert {
            model.predict(generate_text(12, seed, syllables))[0]
            for seed in range(100, 130)
        } == {lang}
    mixed_text = (
        generate_text(200, 1, SYLLABLES["es"])
        + " "
        + generate_text(30_000, 1, SYLLABLES["sv"]).upper()
    )
    assert model.predict(mixed_text) == ("sv", approx(1), "germanic")


def test_model_is_independent_of_partitioning(examples, model):
    retrained = fit_language_model(examples.repartition(3), rows_per_side=30)
    assert (retrained.families.weights == model.families.weights).all()


def test_duplicates_do_not_bias_rare_language_training_sample(spark):
    common = [("es", generate_text(30, seed, SYLLABLES["es"])) for seed in range(2000)]
    rare = [("pt", generate_text(30, seed, SYLLABLES["pt"])) for seed in range(20)]
    baseline, with_duplicates = (
        fit_language_model(
            create_labelled_df(spark, common + rare + rare[:1] * n_duplicates),
            rows_per_side=30,
        )
        for n_duplicates in (0, 1000)
    )
    assert (
        with_duplicates.languages["romance"].weights
        == baseline.languages["romance"].weights
    ).all()
    unseen = [generate_text(12, seed, SYLLABLES["pt"]) for seed in range(100, 130)]
    assert {with_duplicates.predict(text)[0] for text in unseen} == {"pt"}


def test_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "12 + 3 = 15 🙂"),
        (21, generate_text(20, 99, SYLLABLES["pt"])),
    ]
    docs = documents(spark, rows, clashing="score family row")
    for row in identify_languages(docs, model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} & {1, 2, 3, 20, 21} == {21}
    assert identify_languages(docs.limit(0), model).collect() == []


def test_fits_model_with_zero_or_one_language(spark):
    assert fit_language_model(create_labelled_df(spark, [])).predict("word") == (
        "und",
        0,
        None,
    )
    assert fit_language_model(create_labelled_df(spark, [("en", "a")])).predict(
        "b"
    ) == ("en", 1, "germanic")
    assert (
        fit_language_model(
            create_labelled_df(spark, [("en", "a"), ("de", None)])
        ).predict("a")[0]
        == "en"
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, small, folder):
    ground_truth = pq.read_table(f"{small}/documents.parquet").to_pylist()
    predictions = index_by_key(queries.predicted_languages(spark, small), "doc_id")
    held_out = [
        row for row in ground_truth if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    ids = [row["doc_id"] for row in held_out]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == set(ids)
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.98
    )

    docs = spark.read.parquet(f"{small}/documents.parquet")
    corrupted_labels = F.when(F.col("doc_id").isin(ids), "xx").otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_labels).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert (
        index_by_key(queries.predicted_languages(spark, folder), "doc_id")
        == predictions
    )
