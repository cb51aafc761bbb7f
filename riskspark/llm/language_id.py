"""Two-stage language identification: predict the family, then the language within it.

Each stage is a vote among one-vs-one linear SVMs. The classifier for two related languages is
trained on those two alone, so its weights focus on the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.batches import (
    distribute_package,
    sanitize_text,
    with_computed_columns,
)
from riskspark.llm.letter_ngrams import (
    vectorize_text,
    fit_svm,
    compute_margins,
    ngram_features,
)
from riskspark.operators.frames import create_small_dataframe

UNDETERMINED = "und"
# Related languages by ISO 639-1 code. All other labels fall into `OTHER_FAMILY`.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
OTHER_FAMILY = "other"
# Limits the broadcast size: each binary classifier has 256 KiB of weights.
MAX_CLASSIFIERS = 1024

# Lengths in words of the excerpts added to the training data to handle short texts.
_EXCERPT_WORDS = (1, 2, 4, 8, 24)
_PREDICTION_SCHEMA = "lang_pred string, score double, family string"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier over `names` with one weight row per pair. Positive margins favor the first."""

    names: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: Sequence[np.ndarray]) -> tuple[str, float]:
        """Return the class with the most votes and a logistic score of its minimum margin.

        Ties are broken by the larger minimum margin, then by order in `names`.
        """
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = {name: [] for name in self.names}
        pair_margins = zip(
            combinations(self.names, 2),
            compute_margins(self.weights, features).tolist(),
        )
        for (first, second), margin in pair_margins:
            margins[first].append(margin)
            margins[second].append(-margin)
        best = max(
            margins,
            key=lambda name: (sum(m > 0 for m in margins[name]), min(margins[name])),
        )
        return best, float(1 + np.tanh(1.5 * min(margins[best]))) / 2


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float, str | None]:
        features = list(ngram_features(text))
        if not features or not self.languages:
            return UNDETERMINED, 0.0, None
        family, family_score = self.families.decide(features)
        language, score = self.languages[family].decide(features)
        return language, family_score * score, family


def fit_language_model(
    labelled: DataFrame,
    rows_per_side: int = 1500,
    cost: float = 1.0,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model on `text` and `lang`. Rows with no label or no letters add no training signal.

    Each binary classifier is trained in its own task, on at most `rows_per_side` distinct full
    texts per class. Texts are sampled by hash, stratified evenly across a family's languages.
    Duplicate training rows do not affect the model.
    """
    spark = labelled.sparkSession
    examples = labelled.filter("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    examples = examples.withColumn("lot", F.xxhash64("text"))
    distinct_counts = examples.groupBy("lang").agg(F.count_distinct("lot"))
    # Bound the collect: this many languages would fail the classifier limit below anyway.
    counts = dict(distinct_counts.limit(MAX_CLASSIFIERS + 2).collect())
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for language in sorted(counts):
        languages_by_family[family_by_language.get(language, OTHER_FAMILY)].append(
            language
        )

    # Class-to-languages maps: one for the family classifier, followed by one per family.
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in codes}
            for codes in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need over {MAX_CLASSIFIERS} machines; name more families"
        )
    assignments = [
        (language, classifier_id, sign, max(rows_per_side // len(class_languages), 1))
        for classifier_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    distribute_package(spark)
    trained = (
        _sample_per_language(examples, counts, rows_per_side)
        .join(
            F.broadcast(
                create_small_dataframe(
                    spark, assignments, "lang string, machine int, sign int, quota int"
                )
            ),
            "lang",
        )
        .filter("place <= quota")
        .repartitionById(max(len(class_pairs), 1), F.col("machine"))
        .groupBy("machine")
        .applyInArrow(
            lambda table: _fit_binary_classifier(table, cost),
            "machine int, weights binary",
        )
    )
    weight_rows = (
        np.frombuffer(row.weights, np.float32) for row in sorted(trained.collect())
    )
    classifiers = [
        OneVsOneClassifier(
            tuple(names), np.array([next(weight_rows) for _ in combinations(names, 2)])
        )
        for names in class_maps
    ]
    return LanguageModel(
        classifiers[0], dict(zip(languages_by_family, classifiers[1:]))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `family` and `score` (0 to 1), predicted from `text` alone.

    The score increases with the margins of both stages; it ranks predictions but is not a
    calibrated probability. Null texts and texts without letters get `und`, a score of 0 and a null
    family, as do all texts if the model has no languages. Texts are never truncated, identical
    texts get identical predictions, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        sanitize_text(),
        partial(_predict_batch, broadcast_model),
        _PREDICTION_SCHEMA,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with an identified language scoring at least `min_score`, unchanged."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _sample_per_language(
    examples: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample somewhat more than `sample_size` distinct texts per language, ranked in `place`.

    Duplicates share a hash (`lot`), so the sampling rate uses `counts` of distinct texts rather
    than row counts.
    """
    counts_df = create_small_dataframe(
        examples.sparkSession, counts.items(), "lang string, n_texts long"
    )
    return (
        examples.join(F.broadcast(counts_df), "lang")
        .filter(F.pmod("lot", "n_texts") < 1.5 * sample_size)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
    )


def _fit_binary_classifier(examples: pa.Table, cost: float) -> pa.Table:
    vectors, labels = [], []
    for row in examples.sort_by(
        [("lot", "ascending"), ("lang", "ascending")]
    ).to_pylist():
        for text in _augment_with_excerpts(row["text"], row["lot"]):
            vectors.append(vectorize_text(text))
            labels.append(row["sign"])
    weights = fit_svm(vectors, labels, cost)
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _augment_with_excerpts(text: str, text_hash: int) -> Iterator[str]:
    yield text
    words = text.split()
    for size in _EXCERPT_WORDS:
        if size < len(words):
            start = text_hash % (len(words) - size + 1)
            yield " ".join(words[start : start + size])


def _predict_batch(shared, texts: pa.Array) -> dict:
    languages, scores, families = zip(*map(shared.value.predict, texts.to_pylist()))
    return {"lang_pred": languages, "score": scores, "family": families}
