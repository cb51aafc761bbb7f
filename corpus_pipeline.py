"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, regardless of column names or null values. No stage truncates
text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm.exact_dedup import drop_exact_duplicates
from riskspark.llm.jaccard_join import drop_near_duplicates
from riskspark.llm.language_id import fit_language_model, filter_by_language_score
from riskspark.llm.packing import pack_documents
from riskspark.llm.pseudonyms import pseudonymise
from riskspark.llm.queries import get_pseudonym_key, with_piece_checksums
from riskspark.llm.tables import stored
from riskspark.llm.tokens import Vocabulary
from riskspark.sources.tables import read_with_inferred_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those it cannot classify.

    Null and empty texts are dropped. Rows with a null `lang` are excluded from training but still
    scored; if no row is labelled, all are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the smallest id.

    Null and empty texts compare equal. Null ids sort last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null and empty texts form one group. All rows with that id are kept, as are rows with a null id.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and recompute `n_chars` where the text changed.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    pseudonymised = pseudonymise(
        docs.selectExpr("text", "struct(*) AS row"), get_pseudonym_key(spark)
    )
    row = pseudonymised["row"].withField("text", pseudonymised["text"])
    if "n_chars" in docs.columns:
        n_chars = F.expr("if(n_replaced > 0, length(text), row.n_chars)")
        row = row.withField("n_chars", n_chars)
    return pseudonymised.select(row.alias("row")).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each piece's token ids and position in a 2,048-token sequence.

    All rows are packed, even with null or duplicate ids. Null or empty text yields only the EOS id.
    """
    vocabulary = Vocabulary.load(spark)
    return with_piece_checksums(pack_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared directory."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
