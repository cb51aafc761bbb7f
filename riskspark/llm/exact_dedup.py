"""Exact deduplication in three stages, avoiding skew from large duplicate groups.

1. Each task pre-aggregates identical texts within each input batch.
2. The local groups are merged by digest and salt, spreading a hot key across all salts.
3. The per-salt groups are merged by digest, with at most one row per text and salt.

Digests are only used as shuffle keys. Every stage compares full texts, so a hash collision never
merges distinct texts.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.batches import Batches, map_batches, sanitize_text
from riskspark.llm.tables import get_shuffle_partitions, stored, semi_join, anti_join

# Matches whitespace runs (ASCII-only in Java regex), except single spaces, which need no change.
_IRREGULAR_SPACE = r"\s(?:\s++|(?<! ))"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every input row.

    Texts of any length are duplicates if they match after collapsing each run of ASCII whitespace
    to one space. Null text is treated as empty. In each group, the row with the smallest id is
    kept. Null ids sort last, and exactly one row is kept when ids tie. Empty input gives empty
    output. Columns other than `doc_id` and `text` are ignored, regardless of their names.

    `salts` defaults to the number of shuffle partitions. Neither it nor `digest` affects grouping.
    """
    salts = salts or get_shuffle_partitions(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), _normalised("text").alias("content")
    )
    local_groups = map_batches(
        texts, _combine_locally, "content string, members array<long>"
    ).select(
        "content",
        digest(F.col("content")).alias("digest"),
        F.pmod(F.xxhash64(F.array_min("members")), F.lit(salts)).alias("salt"),
        F.array_sort("members").alias("members"),
        F.array_min("members").alias("keep_id"),
        F.size("members").alias("group_size"),
    )
    # Materialise because a retried task may batch its rows differently and assign other salts.
    local_groups = stored(local_groups, "local-winners")
    # Only digests that span multiple salts need merging again, so most texts skip a second shuffle.
    multi_salt_keys = _find_multi_salt_keys(local_groups.select("digest", "salt"))
    flagged = local_groups.join(multi_salt_keys, ["digest", "salt"], "left")

    # `variant` distinguishes texts with colliding digests and replaces the text in the join key.
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    by_salt = _merge_duplicate_groups(flagged, "digest", "salt").withColumn(
        "variant", variant
    )
    content_to_merge = F.when(F.col("wins") & F.col("contested"), F.col("content"))
    by_salt = stored(by_salt.withColumn("content", content_to_merge), "salt-winners")

    join_keys = ["digest", "salt", "variant"]
    result = F.struct("keep_id", "group_size", "wins")
    by_digest = _merge_duplicate_groups(by_salt.filter("content IS NOT NULL"), "digest")
    merged = by_salt.join(
        by_digest.select(*join_keys, result.alias("overall")), join_keys, "left"
    )
    final_result = F.coalesce("overall", result)
    return merged.select("*", F.posexplode("members").alias("place", "doc_id")).select(
        "doc_id",
        final_result["keep_id"].alias("keep_id"),
        final_result["group_size"].alias("group_size"),
        (final_result["wins"] & F.col("wins") & (F.col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all original columns unchanged."""
    duplicates = stored(find_exact_duplicates(docs).filter("NOT kept"), "exact-copies")
    # Include the digest in the join key, since an id may be null or shared by different texts.
    join_keys = ["doc_id", "digest"]
    keyed = docs.select(
        "doc_id",
        sha256(_normalised("text")).alias("digest"),
        F.struct("*").alias("row"),
    )
    deduped = anti_join(keyed, duplicates.select(*join_keys))
    tied_keys = duplicates.filter("doc_id <=> keep_id").select(*join_keys)
    if not tied_keys.isEmpty():
        deduped = deduped.unionByName(
            semi_join(keyed, tied_keys).dropDuplicates(join_keys)
        )
    return deduped.select("row.*")


def _normalised(column: str) -> Column:
    return F.regexp_replace(sanitize_text(column), _IRREGULAR_SPACE, " ")


def _combine_locally(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        groups = pa.table(batch).group_by("content", use_threads=False)
        combined = groups.aggregate([("doc_id", "list")])
        yield {"content": combined["content"], "members": combined["doc_id_list"]}


def _find_multi_salt_keys(salted_keys: DataFrame) -> DataFrame:
    n_salts = F.count("*").over(Window.partitionBy("digest"))
    return (
        salted_keys.distinct().withColumn("contested", n_salts > 1).filter("contested")
    )


def _merge_duplicate_groups(partial_groups: DataFrame, *keys: str) -> DataFrame:
    """Compute `keep_id` and `group_size` per `keys` and content, and flag the row to keep."""
    window = Window.partitionBy(*keys, "content").orderBy(F.asc_nulls_last("keep_id"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_groups.withColumns(
        {
            "keep_id": F.min("keep_id").over(full_window),
            "group_size": F.sum("group_size").over(full_window),
            "wins": F.row_number().over(window) == 1,
        }
    )
