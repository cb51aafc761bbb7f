"""Jaccard similarity self-join over word shingles, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen (2018), "Scalable and Robust Set Similarity Join":

1. Identical shingle sets are deduplicated, and each is represented by its MinHash samples.
2. Each run starts with all sets in one bucket. A bucket picks random sample positions and splits
   on each set's token at those positions. Oversized child buckets are split recursively.
3. Runs are repeated until the target recall is met at the maximum bucket depth reached.
4. Large buckets that splitting cannot shrink contain near-duplicates. Sets close to a common core
   form a clique, whose links are counted in linear time.
5. All remaining pairs in the leaf buckets are compared by brute force, in tiles distributed across
   the executors: first on sketches, then on full shingle sets.

Shingles are shuffled only in the last two steps, and only for texts with a candidate match.
Pairs are never materialized as rows.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm import tiles
from riskspark.llm.batches import map_batches, sanitize_text, with_computed_columns
from riskspark.llm.cliques import build_clique_links, find_cliques
from riskspark.llm.components import connected_components
from riskspark.llm.path_recall import min_agreements, runs_needed
from riskspark.llm.shingles import N_SAMPLES, min_hash_samples, shingle_sets
from riskspark.llm.tables import get_shuffle_partitions, stored, semi_join, anti_join

# The initial run count assumes this depth. Buckets at `MAX_DEPTH` fall back to brute force.
PLANNED_DEPTH = 12
MAX_DEPTH = 32
# Splitting gains little once a bucket's mean similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.8
# Number of salts for joining bucket stats back to sets. Salts in use are stored as bits of a long.
_BUCKET_SALTS = 64
# Samples are truncated to their high bytes, which barely affect which sample is selected. This
# many bytes keeps collisions between unrelated sets rare, even among tens of billions.
_TOKEN_BYTES = 5


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for the similarity join.

    `recall` applies to pairs exactly at the threshold in the deepest bucket; other pairs have
    higher recall. Buckets of up to `bucket_sets` sets are not split. Larger buckets that cannot be
    split are compared in blocks of about `block_sets` sets and at most about `block_shingles`
    shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    seed: int = 0
    bucket_sets: int = 256
    block_sets: int = 512
    block_shingles: int = 1_000_000


def cluster_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, class_id, n_links) per row with a non-null id.

    Two documents are linked if their similarity is at least the threshold; every link is verified
    exactly. `n_links` counts a document's matches, including exact duplicates, and `class_id` is
    the smallest id in its connected component.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than one
    shingle matches only texts with the same words, so null and empty texts match each other.
    Repeated rows count as duplicates. Different texts with the same id share a cluster and their
    links to other texts.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    schema = "digest binary, size long, samples binary, sketch binary"
    salt = F.pmod(F.xxhash64("id"), F.lit(get_shuffle_partitions(docs.sparkSession)))
    signatures = with_computed_columns(
        texts, F.col("text"), partial(_minhash_batch, settings), schema
    )
    signatures = stored(signatures.drop("text").withColumn("salt", salt), "samples")
    sets = stored(_deduplicate_sets(signatures), "sets")

    links = stored(
        _find_links(_assign_buckets(sets, settings), sets, texts, settings), "links"
    )
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        sets.join(link_counts, "id", "left")
        .join(connected_components(links), "id", "left")
        .selectExpr(
            "digest",
            "explode(salts) AS salt",
            "nvl(root, id) AS class_id",
            "nvl(n_links, 0) + copies - 1 AS n_links",
        )
    )
    doc_keys = signatures.selectExpr("id AS doc_id", "digest", "salt")
    return doc_keys.join(clusters, ["digest", "salt"]).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the rows whose id is null or the smallest in their cluster, unchanged."""
    duplicate_ids = (
        cluster_similar_documents(docs, settings)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return anti_join(docs, stored(duplicate_ids, "near-copies"))


def _minhash_batch(settings: JoinSettings, texts: pa.Array) -> dict:
    sets = shingle_sets(texts, settings.shingle_words)
    samples = (
        min_hash_samples(sets, settings.seed).astype(">u8")[..., None].view(np.uint8)
    )
    return {
        "digest": list(map(xxhash.xxh3_128_digest, sets)),
        "size": list(map(len, sets)),
        "samples": [row.tobytes() for row in samples[..., :_TOKEN_BYTES]],
        "sketch": [row.tobytes() for row in samples[..., 0]],
    }


def _shingle_batch(settings: JoinSettings, texts: pa.Array) -> dict:
    sets = shingle_sets(texts, settings.shingle_words)
    return {
        "digest": list(map(xxhash.xxh3_128_digest, sets)),
        "shingles": [shingles.tobytes() for shingles in sets],
    }


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct set. `salts` avoids skew when joining back to the documents."""
    return signatures.groupBy("digest", "size", "samples", "sketch").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.collect_set("salt").alias("salts"),
    )


def _assign_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return (id, size, path, salt, n_blocks) for each set in each non-singleton leaf bucket."""
    leaves = []
    completed_runs = 0
    depth = PLANNED_DEPTH
    while completed_runs < (
        required_runs := runs_needed(settings.threshold, settings.recall, depth)
    ):
        levels = _split_buckets(sets, range(completed_runs, required_runs), settings)
        leaves = leaves + levels
        completed_runs = required_runs
        depth = max(depth, len(levels))
    return reduce(DataFrame.union, leaves)


def _split_buckets(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> list[DataFrame]:
    """Return the leaf buckets of `runs` by depth, splitting all buckets at each depth together."""
    roots = F.explode(
        F.array(*[F.xxhash64(F.lit(settings.seed), F.lit(run)) for run in runs])
    )
    # Nearly all sets need only one split, so drop the samples to shrink the first shuffle.
    members = _split(sets.withColumn("path", roots), settings.threshold).drop("samples")
    levels = []
    while True:
        members = members.withColumn("salt", F.pmod(F.hash("id"), F.lit(_BUCKET_SALTS)))
        bucket_stats = _compute_bucket_stats(
            members, settings, is_last=len(levels) + 1 == MAX_DEPTH
        )
        assigned = members.join(bucket_stats, ["path", "salt"])
        if levels:
            assigned = assigned.withColumn(
                "samples", F.when(F.col("crowded"), F.col("samples"))
            )
        assigned = stored(assigned, "buckets")
        levels.append(
            assigned.filter("NOT crowded").select(
                "id", "size", "path", "salt", "n_blocks"
            )
        )
        oversized = assigned.filter("crowded")
        if oversized.isEmpty():
            return levels
        if "samples" in oversized.columns:
            members = _split(oversized, settings.threshold)
        else:
            # Materialize so the stats aggregation and the join do not each repeat the lookup.
            members = stored(
                _split(_join_samples(oversized, sets), settings.threshold), "members"
            )


def _join_samples(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Return (id, samples, size, path), looking up each set only once across all runs."""
    assignments_by_id = assignments.groupBy("id").agg(
        F.collect_list(F.struct("size", "path")).alias("places")
    )
    joined = assignments_by_id.join(sets.select("id", "samples"), "id")
    return joined.selectExpr("id", "samples", "inline(places)")


def _split(members: DataFrame, threshold: float) -> DataFrame:
    """Extend each path with the set's tokens at sample positions chosen by hashing the path.

    Each path picks `1 / threshold` positions on average, so a similar pair is expected to share
    one child bucket.
    """
    extra_probability, base_draws = math.modf(1 / threshold)
    has_extra_draw = (
        F.pmod(F.xxhash64("path"), F.lit(2**20)) < extra_probability * 2**20
    )
    draw = F.explode(F.sequence(F.lit(1), int(base_draws) + has_extra_draw.cast("int")))
    token = _sample_token_at(
        F.col("samples"), F.pmod(F.hash("path", "draw"), F.lit(N_SAMPLES))
    )
    return members.withColumn("draw", draw).select(
        "id", "size", "samples", F.xxhash64("path", "draw", token).alias("path")
    )


def _sample_token_at(samples: Column, place: Column) -> Column:
    return samples.substr(_TOKEN_BYTES * place + 1, F.lit(_TOKEN_BYTES))


def _compute_bucket_stats(
    members: DataFrame, settings: JoinSettings, is_last: bool
) -> DataFrame:
    """Return (path, salt, crowded, n_blocks) for each salt used in each non-singleton bucket."""
    n_sets = F.count("*")
    should_split = (n_sets > settings.bucket_sets) & F.lit(not is_last)
    if "samples" in members.columns:
        should_split &= _estimate_mean_similarity() < DENSE_SHARE * settings.threshold
    used_salts = (
        f"filter(sequence(0, {_BUCKET_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    return (
        members.groupBy("path")
        .agg(
            n_sets.alias("n_sets"),
            should_split.alias("crowded"),
            _blocks_needed(n_sets, F.sum("size"), settings).alias("n_blocks"),
            F.expr("bit_or(shiftleft(1L, salt)) AS salts"),
        )
        .filter("n_sets > 1")
        .withColumn("salt", F.explode(F.expr(used_salts)))
        .drop("n_sets", "salts")
    )


def _blocks_needed(
    n_sets: Column, n_shingles: Column, settings: JoinSettings
) -> Column:
    load = F.greatest(
        n_sets / settings.block_sets, n_shingles / settings.block_shingles
    )
    return F.least(F.ceil(load), n_sets).cast("int")


def _estimate_mean_similarity() -> Column:
    """Return an aggregate that estimates a bucket's mean similarity from three random sets."""
    signatures = [
        F.min_by("samples", F.xxhash64("path", "id", F.lit(seed))) for seed in range(3)
    ]

    def count_matches(left: Column, right: Column) -> Column:
        positions = F.sequence(F.lit(0), F.lit(N_SAMPLES - 1))
        return F.size(
            F.filter(
                positions,
                lambda i: _sample_token_at(left, i) == _sample_token_at(right, i),
            )
        )

    return sum(count_matches(*pair) for pair in combinations(signatures, 2)) / (
        3 * N_SAMPLES
    )


def _find_links(
    buckets: DataFrame, sets: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the verified links from all buckets as `tiles.LINKS_SCHEMA` rows."""
    large_buckets = buckets.filter("n_blocks > 1")
    shingled = _join_shingles(
        stored(large_buckets.select("id").distinct(), "crowd"), sets, texts, settings
    )
    cliques = stored(
        find_cliques(large_buckets, stored(shingled, "shingles"), settings.threshold),
        "cliques",
    )

    memberships = cliques.select("id", "clique").distinct()
    small_buckets = buckets.filter("n_blocks = 1").selectExpr(
        "id", "path", "0 AS block", "1 AS n_opposite"
    )
    assignments = small_buckets.union(
        _assign_blocks(large_buckets.join(memberships, "id", "left"), settings)
    )
    sketches = sets.select("id", "sketch").join(memberships, "id", "left")
    candidates = stored(
        _filter_tile_candidates(assignments, sketches, settings.threshold), "candidates"
    )

    # The number of tiles per set grows with bucket size, so join shingles before exploding to tiles.
    other_blocks = F.collect_list(F.expr("low_block + high_block - block")).alias(
        "others"
    )
    grouped = candidates.groupBy("id", "path", "block", "earlier").agg(other_blocks)
    tiled = _assign_tiles(
        _join_shingles(grouped, sets, texts, settings), "copies", "shingles"
    )
    verified = map_batches(
        tiled, partial(tiles.verify, settings.threshold), tiles.LINKS_SCHEMA
    )
    return verified.unionByName(build_clique_links(cliques))


def _join_shingles(
    df: DataFrame, sets: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Join each set's `copies` and `shingles` to `df` on id."""
    matched_texts = semi_join(texts, df.select("id").distinct())
    shingle_fn = partial(_shingle_batch, settings)
    shingled = with_computed_columns(
        matched_texts, F.col("text"), shingle_fn, "digest binary, shingles binary"
    )
    # Deduplicate, since repeated input rows produce the same set more than once.
    shingled = shingled.drop("text").repartition("id", "digest").distinct()
    keyed = df.join(sets.select("id", "digest", "copies"), "id")
    return keyed.join(shingled.hint("merge"), ["id", "digest"]).drop("digest")


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign sets to blocks and return (id, path, block, n_opposite).

    Each set is compared with the blocks whose index is below `n_opposite`. A bucket's largest
    clique occupies its last blocks, which are not compared with each other.
    """
    clique_stats = members.groupBy("path", "clique").agg(
        F.count("*").alias("n_sets"), F.sum("size").alias("size")
    )
    largest = F.max(F.when(F.isnotnull("clique"), F.struct("n_sets", "size", "clique")))
    n_sets = F.zeroifnull(largest["n_sets"])
    size = F.zeroifnull(largest["size"])
    layouts = clique_stats.groupBy("path").agg(
        largest["clique"].alias("top_clique"),
        _blocks_needed(n_sets, size, settings).alias("n_closed"),
        _blocks_needed(F.sum("n_sets") - n_sets, F.sum("size") - size, settings).alias(
            "n_open"
        ),
    )
    layouts = layouts.withColumn("salt", F.explode(F.lit(list(range(_BUCKET_SALTS)))))
    row_hash = "xxhash64(id, path)"
    in_top_clique = "clique = top_clique"
    return members.join(layouts, ["path", "salt"]).selectExpr(
        "id",
        "path",
        f"int(if({in_top_clique}, n_open + pmod({row_hash}, n_closed), pmod({row_hash}, n_open))) AS block",
        f"if({in_top_clique}, n_open, n_open + n_closed) AS n_opposite",
    )


def _filter_tile_candidates(
    assignments: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return a `tiles.TILE_ASSIGNMENT_SCHEMA` row per set and tile with a new sketch match."""
    set_assignments = F.collect_set(F.struct("path", "block", "n_opposite")).alias(
        "places"
    )
    earlier = F.array_append(
        F.filter("paths", lambda path: path < F.col("path")), F.col("clique")
    )
    with_sketches = (
        assignments.groupBy("id")
        .agg(set_assignments)
        .join(sketches, "id")
        .selectExpr("id", "sketch", "clique", "places.path AS paths", "inline(places)")
        .filter("n_opposite > 0")
        .withColumn("earlier", F.array_compact(earlier))
        .withColumn("others", F.sequence(F.lit(0), F.col("n_opposite") - 1))
    )
    screen_fn = partial(tiles.screen, min_agreements(threshold))
    return map_batches(
        _assign_tiles(with_sketches, "sketch"), screen_fn, tiles.TILE_ASSIGNMENT_SCHEMA
    ).distinct()


def _assign_tiles(assignments: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit a row per tile pairing `block` with one of `others`, partitioned and sorted by tile."""
    tiled = (
        assignments.withColumn("other", F.explode("others"))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .select("id", *tiles.TILE_KEYS, "block", "earlier", *extra_columns)
    )
    # Use a fixed partition count, since a tile's compute cost is high relative to its byte size.
    partitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), *tiles.TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*tiles.TILE_KEYS, "block")
