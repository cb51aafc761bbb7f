"""Find cliques of mutually similar shingle sets without pairwise comparisons.

Near-duplicates differ little from their core, the shingles present in most of them. Suppose two
sets are missing `m` and `m'` shingles from a core of size `c` and have `e` and `e'` extra shingles.
Their intersection is then at least `c - m - m'` and their union at most `c + e + e'`, so any two
sets satisfying

    m + threshold * e <= (1 - threshold) * c / 2

meet the Jaccard threshold and are linked. Clique membership therefore takes a single comparison
with the core, and links can be counted with a sum.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.arrays import Ragged
from riskspark.llm.batches import Batches, map_batches
from riskspark.llm.shingles import as_fraction
from riskspark.llm.tables import get_shuffle_partitions

# Maximum number of sets sampled per bucket to compute its core. A poor core matches fewer sets
# but never causes false positives.
CORE_SAMPLE_SIZE = 15


def find_cliques(
    buckets: DataFrame, shingled: DataFrame, threshold: float
) -> DataFrame:
    """Return (id, copies, clique) for sets that are close to the core of their largest bucket.

    `buckets` has (id, path, n_blocks) and `shingled` has (id, copies, shingles). The clique id is
    a hash of the core, so a clique spans all buckets with the same core. An id with multiple sets
    is included only if all of them qualify.
    """
    salt = F.pmod(F.hash("id"), F.lit(get_shuffle_partitions(buckets.sparkSession)))
    largest_bucket = F.max_by("path", F.struct("n_blocks", "path"))
    assignments = (
        buckets.groupBy("id").agg(largest_bucket.alias("path")).withColumn("salt", salt)
    )
    # Force a sort-merge join: near-duplicates compress so well that Spark would underestimate
    # the table size and broadcast it.
    shingled = shingled.hint("merge")
    cores = (
        assignments.select("path", "salt")
        .distinct()
        .join(_compute_bucket_cores(buckets, shingled), "path")
    )
    candidates = shingled.join(assignments, "id").join(
        cores.hint("merge"), ["path", "salt"]
    )
    evaluated = map_batches(
        candidates.select("id", "copies", "shingles", "core"),
        partial(_assign_clique_batches, threshold),
        "id long, copies long, clique long, is_close boolean",
    )
    all_close = F.bool_and("is_close").over(Window.partitionBy("id"))
    return (
        evaluated.withColumn("is_close", all_close).filter("is_close").drop("is_close")
    )


def build_clique_links(members: DataFrame) -> DataFrame:
    """Return (id, root, n_links): the clique's minimum id and each member's link count in it."""
    salt = F.pmod(F.hash("id"), F.lit(get_shuffle_partitions(members.sparkSession)))
    salted = members.withColumn("salt", salt)
    totals = salted.groupBy("clique").agg(
        F.min("id").alias("root"),
        F.sum("copies").alias("total"),
        F.collect_set("salt").alias("salt"),
    )
    with_totals = salted.join(
        totals.withColumn("salt", F.explode("salt")), ["clique", "salt"]
    )
    return with_totals.selectExpr("id", "root", "total - copies AS n_links")


def compute_core(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def is_close(shingles: np.ndarray, core: np.ndarray, threshold: float) -> bool:
    """Check whether a set is close enough to `core` to guarantee similarity within its clique."""
    exact_threshold = as_fraction(threshold)
    n_common = len(np.intersect1d(shingles, core, assume_unique=True))
    n_missing = len(core) - n_common
    n_extra = len(shingles) - n_common
    return 2 * (n_missing + exact_threshold * n_extra) <= (1 - exact_threshold) * len(
        core
    )


def _compute_bucket_cores(buckets: DataFrame, shingled: DataFrame) -> DataFrame:
    """Return (path, core) for each bucket, computed from a hash-based sample of its sets."""
    sample_hash = F.xxhash64("path", "id")
    samples = (
        buckets.groupBy(
            "path", F.pmod(sample_hash, F.lit(CORE_SAMPLE_SIZE)).alias("witness")
        )
        .agg(F.min_by("id", sample_hash).alias("id"))
        .join(shingled, "id")
        .dropDuplicates(["path", "witness"])
        .groupBy("path")
        .agg(F.collect_list("shingles").alias("sets"))
    )
    return map_batches(samples, _compute_core_batches, "path long, core binary")


def _compute_core_batches(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        cores = [
            compute_core(_decode_shingle_sets(sample.values)).tobytes()
            for sample in batch["sets"]
        ]
        yield {"path": batch["path"], "core": cores}


def _assign_clique_batches(threshold: float, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        pairs = list(
            zip(
                _decode_shingle_sets(batch["shingles"]),
                _decode_shingle_sets(batch["core"]),
            )
        )
        yield {
            "id": batch["id"],
            "copies": batch["copies"],
            "clique": [xxhash.xxh3_64_intdigest(core) - 2**63 for _, core in pairs],
            "is_close": [
                is_close(shingles, core, threshold) for shingles, core in pairs
            ],
        }


def _decode_shingle_sets(binary: pa.Array) -> list[np.ndarray]:
    return Ragged.from_binary(binary, np.uint64).rows()
