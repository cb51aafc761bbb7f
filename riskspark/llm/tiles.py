"""All-pairs comparison within the buckets of a similarity join, in tiles of bounded size.

A bucket contains one or more blocks of sets, and a tile compares a block with itself or another.
Two sets may share many buckets, so each pair is assigned to the bucket with the smallest path.
Every set carries a list of its earlier buckets, which deduplicates pairs without materializing
them. The list also includes cliques, whose pairs have already been counted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskspark.llm.arrays import Ragged
from riskspark.llm.batches import Batches
from riskspark.llm.components import local_components
from riskspark.llm.shingles import N_SAMPLES, as_fraction, compute_intersection_sizes

TILE_KEYS = ("path", "low_block", "high_block")
TILE_ASSIGNMENT_SCHEMA = (
    "id long, path long, low_block int, high_block int, block int, earlier array<long>"
)
LINKS_SCHEMA = "id long, root long, n_links long"

# A tile's row range in its batch, followed by its left and right sides relative to that range.
Tile = tuple[slice, slice, slice]


def screen(min_agreements: int, batches: Batches) -> Iterator[pa.Table]:
    """Filter tile assignments to those in at least one candidate pair.

    A candidate pair matches on at least `min_agreements` sketch samples and shares no earlier bucket.
    """
    for batch, tiles in _rebatch_by_tile(batches):
        sketches = Ragged.from_binary(batch["sketch"], np.uint8).values.reshape(
            -1, N_SAMPLES
        )
        earlier_buckets = _list_column_to_arrays(batch["earlier"])
        has_candidate = np.zeros(len(batch), bool)
        for rows, left, right in tiles:
            is_candidate = (
                _count_agreements(sketches[rows][left], sketches[rows][right])
                >= min_agreements
            )
            if left == right:
                np.fill_diagonal(is_candidate, False)
            if is_candidate.any():
                is_candidate &= (
                    compute_intersection_sizes(earlier_buckets[rows], left, right) == 0
                )
                has_candidate[rows][left] |= is_candidate.any(axis=1)
                has_candidate[rows][right] |= is_candidate.any(axis=0)
        yield batch.filter(has_candidate)


def verify(threshold: float, batches: Batches) -> Iterator[dict]:
    """Link the sets in each tile whose exact Jaccard similarity is at least `threshold`.

    For each linked set, yield its number of similar documents and the minimum id in its connected
    component, both within the tile.
    """
    min_jaccard = as_fraction(threshold)
    for batch, tiles in _rebatch_by_tile(batches):
        shingles = Ragged.from_binary(batch["shingles"], np.uint64)
        sets = shingles.rows()
        sizes = shingles.lengths
        earlier_buckets = _list_column_to_arrays(batch["earlier"])
        ids = batch["id"].to_numpy()
        copies = batch["copies"].to_numpy()
        roots = ids.copy()
        n_links = np.zeros(len(batch), np.int64)
        for rows, left, right in tiles:
            intersection = compute_intersection_sizes(sets[rows], left, right)
            union = sizes[rows][left, None] + sizes[rows][None, right] - intersection
            adjacency = (
                intersection * min_jaccard.denominator >= union * min_jaccard.numerator
            )
            adjacency &= (
                compute_intersection_sizes(earlier_buckets[rows], left, right) == 0
            )
            if left == right:
                adjacency = np.triu(adjacency, 1)
            n_links[rows][left] += adjacency @ copies[rows][right]
            n_links[rows][right] += copies[rows][left] @ adjacency

            unique_ids, rank = np.unique(ids[rows], return_inverse=True)
            src, dst = adjacency.nonzero()
            component_roots = local_components(
                len(unique_ids), rank[left][src], rank[right][dst]
            )
            roots[rows] = unique_ids[component_roots[rank]]
        has_links = n_links > 0
        yield {
            "id": ids[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Rebatch rows so that no tile spans two batches. Input must be sorted by tile and block."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        *complete_tiles, last_tile = _split_into_tiles(batch)
        remainder = batch[last_tile[0]]
        if complete_tiles:
            yield batch[: last_tile[0].start], complete_tiles
    if remainder is not None:
        yield remainder, _split_into_tiles(remainder)


def _split_into_tiles(batch: pa.RecordBatch) -> list[Tile]:
    path, low, high = (batch[name].to_numpy() for name in TILE_KEYS)
    key_changed = (
        (path[1:] != path[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    )
    starts = np.flatnonzero(np.append(True, key_changed))
    left_sizes = np.add.reduceat(
        (batch["block"].to_numpy() == low).astype(np.int64), starts
    )
    tiles = []
    bounds = [*starts.tolist(), len(path)]
    for start, stop, left_size in zip(bounds, bounds[1:], left_sizes.tolist()):
        right = slice(0 if low[start] == high[start] else left_size, stop - start)
        tiles.append((slice(start, stop), slice(0, left_size), right))
    return tiles


def _list_column_to_arrays(column: pa.ListArray) -> list[np.ndarray]:
    return Ragged(column.values.to_numpy(), column.offsets.to_numpy()).rows()


def _count_agreements(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), 16):
        matches = left[start : start + 16, None] == right[None]
        counts[start : start + 16] = matches.view(np.uint8).sum(axis=2, dtype=np.uint8)
    return counts
