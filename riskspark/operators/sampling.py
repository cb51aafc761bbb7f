"""Stratified splits and folds of exact size.

Each class is ordered by a seeded hash of the key and split at exact positions. Only the boundary
rows are collected. Each row is then assigned by comparing it with those boundaries, so the table is
neither shuffled nor sorted, and the result does not depend on partitioning or recomputation.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.frames import create_small_dataframe, summarise_columns

SEED = 42
TEST_PERCENT = 20
FOLDS = 3

# Hashes are counted in 2^12 ranges; only ranges that contain a split boundary are sorted.
_RANGE_BITS = 12

ClassSizes = dict[int, int]


def stratified_split(
    df: DataFrame,
    key_col: str,
    label: str,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name` (train or test) to rows with a unique `key_col` and a non-null `label`.

    The test set has `test_percent` of the rows, rounded up and allocated across classes by the
    largest remainder method. Ties go to the lower class.
    """

    def allocate_test_sizes(sizes: ClassSizes) -> dict[int, list[int]]:
        n = sum(sizes.values())
        n_test = -(-n * test_percent // 100)
        quotas = {value: n_test * size // n for value, size in sizes.items()}
        by_remainder = sorted(
            sizes, key=lambda value: (-(n_test * sizes[value] % n), value)
        )
        for value in by_remainder[: n_test - sum(quotas.values())]:
            quotas[value] += 1
        return {value: [quota] for value, quota in quotas.items()}

    split_index = _assign_split_index(
        df, key_col, label, f"split {seed}", allocate_test_sizes
    )
    return df.withColumn(
        "split_name", F.when(split_index == 0, "test").otherwise("train")
    )


def stratified_folds(
    df: DataFrame, key_col: str, label: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column. Fold sizes within a class differ by at most one."""

    def get_fold_boundaries(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            value: [n * i // folds for i in range(1, folds)]
            for value, n in sizes.items()
        }

    return df.withColumn(
        "fold",
        _assign_split_index(df, key_col, label, f"folds {seed}", get_fold_boundaries),
    )


def stratified_sample(
    df: DataFrame, key_col: str, label: str, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample about `n_rows` rows in proportion to class size, rounding up to keep every class."""

    def allocate_sample_sizes(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            value: [-(-n_rows * size // sum(sizes.values()))]
            for value, size in sizes.items()
        }

    return df.filter(
        _assign_split_index(df, key_col, label, f"sample {seed}", allocate_sample_sizes)
        == 0
    )


def compute_split_balance(split_df: DataFrame, label: str) -> DataFrame:
    """Return (split_name, n, n_high_risk, high_risk_share) for train and test, even if empty."""

    def build_split_aggs(name: str) -> dict[str, Column]:
        n = F.expr(f"count_if(split_name = '{name}')")
        n_high_risk = F.expr(f"count_if(split_name = '{name}' AND {label} = 1)")
        return {
            "split_name": F.lit(name),
            "n": n,
            "n_high_risk": n_high_risk,
            "high_risk_share": F.try_divide(n_high_risk, n),
        }

    return summarise_columns(
        split_df, [build_split_aggs("train"), build_split_aggs("test")]
    )


def _assign_split_index(
    df: DataFrame,
    key_col: str,
    label: str,
    salt: str,
    get_boundaries: Callable[[ClassSizes], dict[int, list[int]]],
) -> Column:
    """Return a column counting the boundaries of a row's class at or before it in hash order."""
    key_hash = F.xxhash64(F.lit(salt), key_col)
    hashed_df = df.select(label, key_hash, key_col).toDF("label", "draw", "key")
    hashed_df = hashed_df.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))

    range_sizes: dict[int, dict[int, int]] = {}
    for value, range_id, size in sorted(
        hashed_df.groupBy("label", "range").count().collect()
    ):
        range_sizes.setdefault(value, {})[range_id] = size
    boundaries = get_boundaries(
        {value: sum(sizes.values()) for value, sizes in range_sizes.items()}
    )
    locations = [
        (value, range_id, boundary - (end - size))
        for value, sizes in range_sizes.items()
        for (range_id, size), end in zip(sizes.items(), accumulate(sizes.values()))
        for boundary in boundaries[value]
        if end - size <= boundary < end
    ]

    locations_df = create_small_dataframe(
        df.sparkSession,
        [(boundary_id, *location) for boundary_id, location in enumerate(locations)],
        f"cut int, label {hashed_df.dtypes[0][1]}, range bigint, skipped bigint",
    )
    hash_order_window = Window.partitionBy("cut").orderBy("draw", "key")
    boundary_rows = (
        hashed_df.join(F.broadcast(locations_df), ["label", "range"])
        .withColumn("place", F.row_number().over(hash_order_window))
        .filter("place = skipped + 1")
        .collect()
    )
    split_index = F.lit(0)
    for row in boundary_rows:
        at_or_after = (key_hash > row.draw) | (
            (key_hash == row.draw) & (F.col(key_col) >= row.key)
        )
        split_index += ((F.col(label) == row.label) & at_or_after).cast("int")
    return split_index
