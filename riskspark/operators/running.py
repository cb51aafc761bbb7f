"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.frames import checkpoint_to_shared_dir

# Limit each window partition to 2^16 input rows.
PIECE_BITS = 16


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum `running_<col>` and group total `total_<col>` for `sum_cols`.

    A window partitioned by `group_cols` would put each whole group into one task. Instead, the
    sorted rows are split into small chunks, summed within each chunk, and offset by the totals of
    the preceding chunks. `order_by` must be unique within a group.
    """
    # The generated IDs increase in sort order, but their gaps depend on the range partitioner's
    # random sample. Checkpoint so that both sides of the join below see the same IDs.
    chunk_id = F.shiftright(F.monotonically_increasing_id(), PIECE_BITS).alias(
        "_number"
    )
    chunked_df = checkpoint_to_shared_dir(
        df.sort(*group_cols, *order_by).withColumn(
            "_piece", F.struct(*group_cols, chunk_id)
        )
    )

    group_window = Window.partitionBy(*[f"_piece.{name}" for name in group_cols])
    preceding_window = group_window.orderBy("_piece._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_totals = chunked_df.groupBy("_piece").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = chunk_totals.select(
        "_piece",
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols],
    )

    chunk_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(chunk_window)
        for name in sum_cols
    }
    return chunked_df.join(offsets, "_piece").withColumns(running_totals).drop("_piece")
