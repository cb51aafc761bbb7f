"""Pack tokenized documents into training sequences using cutting-stock patterns.

Only the length histogram is collected to the driver. The packing plan built from it maps each
(length, rank) to a slot, so a piece's rank within its length determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.arrays import Ragged, lengths_to_offsets
from riskspark.llm.batches import Batches, map_batches, iter_slices, sanitize_text
from riskspark.llm.cutting_stock import Pattern, plan_patterns
from riskspark.llm.tables import stored
from riskspark.llm.tokens import END_ID, Vocabulary, token_id_dtype
from riskspark.operators.frames import create_small_dataframe

# Pieces are ranked in groups of roughly equal size: at most this many, plus one per length.
RANK_GROUPS = 2**16
MIN_GROUP_PIECES = 64

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOTS_SCHEMA = "length long, first_rank long, n_pieces long, per_sequence long, first_position long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = END_ID,
    max_padding: float = 0.05,
) -> DataFrame:
    """Return (doc_id, start, length, ids, doc_tokens, sequence_id, offset) for each packed piece.

    Each document is tokenized and terminated with `end_id`. Documents longer than `capacity` are
    split into full sequences and a remainder. `start` is the piece's token offset in its document
    and `offset` is its token offset in its sequence. `ids` is binary, with `vocabulary.id_bytes`
    bytes per token id. Sequence ids start at 0.

    Some length distributions pack poorly, e.g. many pieces just over half a sequence long. If a
    pattern's padding ratio would exceed `max_padding`, its pieces are concatenated instead and
    split again at sequence boundaries, so only the last sequence can exceed the limit. With
    `max_padding=1`, documents that fit in one sequence are never split.

    Null or empty text is encoded as just `end_id`. All rows are packed, including those with null
    or duplicate ids. Pieces of equal length are ranked by hash, so the result is independent of
    partitioning. Empty input produces no pieces. Other columns are ignored, regardless of name.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    pieces = map_batches(
        texts,
        partial(_tokenize_and_split, vocabulary, capacity, end_id),
        _PIECES_SCHEMA,
    )
    pieces = stored(
        pieces.withColumn("draw", F.xxhash64("doc_id", "start", "ids")), "pieces"
    )

    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _generate_slots(plan_patterns(histogram, capacity), capacity, max_padding)
    assignments = (
        _rank_within_length(pieces, histogram)
        .join(
            F.broadcast(
                create_small_dataframe(docs.sparkSession, slots, _SLOTS_SCHEMA)
            ),
            "length",
        )
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .filter("turn >= 0 AND turn < n_pieces")
    )
    position_expr = f"first_position + turn DIV per_sequence * {capacity} + turn % per_sequence * length"
    assignments = assignments.withColumn("position", F.expr(position_expr))
    return _split_at_sequence_boundaries(assignments, capacity, vocabulary.id_bytes)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into unpadded sequences, as (sequence_id, ids, doc_ids, lengths)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, end_id: int, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids = vocabulary.encode(batch["text"][row_slice], end_id)
            n_pieces = -(-ids.lengths // capacity)
            doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
            start = (
                np.arange(len(doc_index)) - lengths_to_offsets(n_pieces)[doc_index]
            ) * capacity
            pieces = Ragged(
                ids.values, np.append(ids.offsets[doc_index] + start, len(ids.values))
            )
            yield {
                "doc_id": batch["doc_id"][row_slice].take(doc_index),
                "start": start,
                "length": pieces.lengths,
                "doc_tokens": ids.lengths[doc_index],
                "ids": pieces.to_binary(token_id_dtype(vocabulary.id_bytes)),
            }


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add each piece's `rank` within its length, salting frequent lengths to avoid skew."""
    spark = pieces.sparkSession
    group_size = max(MIN_GROUP_PIECES, -(-sum(histogram.values()) // RANK_GROUPS))
    salt_counts = [
        (length, -(-count // group_size)) for length, count in histogram.items()
    ]
    salted = pieces.join(
        F.broadcast(
            create_small_dataframe(spark, salt_counts, "length long, salts long")
        ),
        "length",
    ).withColumn("salt", F.pmod("draw", "salts"))

    running_counts, base_ranks = Counter(), []
    for length, salt, count in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        base_ranks.append((length, salt, running_counts[length]))
        running_counts[length] += count
    base_rank_lookup = F.broadcast(
        create_small_dataframe(spark, base_ranks, "length long, salt long, base long")
    )
    window = Window.partitionBy("length", "salt").orderBy(
        "draw", "doc_id", "start", "doc_tokens"
    )
    return (
        salted.withColumn("rank", F.row_number().over(window) - 1)
        .join(base_rank_lookup, ["length", "salt"])
        .withColumn("rank", F.col("base") + F.col("rank"))
    )


def _generate_slots(
    patterns: list[Pattern], capacity: int, max_padding: float
) -> Iterator[tuple]:
    """Yield rank ranges per length, each with the global token position of its first piece."""
    next_rank = Counter()
    leftover_counts = Counter()
    position = 0
    for pattern in patterns:
        if capacity - pattern.filled > max_padding * capacity:
            leftover_counts.update(
                {length: n * pattern.copies for length, n in pattern.items.items()}
            )
            continue
        offset = 0
        for length, count in pattern.items.items():
            yield length, next_rank[
                length
            ], count * pattern.copies, count, position + offset
            next_rank[length] += count * pattern.copies
            offset += count * length
        position += pattern.copies * capacity
    for length, count in sorted(leftover_counts.items(), reverse=True):
        yield length, next_rank[length], count, count, position
        position += count * length


def _split_at_sequence_boundaries(
    assignments: DataFrame, capacity: int, id_bytes: int
) -> DataFrame:
    head_length_expr = f"least(length, {capacity} - position % {capacity})"
    splits_expr = (
        "(0L AS skipped, head AS taken), (head AS skipped, length - head AS taken)"
    )
    return (
        assignments.selectExpr("*", f"{head_length_expr} AS head")
        .selectExpr("*", f"inline(array({splits_expr}))")
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped * {id_bytes} + 1), int(taken * {id_bytes})) AS ids",
            "doc_tokens",
            f"(position + skipped) DIV {capacity} AS sequence_id",
            f"(position + skipped) % {capacity} AS offset",
        )
    )
