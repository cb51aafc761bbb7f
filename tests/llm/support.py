"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.operators.frames import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(n_words: int, seed: int = 0, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


# Covers null IDs and text, blank and very long text, duplicate rows, and one ID shared by two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, generate_text(30_000, seed=4)),
    (5, generate_text(40, seed=5)),
    (5, generate_text(40, seed=5)),
    (6, generate_text(30, seed=6)),
    (6, generate_text(30, seed=7)),
    (None, generate_text(25, seed=8)),
    (None, None),
    (
        -7,
        "ΟΔΟΣ İstanbul é it's no gap 𝔘 🙂 <|endoftext|>x <|ENDOFTEXT|> \x00\x1c 漢字",
    ),
    (2**62, "x" * 3_000),
]


def documents(spark: SparkSession, rows, clashing: str = "") -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, or from texts with IDs assigned from 0.

    Adds a constant string column for each name in `clashing` to test column name collisions.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    df = create_small_dataframe(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("theirs") for name in clashing.split()})


def crc_of_ids(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4"))
