"""A fixed-size filter of wanted numbers, to pick rows inside Arrow tasks.

The filter is a bitmap of two megabytes whatever the number of members. It
lets through every member and few others, so a task can skip most rows before
an exact join; when it fills up it only saves less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24
_BUCKET = 32768


def member_filters(df: DataFrame, *columns: str) -> list[np.ndarray]:
    """The bitmap of the whole numbers in each of ``columns``. All are built in one
    Spark query, so ``df`` is computed once, and gathered as 512 pieces each at most."""
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("of"), F.col(c).cast("long").alias("number")) for i, c in enumerate(columns)]))
    slot = F.pmod("number", F.lit(SLOTS)) + 1
    pieces = df.select(each.alias("each")).select("each.*").where("number is not null").groupBy("of", F.bitmap_bucket_number(slot).alias("piece"))
    out = np.zeros((len(columns), SLOTS // _BUCKET, _BUCKET // 8), np.uint8)
    for row in pieces.agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        out[row["of"], row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return [bitmap.ravel() for bitmap in out]


def member_filter(df: DataFrame, column: str) -> np.ndarray:
    """The bitmap of the whole numbers in ``column``."""
    return member_filters(df, column)[0]


def may_hold(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``numbers`` may be members."""
    slot = numbers.astype(np.int64) & (SLOTS - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
