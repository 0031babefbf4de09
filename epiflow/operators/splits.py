"""Repeatable train/test splits by a seeded hash of each row's identity.

``hash_split`` compares the hash with a threshold: about the requested share,
fixed for every row whatever the partitioning. ``exact_split`` takes exactly
``ceil(share * n)`` rows with the smallest (hash, identity): it counts rows per
hash bucket in two small aggregations to find the boundary hash, then ranks
only the rows that share that exact hash. No global sort or row number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.hashing import TWO_POW_32, seeded_hash32, split_threshold
from epiflow.operators.columns import quoted

COARSE_BITS = 16


def with_hash(df: DataFrame, identity, seed: int = 42, name: str = "h") -> DataFrame:
    return df.withColumn(name, seeded_hash32(identity, seed))


def hash_split(df: DataFrame, hash_col: str, test_fraction: float = 0.33, flag: str = "is_test") -> DataFrame:
    """``flag`` is true when the row's hash is below ``test_fraction * 2^32``."""
    return df.withColumn(flag, F.col(hash_col) < F.lit(split_threshold(test_fraction)))


def exact_test_rows(n: int, test_fraction: float) -> int:
    """Number of test rows of an exact split: ceil(test_fraction * n)."""
    return int(math.ceil(round(test_fraction * n, 9)))


def _boundary(counts: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """The bucket holding the k-th row (1-based) and how many rows precede it."""
    before = 0
    for bucket, c in sorted(counts):
        if before + c >= k:
            return bucket, before
        before += c
    raise ValueError("k exceeds the row count")


def exact_split(
    df: DataFrame,
    hash_col: str,
    tie_order: Sequence[str],
    test_fraction: float = 0.33,
    flag: str = "is_test",
) -> tuple[DataFrame, int, int]:
    """Flag exactly ``ceil(test_fraction * n)`` rows with the smallest (hash, tie_order).

    Returns the flagged frame, ``n`` and the number of test rows. The driver
    receives at most 2 x 65,536 (bucket, count) pairs whatever the data size.
    """
    h = F.col(hash_col)
    coarse = df.groupBy((h.bitwiseAND(0xFFFFFFFF) / (1 << (32 - COARSE_BITS))).cast("long").alias("b")).count()
    counts = [(r["b"], r["count"]) for r in coarse.collect()]
    n = sum(c for _, c in counts)
    k = exact_test_rows(n, test_fraction)
    if k == 0:
        return df.withColumn(flag, F.lit(False)), n, 0
    if k >= n:
        return df.withColumn(flag, F.lit(True)), n, n
    bucket, before = _boundary(counts, k)
    lo = bucket << (32 - COARSE_BITS)
    hi = lo + (1 << (32 - COARSE_BITS))
    fine = df.where((h >= lo) & (h < hi)).groupBy(h.alias("v")).count()
    fine_counts = [(r["v"], r["count"]) for r in fine.collect()]
    h_star, before_star = _boundary(fine_counts, k - before)
    remaining = k - before - before_star
    order = [quoted(c) for c in tie_order]
    ties = df.where(h == h_star).withColumn(
        "__pos", F.row_number().over(Window.orderBy(*order))
    )
    flagged = df.where(h != h_star).withColumn(flag, h < F.lit(h_star)).unionByName(
        ties.withColumn(flag, F.col("__pos") <= remaining).drop("__pos")
    )
    assert 0 <= h_star < TWO_POW_32
    return flagged, n, k
