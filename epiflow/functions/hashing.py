"""Seeded, partition-independent hashes for repeatable sampling and splits.

A row's hash depends only on its identity text and the seed, never on where the
row sits, so every engine and every partitioning agrees on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def seeded_hash32(identity: Column, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:' + identity), as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), identity))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def location_day_identity(key: Column, date_text: Column) -> Column:
    """Identity text of a location-day: ``key|date``."""
    return F.concat(key, F.lit("|"), date_text)


def split_threshold(test_fraction: float) -> float:
    """Hashes below this value fall in the test set."""
    return test_fraction * TWO_POW_32
