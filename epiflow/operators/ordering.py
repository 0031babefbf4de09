"""Sorting, first rows and seeded samples without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions.hashing import seeded_hash32
from epiflow.operators.columns import quoted


def sort_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending sort with nulls last."""
    return df.orderBy(*[quoted(c).asc_nulls_last() for c in columns])


def head_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    Planned as a top-k: each task keeps its best ``n`` rows, so only
    ``n x tasks`` rows reach the final single-partition window.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def sample_n(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, fixed by ``seed``.

    Each row gets a pseudo-random key from a seeded hash of its whole content;
    the ``n`` smallest keys win, planned as a top-k (each task keeps ``n`` rows).
    Every input row is taken at most once; copies of a row share a key and are
    interchangeable, so the same seed always gives the same rows.
    """
    content = F.to_json(F.struct(*[quoted(c) for c in df.columns]))
    return (
        df.withColumn("__content", content)
        .withColumn("__rank", seeded_hash32(F.col("__content"), seed))
        .orderBy("__rank", "__content")
        .limit(n)
        .drop("__rank", "__content")
    )
