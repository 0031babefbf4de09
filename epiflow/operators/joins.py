"""Joins: the size-checked left join and the id-based alignment of two frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.operators.columns import quoted

# Rows below which the right side of a lookup join is broadcast. The side is
# counted first; above the bound the join falls back to a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    The side is cached while it is counted, so the count and the broadcast do
    not compute it twice; a side above the bound is released again and the
    join falls back to shuffling both sides.
    """
    kept = df.persist()
    n = kept.count()
    if n <= max_rows:
        return F.broadcast(kept), True
    kept.unpersist()
    return df, False


def left_join_multi_key(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[Column | str],
    right_on: Sequence[str],
    *,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer equi-join on differently named keys.

    The right side is a lookup table (unique on its keys), so the left row count
    is unchanged. When ``broadcast_rows`` is set, the right side is counted and
    broadcast if it is within the bound; otherwise both sides shuffle on the keys.
    """
    if len(left_on) != len(right_on):
        raise ValueError("left_on and right_on must have the same length")
    if broadcast_rows is not None:
        right, _ = broadcast_if_small(right, broadcast_rows)
    cond = None
    for lk, rk in zip(left_on, right_on):
        lc = quoted(lk) if isinstance(lk, str) else lk
        term = lc == right[rk]
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left")


def align_columns(a: DataFrame, b: DataFrame, on: Sequence[str]) -> DataFrame:
    """Put two frames side by side by an explicit row id (never by position)."""
    return a.join(b, list(on), "full")
