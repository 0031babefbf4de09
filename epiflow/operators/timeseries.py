"""Calendar resampling of irregular daily series.

Two modes, both keyed by series so that many series spread over the cluster:

- ``resample_pad``: every calendar day between a series' first and last observed
  day; a day without an observation copies the whole previous observed row,
  nulls included (a null is not replaced by an older value).
- ``resample_last``: each day's value is the last non-null reading of that day;
  nothing carries forward, so empty days are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.operators.columns import quoted


def resample_pad(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Expand each series to every calendar day, copying the previous observed row.

    Requires one row per (keys, day). Each observed row is repeated over the days
    up to (not including) the next observed day of its series: a window ``lead``
    and a ``sequence`` explode, no join and no per-column forward fill.
    """
    w = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(quoted(day))
    until = F.coalesce(F.date_sub(F.lead(quoted(day)).over(w), 1), quoted(day))
    others = [c for c in df.columns if c != day]
    spans = df.withColumn("__until", until)
    return spans.select(
        F.explode(F.sequence(quoted(day), F.col("__until"))).alias(day), *[quoted(c) for c in others]
    )


def last_value_per_day(
    df: DataFrame, day: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Per day, each column's non-null value from the latest ``order``; ties take the larger value.

    ``max`` over a (order, value) struct of the non-null cells: a partial
    aggregation, no sort and no window.
    """
    def last(c: str) -> Column:
        cell = F.when(quoted(c).isNotNull(), F.struct(quoted(order).alias("o"), quoted(c).alias("v")))
        return F.max(cell).getField("v").alias(c)

    return df.groupBy(day).agg(*[last(c) for c in columns])


def calendar(df: DataFrame, day: str) -> DataFrame:
    """Every calendar day from the first to the last ``day`` of ``df``.

    Bounded by the date span of the data, not by its row count.
    """
    bounds = df.agg(F.min(quoted(day)).alias("lo"), F.max(quoted(day)).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias(day)
    )


def resample_last(df: DataFrame, day: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Daily bins over the full calendar holding each column's last value of the day."""
    daily = last_value_per_day(df, day, order, columns)
    return calendar(df, day).join(daily, day, "left")
