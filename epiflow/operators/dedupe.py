"""Removing repeated fact rows without a second shuffle.

Copies of a fact row are identical, so one row per (key, date) is kept. When the
next step groups by some columns, the rows are shuffled once on those columns and
deduplicated on (those columns + key, date) inside each partition; the grouping
then reuses the same partitioning instead of shuffling again.

Cluster only on columns whose groups stay small (a location, a country and day):
a shuffle has no map-side combine, so clustering on a hot key alone (a country
with a third of the rows) would put that key in one task. For such groupings
deduplicate on (key, date) and let the aggregation pre-combine in every task.

Clustered rows are dealt over as many partitions as their number asks for, so that
the memory of a task does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROW_KEYS = ("key", "date")
# Values (rows times columns) that one task holds while it removes copies: some hundred MB.
VALUES_PER_PARTITION = 4_000_000


def partitions_for(df: DataFrame) -> int:
    """How many partitions hold ``df`` in pieces that fit a task's memory; at least one for each core.

    Partitions sized by their shuffled bytes would be too large: fact rows compress to
    a small part of what they take in memory.
    """
    pieces = math.ceil(df.count() * len(df.columns) / VALUES_PER_PARTITION)
    return max(df.sparkSession.sparkContext.defaultParallelism, pieces)


def distinct_rows(
    df: DataFrame, cluster_by: Sequence[str] = (), row_keys: Sequence[str] = ROW_KEYS
) -> DataFrame:
    """One row per ``row_keys``; optionally hash-partitioned by ``cluster_by`` first."""
    if cluster_by:
        keys = list(dict.fromkeys([*cluster_by, *row_keys]))
        return df.repartition(partitions_for(df), *cluster_by).dropDuplicates(keys)
    return df.dropDuplicates(list(row_keys))
