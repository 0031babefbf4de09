"""Table layout: range partitioning by time, scaled repartitioning, persistence."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from epiflow.operators.columns import quoted
from epiflow.session import new_path


def partition_by_time(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Range-partition by ``column`` and sort inside partitions (a time-keyed layout)."""
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(parts, quoted(column)).sortWithinPartitions(quoted(column))


def repartition_scaled(df: DataFrame, factor: float) -> DataFrame:
    """Multiply the current partition count, e.g. to halve partition sizes."""
    current = df.rdd.getNumPartitions()
    return df.repartition(max(1, int(round(current * factor))))


def persist_table(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep a table on the executors for reuse; lost blocks are recomputed."""
    return df.persist(level)


def write_and_reread(spark: SparkSession, df: DataFrame, kind: str = "tables") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_path(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)
