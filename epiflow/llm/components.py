"""Connected components of links between ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.layout import write_and_reread


def to_smallest(links: DataFrame) -> DataFrame:
    """Hang every neighbour of an id that is larger than it, and the id itself, on its smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def to_root(links: DataFrame) -> DataFrame:
    """Hang an id and its smaller neighbours on the smallest of them. ``links`` point from large to small."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) for every id in ``links``, whose columns are two ids.

    Each round at least halves the depth of the stars' trees; rounds end when
    nothing moves. A round's links are written to the shared folder, so a lost
    executor costs a re-read.
    """
    spark = links.sparkSession
    links = links.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = write_and_reread(spark, links.where("a != b").distinct(), "components")
    state = None
    while True:
        links = write_and_reread(spark, to_root(to_smallest(links).distinct()).distinct(), "components")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.toDF("id", "component").union(roots)
