"""Streaming ingest of the feed: parsed rows and quarantined lines, exactly once.

Each line is parsed on its own with the same expressions as the batch job, so a
micro-batch of any size gives the same rows. Good rows and bad lines go to two
Parquet file sinks, one streaming query each; a file sink commits its files
through its own metadata log and the query's checkpoint records the source
offsets, so a stopped job resumes where it left off without losing or repeating
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiflow.plans.feed import classify_lines, quarantined, typed_rows
from epiflow.streaming.sources import file_stream

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    good_path: str,
    bad_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the two sink queries over the landing folder ``source``."""
    queries = []
    for kind, select, path in (("good", typed_rows, good_path), ("bad", quarantined, bad_path)):
        lines = file_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)
        writer = (
            select(classify_lines(lines))
            .writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{kind}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def run_feed_ingest(spark: SparkSession, source: str, good_path: str, bad_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process everything that has landed so far, then stop."""
    for q in start_feed_ingest(spark, source, good_path, bad_path, checkpoint,
                               max_files_per_trigger=max_files_per_trigger):
        q.awaitTermination()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The rows committed so far by a feed-ingest sink."""
    return spark.read.parquet(path)
