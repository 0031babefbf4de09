"""Helpers shared by the text operators: reading texts inside tasks, held-out rows, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.session import ship_library

HELD_OUT_REMAINDER = 2


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a row is kept out of training: crc32 of its id as text, modulo ``folds``, is 2.

    Rows without an id count as held out, so nothing is ever learnt from them.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == HELD_OUT_REMAINDER, F.lit(True))


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package's functions shipped to the workers by value."""
    ship_library()
    return df.mapInArrow(fn, schema)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def text_strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def set_aside(docs: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but ``used`` under names that no operator takes, and the mapping that names them back."""
    names = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed(names), {new: old for old, new in names.items()}


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (0x20, 0x09 to 0x0D), with A-Z lower-cased."""
    return text.lower().split()


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, *, folds: int, per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """At most ``per_class`` labelled training texts of each class, and the class sizes among all labels.

    The rows with the smallest hash of their id are taken, so the sample does not
    depend on partitioning. Held-out rows never enter. The sample's ids are
    bounded by ``2 * per_class``, so they are broadcast to the documents.
    Columns: ``doc_id, text, label, draw`` (the hash).
    """
    known = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"), folds))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sizes = {int(r["label"]): int(r["count"]) for r in known.groupBy("label").count().collect()}
    drawn = [known.where(F.col("label") == y).orderBy("draw", "doc_id").limit(per_class) for y in (0, 1)]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id"), sizes
