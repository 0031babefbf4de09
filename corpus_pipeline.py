"""Prepare a document collection for training: filter, dedup, mix and encode.

Every stage is a function of (spark, docs, tables_dir). It works on all documents
that the stage before it kept, and its result is written and read again, so a
lost executor never reaches back over a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.llm import bpe, lines, mixing, near_duplicates, quality
from epiflow.llm.texts import set_aside
from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of passages; a document of which nothing is left goes."""
    own, names = set_aside(docs, ("doc_id", "text"))
    edited = lines.delete_repeated_lines(own).where("size(deleted) = 0 OR length(trim(text)) > 0")
    return edited.select(own.columns).withColumnsRenamed(names)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_to_equal_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has the same share of the text, in random order."""
    own, names = set_aside(docs, ("doc_id", "text", "source"))
    return mixing.mix_sources(own).select(own.columns).withColumnsRenamed(names)


def encode_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_texts(docs, bpe.load_codec())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("source mixing", mix_to_equal_sources),
    ("BPE encoding", encode_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reread(spark, stage(spark, docs, tables_dir), "corpus")
    return docs
