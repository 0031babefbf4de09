"""Substring dedup: delete every run of words that also stands somewhere else.

Runs of ``window`` words are the edges of a de Bruijn graph whose nodes are the
runs one word shorter. Documents are paths through it, and text that repeats is
where paths meet. An edge is known by its anchor, the run of ``ANCHOR`` words with
the smallest hash inside it, so equal edges have equal anchors. The edges of a
document that share one place of an anchor make a short path.

1. All short paths are counted by anchor. An anchor that stands in one place only
   has no repeated edge, and the paths there are never looked at again.
2. Where all places of an anchor have the same path, nothing branches: the path is
   repeated as a whole and stays compact.
3. Where they differ, paths are taken apart into edges, and those that stand in
   one place only are left out by a join.

What is left is joined to its documents by its coordinates and glued together.
Counts are combined in every task first, and no step holds all places of an
anchor together, so a passage that very many documents share is dealt out like
any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.near_duplicates import WordHashes
from epiflow.llm.texts import map_batches, text_bytes
from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table

WINDOW = 35
ANCHOR = 8
MIX = np.uint64(0x9E3779B97F4A7C15)
# Cells that say which anchors may be repeated, at most; each takes one bit.
MOST_CELL_BITS = 29
# Tells rows with one id but different texts apart.
DOC_KEY = "xxhash64(doc_id, text)"


class ExactWordHashes(WordHashes):
    """Word hashes that tell upper from lower case."""

    def __init__(self):
        super().__init__()
        self.values = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs made of two parts, from the hashes of the parts."""
    both = (left ^ (left >> np.uint64(31))) * MIX + right
    return (both ^ (both >> np.uint64(29))) * MIX


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each place on, from runs of 1, 2, 4, ... words."""
    own, power, done, length = None, words, 0, 1
    count = len(words) - size + 1
    while True:
        if size & length:
            part = power[done : done + count]
            own = part if own is None else joined(own, part)
            done += length
        if done == size:
            return own
        power = joined(power[:-length], power[length:])
        length *= 2


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values stands, the first one of equals."""
    places, length = np.arange(len(values)), 1
    while length < width:
        step = min(length, width - length)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        length += step
    return places


class ShortPaths:
    """The short paths of a text: where each begins and ends, its anchor and its edges."""

    def __init__(self, text: bytes, window: int, hashes: WordHashes):
        words = hashes.of(text)
        self.starts = self.stops = np.empty(0, np.int64)
        self.anchors = self.edges = np.empty(0, np.uint64)
        if len(words) < window:
            return
        size = min(ANCHOR, window)
        values = run_hashes(words, size)
        self.edges = run_hashes(words, window)
        self.places = smallest_places(values, window - size + 1)
        cuts = np.flatnonzero(self.places[1:] != self.places[:-1]) + 1
        self.starts = np.concatenate([[0], cuts])
        self.stops = np.concatenate([cuts, [len(self.edges)]])
        self.anchors = values[self.places[self.starts]]

    def digests(self) -> np.ndarray:
        """A hash of each path's words and of where its anchor stands. First and last edge overlap or touch, so they hold all words."""
        if not len(self.starts):
            return self.anchors
        before = (self.places[self.starts] - self.starts).astype(np.uint64)
        return joined(joined(self.edges[self.starts], self.edges[self.stops - 1]), before)


def count_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``anchor`` and ``whole`` for anchors that stand in two places or more; ``whole`` if all have the same path."""

    def run(batches):
        hashes = ExactWordHashes()
        for batch in batches:
            paths = [ShortPaths(text, window, hashes) for text in [b"", *text_bytes(batch)]]
            anchors = np.concatenate([p.anchors for p in paths])
            digests = np.concatenate([p.digests() for p in paths])
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(digests.view(np.int64))], ["anchor", "digest"])

    found = map_batches(docs.select("text"), run, "anchor long, digest long")
    counted = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return counted.where("n > 1").select("anchor", F.expr("low = high").alias("whole"))


def anchor_cells(anchors: DataFrame) -> np.ndarray:
    """One bit for each cell of hashes, set if a repeated anchor falls in it.

    There are about 32 cells to an anchor and at most 2^29, which take 64 MB. With
    more anchors than that, more paths pass that are not repeated; the join that
    follows drops them, so no result depends on it.
    """
    bits = min(MOST_CELL_BITS, max(15, (32 * anchors.count()).bit_length()))
    cell = F.shiftrightunsigned("anchor", 64 - bits).alias("cell")
    blocks = anchors.select(cell).groupBy(F.expr("cell DIV 32768").alias("block"))
    cells = np.zeros((2**bits // 32768, 4096), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.expr("cell % 32768")).alias("bits")).toLocalIterator():
        cells[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return cells.reshape(-1)


def paths_at(docs: DataFrame, cells: np.ndarray, window: int) -> DataFrame:
    """The short paths whose anchor falls in a set cell: ``anchor, doc_id, doc_key, start`` (a word) and ``edges``."""
    shared = docs.sparkSession.sparkContext.broadcast(cells)
    bits = (len(cells) * 8).bit_length() - 1

    def run(batches):
        hashes, cells = ExactWordHashes(), shared.value
        for batch in batches:
            anchors, rows, starts, lengths, edges = [], [], [], [], []
            for row, text in enumerate(text_bytes(batch)):
                paths = ShortPaths(text, window, hashes)
                cell = paths.anchors >> np.uint64(64 - bits)
                known = (cells[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
                if known.any():
                    length = paths.stops - paths.starts
                    anchors.append(paths.anchors[known])
                    rows.append(np.full(known.sum(), row))
                    starts.append(paths.starts[known])
                    lengths.append(length[known])
                    edges.append(paths.edges[np.repeat(known, length)])
            if anchors:
                rows = pa.array(np.concatenate(rows))
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
                columns = [
                    pa.array(np.concatenate(anchors).view(np.int64)),
                    batch.column("doc_id").take(rows),
                    batch.column("doc_key").take(rows),
                    pa.array(np.concatenate(starts).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(edges).view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "doc_key", "start", "edges"])

    return map_batches(keyed(docs), run, "anchor long, doc_id long, doc_key long, start int, edges array<long>")


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr(DOC_KEY).alias("doc_key"), "text")


def repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat ``window`` words or more: ``doc_id, doc_key, runs``.

    ``runs`` lists the first and last place from which ``window`` words stand elsewhere, too.
    """
    spark = docs.sparkSession
    anchors = write_and_reread(spark, count_anchors(docs, window), "anchors")
    paths = paths_at(docs, anchor_cells(anchors), window).join(anchors, "anchor")
    stop = F.expr("start + size(edges) - 1").alias("stop")
    branching = F.when(~F.col("whole"), F.col("edges")).alias("edges")
    paths = write_and_reread(spark, paths.select("anchor", "doc_id", "doc_key", "start", stop, branching), "paths")
    edges = paths.where("edges IS NOT NULL").select("anchor", "doc_id", "doc_key", "start", F.posexplode("edges").alias("step", "edge"))
    # Written first, so that the join below can split an edge that very many documents have.
    repeated = write_and_reread(spark, edges.groupBy("anchor", "edge").count().where("count > 1").drop("count"), "edges")
    single = edges.join(repeated, ["anchor", "edge"], "left_semi").selectExpr("doc_id", "doc_key", "start + step AS start", "start + step AS stop")
    compact = paths.where("edges IS NULL").select("doc_id", "doc_key", "start", "stop")
    return compact.unionByName(single).groupBy("doc_id", "doc_key").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))


def covered(count: int, runs: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``count`` words lie in a run: each run's places reach ``window`` words on."""
    steps = np.zeros(count + 1, np.int64)
    if runs:
        np.add.at(steps, [r["start"] for r in runs], 1)
        np.add.at(steps, [r["stop"] + window for r in runs], -1)
    return np.cumsum(steps[:-1]) > 0


def delete_repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``text``, the words of each document that stand in no repeated run.

    Every copy of a run goes, the first one included; kept words are joined by
    single blanks. Null, empty and blank texts have no words. Rows with equal id
    and text repeat one another like any two documents. Other columns are left out.
    """
    runs = repeated_runs(docs, window).withColumnsRenamed({"doc_id": "run_id", "doc_key": "run_key"})
    own = keyed(docs)
    own = own.join(runs, own["doc_id"].eqNullSafe(runs["run_id"]) & (F.col("doc_key") == F.col("run_key")), "left")

    def run(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, runs in zip(text_bytes(batch), batch.column("runs").to_pylist()):
                words = text.split()
                gone = covered(len(words), runs, window)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return map_batches(own.select("doc_id", "text", "runs"), run, "doc_id long, n_words long, n_removed long, text string")


def delete_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses to repeated passages, and a digest of what it keeps."""
    edited = delete_repeated_runs(read_table(spark, tables_dir, "documents"))
    return edited.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
