"""Ranked lexical search: the best documents for each query item, by an FP-tree of term vectors.

A document is reduced to those of its terms that some item asks for, with how often
each occurs. Ordered by how rare the terms are in the collection, documents with
the same rarest terms share a path of a prefix tree. Each node knows the largest
count of every term below it and the smallest length measure, which bound the
score that any document below can reach. An item's search goes depth first to the
most promising node and turns back where the bound can't beat its ten best so far.

Trees are built over a bounded number of documents at a time, inside the tasks
that read them; what an item has found so far carries over from tree to tree. Only
each task's ten best are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.texts import map_batches, text_bytes
from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table

BEST = 10
# Items are taken in blocks with about so many distinct terms. A tree has at most so
# many documents, and fewer if the table of their counts would pass so many cells.
BLOCK_TERMS, TREE_ROWS, TREE_CELLS = 4096, 2048, 2**23
# A node with at most so many documents is not divided.
LEAF_ROWS = 32
# Tasks that rank an item's finds before the last one does.
GROUPS = 64
# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
NO_ID = 2**63 - 1


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (terms with repeats) and the numbers and counts of the terms in ``vocabulary``; documents without terms are left out."""

    def run(batches):
        for batch in batches:
            rows, lengths, numbers, counts = [], [], [], []
            for row, text in enumerate(text_bytes(batch)):
                terms = terms_of(text)
                if terms:
                    found = [(vocabulary[t], c) for t, c in Counter(terms).items() if t in vocabulary]
                    rows.append(row)
                    lengths.append(len(terms))
                    numbers.append([t for t, _ in found])
                    counts.append([c for _, c in found])
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64())]
            columns += [pa.array(c, pa.list_(pa.int32())) for c in (numbers, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, schema)


class TermTree:
    """An FP-tree over a bounded number of documents.

    ``vectors`` hold each document's terms, numbered from the rarest on, and their
    counts. A node is a range of the documents sorted by their paths; it is divided
    where the paths first part, so a stretch that all share takes no node of its own.
    """

    def __init__(self, ids: np.ndarray, measures: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        paths = [np.sort(numbers).tolist() for numbers, _ in vectors]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.measures = ids[order], measures[order]
        self.counts = np.zeros((len(order), terms), np.int64)
        for row, i in enumerate(order):
            self.counts[row, vectors[i][0]] = vectors[i][1]
        paths = [paths[i] for i in order]
        self.ranges, self.children = [(0, len(order))], {}
        for node, (start, stop) in enumerate(self.ranges):  # grows while it is read
            if stop - start <= LEAF_ROWS or paths[start] == paths[stop - 1]:
                continue
            first, last = paths[start], paths[stop - 1]
            depth = next((d for d, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
            steps = [p[depth] if len(p) > depth else -1 for p in paths[start:stop]]
            cuts = [start, *(start + i for i in range(1, len(steps)) if steps[i] != steps[i - 1]), stop]
            self.children[node] = np.arange(len(self.ranges), len(self.ranges) + len(cuts) - 1)
            self.ranges += zip(cuts, cuts[1:])
        # Bounds of what lies below each node.
        self.most = np.stack([self.counts[a:b].max(axis=0) for a, b in self.ranges])
        self.least = np.array([self.measures[a:b].min() for a, b in self.ranges])
        self.first_id = np.array([self.ids[a:b].min() for a, b in self.ranges])

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], size: int) -> None:
        """Bring ``best``, a heap of (score, -id), up to date with this tree's documents."""

        def beats(score: int, doc_id: int) -> bool:
            return score > 0 and (len(best) < size or (score, -doc_id) > best[0])

        top = scores(self.most[:1, terms], self.least[:1], weights)
        open_nodes = [(int(top[0]), int(self.first_id[0]), 0)]
        while open_nodes:
            bound, first_id, node = open_nodes.pop()
            if not beats(bound, first_id):
                continue
            if node in self.children:
                below = self.children[node]
                bounds = scores(self.most[np.ix_(below, terms)], self.least[below], weights)
                if len(best) == size:
                    able = bounds >= best[0][0]
                    below, bounds = below[able], bounds[able]
                rising = np.lexsort([-self.first_id[below], bounds])
                open_nodes += zip(bounds[rising].tolist(), self.first_id[below[rising]].tolist(), below[rising].tolist())
                continue
            start, stop = self.ranges[node]
            found = scores(self.counts[start:stop, terms], self.measures[start:stop], weights)
            for score, doc_id in zip(found.tolist(), self.ids[start:stop].tolist()):
                if beats(score, doc_id):
                    (heapq.heappush if len(best) < size else heapq.heapreplace)(best, (score, -doc_id))


def scores(counts: np.ndarray, measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of documents from their counts of an item's terms. They grow with the counts and fall with the measure."""
    return (weights * ((1_000_000_000 * counts) // (1000 * counts + 8 * measures[:, None]))).sum(axis=1)


def search_block(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], best: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents that each task finds for each item of a bounded block."""
    spark = docs.sparkSession
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    vectors = write_and_reread(spark, term_vectors(docs, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for term, held in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[term] = held
    # The number of each term in order of rarity.
    number = np.empty(len(vocabulary), np.int64)
    number[np.argsort(held_by, kind="stable")] = np.arange(len(vocabulary))
    asked = []
    for item_id, terms in items:
        own = np.array(sorted(vocabulary[t] for t in terms), np.int64)
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(held_by[t]) + 1))) for t in own]
        asked.append((item_id, number[own], np.array(weights, np.int64)))
    shared = spark.sparkContext.broadcast((number, asked))
    rows = max(LEAF_ROWS, min(TREE_ROWS, TREE_CELLS // len(vocabulary)))

    def run(batches):
        number, asked = shared.value
        finds = [[] for _ in asked]
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                vectors = [(number[np.array(t, np.int64)], c) for t, c in zip(part.column("terms").to_pylist(), part.column("counts").to_pylist())]
                tree = TermTree(ids, part.column("measure").to_numpy(), vectors, len(number))
                for (_, terms, weights), found in zip(asked, finds):
                    tree.search(terms, weights, found, best)
        found = [(item[0], None if doc_id == -NO_ID else -doc_id, score) for item, own in zip(asked, finds) for score, doc_id in own]
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    # A measure of length that is 100 for a document of average length.
    measure = F.expr(f"100 - 90 + (90 * n * {n_docs}L) DIV {n_terms or 1}L").alias("measure")
    return map_batches(vectors.select("doc_id", measure, "terms", "counts"), run, "item_id long, doc_id long, score long")


def item_blocks(items: DataFrame):
    """Items with terms, in lists with about ``BLOCK_TERMS`` distinct terms. Rows with one id are one item."""
    block, terms = {}, set()
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id")
    for item_id, text in rows.toLocalIterator():
        if len(terms) >= BLOCK_TERMS and item_id not in block:
            yield list(block.items())
            block, terms = {}, set()
        own = set(terms_of((text or "").encode()))
        if own:
            block[item_id] = block.get(item_id, set()) | own
            terms |= own
    if block:
        yield list(block.items())


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    Documents that share no term with an item never appear; of equal scores the
    smaller ``doc_id`` comes first, and documents without an id come last. Each row of
    ``docs`` is ranked on its own. Null and empty texts have no terms.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in item_blocks(items):
        found = found.unionByName(search_block(docs, block, best))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order))).where(F.col("place") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to see where a benchmark has leaked into a corpus."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
