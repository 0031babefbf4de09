"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets form a class first, so copies cost one row
each. The signatures of the classes are sorted in several orders, each beginning
with another stretch of the signature. Documents that stand next to each other
and share at least ``LEAST_DEPTH`` values are candidates; where a region is
crowded, neighbours share longer prefixes and the comparison goes deeper by
itself. Candidates are confirmed on the full shingle sets of their texts.

Neighbours in an order are few, so a text at the edge of a crowded group can miss
the members that it resembles. An exact pass finds these links: two similar sets
share at least one of their rarest fifth of shingles, so texts of different
groups that meet in such a shingle are compared as well, first by a few bits that
bound their difference from below, then in full.

Sorting by the whole prefix splits a group of thousands of near copies over tasks
like any other rows.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.components import connected_components
from epiflow.llm.texts import map_batches, text_bytes
from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table

# Links need 100 * shared shingles >= SIMILARITY * all shingles.
SIMILARITY = 80
ORDERS, LEAST_DEPTH, DEPTH = 20, 5, 12
VALUES = ORDERS * LEAST_DEPTH
# Neighbours on each side in each order.
NEIGHBOURS = 3
WHITE_SPACE = b" \t\n\v\f\r"
NEXT_SPACE = re.compile(b"[" + WHITE_SPACE + b"]")
# Letters hashed at once.
BLOCK = 1 << 15
# Cells that count shingles by their hash, in blocks that are summed apart. They only order shingles by rarity.
CELL_BITS, BLOCK_BITS = 22, 16
SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, VALUES), dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes:
    """64-bit hashes of a text's words, computed for all letters at once.

    A word's hash is a polynomial in an odd base over random values of its bytes. With
    running sums over the text, a word is the difference of two sums, moved to position
    zero by the base's inverse. Upper-case A-Z have the values of a-z.
    """

    def __init__(self):
        values = np.random.default_rng(11).integers(1, 2**63, 257, dtype=np.uint64)
        self.base = int(values[256]) | 1
        self.values = values[:256].copy()
        self.values[ord("A") : ord("Z") + 1] = self.values[ord("a") : ord("z") + 1]
        self.space = np.zeros(256, bool)
        self.space[list(WHITE_SPACE)] = True
        self.grow(2 * BLOCK)

    def grow(self, length: int) -> None:
        """Powers of the base and of its inverse for so many positions."""
        self.powers, self.inverses = np.ones(length, np.uint64), np.ones(length, np.uint64)
        self.powers[1:], self.inverses[1:] = self.base, pow(self.base, -1, 2**64)
        np.cumprod(self.powers, out=self.powers)
        np.cumprod(self.inverses, out=self.inverses)

    def of_block(self, text: bytes) -> np.ndarray:
        """Hashes of the words of a stretch that begins and ends between words."""
        if len(text) > len(self.powers):
            self.grow(len(text))
        letters = np.frombuffer(text, np.uint8)
        outside = np.ones(len(letters) + 2, bool)
        outside[1:-1] = self.space[letters]
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(self.values[letters] * self.powers[: len(letters)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of all words in order. Long texts are taken in blocks that end at white space."""
        parts, start = [], 0
        while len(text) - start > BLOCK:
            gap = NEXT_SPACE.search(text, start + BLOCK)
            end = gap.start() if gap else len(text)
            parts.append(self.of_block(text[start:end]))
            start = end
        parts.append(self.of_block(text[start:]))
        return np.concatenate(parts)


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; all words as one run if there are fewer."""
    own = hashes.of(text)
    if not len(own):
        return own
    size = min(size, len(own))
    runs = own[: len(own) - size + 1].copy()
    for k in range(1, size):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + own[k : len(own) - size + 1 + k]
    runs ^= runs >> np.uint64(32)
    # Runs of different lengths never meet: a short text's only run is marked by its length.
    runs = np.sort(runs * MIX + np.uint64(size))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``VALUES`` hash functions over the set."""
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        values = ((part[None, :] ^ SEEDS[0][:, None]) * SEEDS[1][:, None]) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1).astype(np.uint32))
    return least


def parity_bits(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls in each of about as many cells as there are shingles."""
    cells = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).view(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound for the number of shingles that only one of two sets has, from their parity bits."""
    a, b = sorted([a, b], key=len)
    x, y = int.from_bytes(a), int.from_bytes(b)
    # Cells are numbered by a hash's last bits, so a fold of the longer row has the cells of the shorter.
    for half in (len(b) * 8 >> k for k in range(1, (len(b) // len(a)).bit_length())):
        y = (y >> half) ^ (y & ((1 << half) - 1))
    return (x ^ y).bit_count()


def describe(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id, n_shingles``, and its shingle set's digest, signature and parity bits (null for an empty set)."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            counts, digests, signatures, parities = [], [], [], []
            for text in text_bytes(batch):
                shingles = shingle_set(text, size, hashes)
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).astype(">u4").tobytes() if len(shingles) else None)
                parities.append(parity_bits(shingles) if len(shingles) else None)
            found = [pa.array(counts, pa.int64()), *(pa.array(c, pa.binary()) for c in (digests, signatures, parities))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "n_shingles", "digest", "signature", "parity"])

    schema = "doc_id long, n_shingles long, digest binary, signature binary, parity binary"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, schema)


def sorted_orders(classes: DataFrame) -> DataFrame:
    """Each class once for every order, sorted: ``tree, prefix, id``. A prefix goes around the signature's end."""
    ring = F.concat("signature", F.col("signature").substr(F.lit(1), F.lit(4 * DEPTH)))
    starts = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree")
    rows = classes.select("id", ring.alias("ring"), starts)
    rows = rows.select("tree", F.expr(f"substring(ring, tree * {4 * LEAST_DEPTH} + 1, {4 * DEPTH})").alias("prefix"), "id")
    return rows.repartitionByRange("tree", "prefix").sortWithinPartitions("tree", "prefix", "id")


def neighbour_pairs(batches):
    """Pairs of ids that stand within ``NEIGHBOURS`` places and share ``LEAST_DEPTH`` values of their order."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        prefixes = np.frombuffer(b"".join(batch.column("prefix").to_pylist()), np.uint32).reshape(-1, DEPTH)
        rows = np.column_stack([batch.column("tree").to_numpy().astype(np.int64), prefixes[:, :LEAST_DEPTH]])
        ids = batch.column("id").to_numpy()
        if last is not None:
            rows, ids = np.concatenate([last[0], rows]), np.concatenate([last[1], ids])
        fresh = 0 if last is None else len(last[1])
        for step in range(1, NEIGHBOURS + 1):
            same = np.flatnonzero((rows[:-step] == rows[step:]).all(axis=1))
            same = same[same + step >= fresh]
            a, b = ids[same], ids[same + step]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        last = rows[-NEIGHBOURS:], ids[-NEIGHBOURS:]


def confirm(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            linked, one, other = [], None, None
            # The join leaves pairs of one text next to each other, so its set is often at hand.
            for text_a, text_b in zip(text_bytes(batch, "text_a"), text_bytes(batch, "text_b")):
                if text_a != one:
                    one, x = text_a, shingle_set(text_a, size, hashes)
                if text_b != other:
                    other, y = text_b, shingle_set(text_b, size, hashes)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return map_batches(pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b"), run, "a long, b long")


def count_cells(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles of all texts fall in each of ``2**CELL_BITS`` cells, as eighths of the exponent of two."""
    block = 1 << BLOCK_BITS

    def count(batches):
        hashes, counts = WordHashes(), np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            for text in text_bytes(batch):
                np.add.at(counts, (shingle_set(text, size, hashes) >> np.uint64(64 - CELL_BITS)).view(np.int64), 1)
        parts = [k for k in range(len(counts) // block) if counts[k * block : (k + 1) * block].any()]
        packed = [counts[k * block : (k + 1) * block].tobytes() for k in parts]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])

    def add(batches):
        sums = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, np.int64(0)) + np.frombuffer(packed, np.int32)
        packed = [np.minimum(8 * np.log2(s + 1), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    rarity = np.zeros(1 << CELL_BITS, np.uint8)
    for row in map_batches(map_batches(docs.select("text"), count, schema).repartition("part"), add, schema).collect():
        rarity[row["part"] * block : (row["part"] + 1) * block] = np.frombuffer(row["counts"], np.uint8)
    return rarity


def rarest_shingles(docs: DataFrame, size: int) -> DataFrame:
    """``id, n_shingles, rarest``: so many of a text's rarest shingles that similar sets share one of them.

    Sets of fewer than four shingles are similar only to equal ones and are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(count_cells(docs, size))

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            counts, rarest = [], []
            for text in text_bytes(batch):
                shingles = shingle_set(text, size, hashes)
                order = np.argsort(shared.value[shingles >> np.uint64(64 - CELL_BITS)], kind="stable")
                needed = -(-SIMILARITY * len(shingles) // 100)
                counts.append(len(shingles))
                rarest.append(shingles[order[: len(shingles) - needed + 1]].view(np.int64))
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))]
            found = pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "rarest"])
            yield found.filter(pa.array([n >= 4 for n in counts], pa.bool_()))

    own = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return map_batches(own, run, "id long, n_shingles long, rarest array<long>")


def possible_links(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """``pairs`` without those that differ in too many shingles by their parity bits alone; no similar pair is lost.

    The bits are a small part of a text's size, so few texts have to meet in full.
    """
    known = described.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "parity").alias("set")).dropDuplicates(["id"])
    both = pairs.join(known.toDF("a", "set_a"), "a").join(known.toDF("b", "set_b"), "b")

    @F.pandas_udf("long")
    def difference(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series(map(least_difference, one, other), dtype="int64")

    bound = difference("set_a.parity", "set_b.parity") * (100 + SIMILARITY)
    return both.where(bound <= (F.col("set_a.n_shingles") + F.col("set_b.n_shingles")) * (100 - SIMILARITY)).select(pairs.columns)


def links_between_groups(docs: DataFrame, described: DataFrame, groups: DataFrame, size: int) -> DataFrame:
    """Pairs of components ``a, b`` that hold similar texts. ``groups`` has an ``id, component`` for each distinct set."""
    spark = docs.sparkSession
    rows = rarest_shingles(docs, size).join(groups, "id")
    rows = rows.select("id", "component", "n_shingles", F.posexplode("rarest").alias("place", "shingle"))
    same = Window.partitionBy("shingle")
    rows = rows.withColumn("least", F.min("component").over(same)).withColumn("most", F.max("component").over(same))
    meeting = write_and_reread(spark, rows.where("least < most").drop("least", "most"), "meeting")
    one = meeting.toDF("a", "of_a", "n_a", "place_a", "shingle")
    two = meeting.toDF("b", "of_b", "n_b", "place_b", "shingle")
    # The first shingle in common has all others behind it in both texts, which bounds their number.
    most = "least(n_a - place_a, n_b - place_b)"
    pairs = one.join(two, "shingle").where(f"of_a < of_b AND {100 + SIMILARITY} * {most} >= {SIMILARITY} * (n_a + n_b)")
    pairs = write_and_reread(spark, possible_links(pairs.select("a", "b", "of_a", "of_b").distinct(), described), "pairs")
    ends = write_and_reread(spark, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ends")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ends, "id", "left_semi").dropDuplicates(["id"])
    return pairs.join(confirm(pairs, texts, size), ["a", "b"]).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))


def link_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to, itself included.

    A document without words, or without an id, is linked with nothing; the
    latter has no component. Rows that repeat an id share its result.

    Each class first meets its most promising candidate. Of the other pairs only
    those are left to confirm whose ends are not connected by then, so a large
    group of near copies costs a few comparisons for each member.
    """
    spark = docs.sparkSession
    described = write_and_reread(spark, describe(docs, size), "signatures")
    classes = (
        described.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    )
    found = map_batches(sorted_orders(classes), neighbour_pairs, "a long, b long")
    pairs = write_and_reread(spark, found.where("a != b").groupBy("a", "b").agg(F.count("*").alias("orders")), "pairs")
    either = pairs.union(pairs.select("b", "a", "orders")).toDF("id", "other", "orders")
    best = either.groupBy("id").agg(F.max(F.struct("orders", -F.col("other"))).alias("best"))
    best = best.select(F.greatest("id", -F.col("best.col2")).alias("b"), F.least("id", -F.col("best.col2")).alias("a")).distinct()
    own = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(best.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    texts = write_and_reread(spark, own.dropDuplicates(["id"]), "candidates")
    links = write_and_reread(spark, confirm(best, texts, size), "links")
    near = write_and_reread(spark, connected_components(links), "components")
    one = near.select(F.col("id").alias("a"), F.col("component").alias("of_a"))
    two = near.select(F.col("id").alias("b"), F.col("component").alias("of_b"))
    open_pairs = pairs.join(best, ["a", "b"], "left_anti").join(one, "a", "left").join(two, "b", "left")
    open_pairs = open_pairs.where("coalesce(of_a, a) != coalesce(of_b, b)")
    links = near.select("id", "component").union(confirm(open_pairs, texts, size))
    merged = connected_components(links)
    groups = classes.select("digest", "id").join(merged, "id", "left").select("digest", "id", F.coalesce("component", "id").alias("component"))
    groups = write_and_reread(spark, groups, "groups")
    joined = connected_components(links_between_groups(docs, described, groups.select("id", "component"), size)).toDF("component", "root")
    groups = groups.join(joined, "component", "left").select("digest", F.coalesce("root", "component").alias("component"))
    of_class = described.select("digest", "doc_id").join(groups, "digest")
    of_doc = of_class.groupBy("doc_id").agg(F.min("component").alias("component_id"))
    return described.join(of_doc, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 80 % of their two-word shingles, directly or through others."""
    linked = link_documents(read_table(spark, tables_dir, "documents"), 2)
    return linked.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, size: int = 5) -> DataFrame:
    """``docs`` without the near duplicates of another document: of each group the smallest id stays."""
    linked = link_documents(docs, size)
    return docs.join(linked.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
