"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The counts of words and word pairs are gathered over the whole training text and
quantised: an n-gram of level q is put into the filter q times, once for each
level up to its own. Asking for the levels one after the other until one is
missing gives the count back. Levels stand for 1 to 8, 10, 12, 14, 16, 20, ... and a count
in between takes the one below or above by chance, so that sums of many counts come
out right. The workers of a machine share one copy of the filter and build every
smoothed probability from such questions. The chances of all words after a given one
add up to 1, apart from that chance and with the share that the filter's wrong answers
take counted in.

The filter's size has a bound whatever the corpus: at most ``MOST_ENTRIES`` for each
n-gram length. While they suffice, every n-gram is in it. On a larger corpus it holds
the n-grams from some level on; the rarer ones stay in a table, and the tokens that
need them meet their levels in a join, so scores don't depend on where a count is.
"""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.texts import held_out, lower_words, map_batches, text_bytes
from epiflow.operators.layout import write_and_reread
from epiflow.sources.tables import read_table

FOLDS = 7
# The token after a text's last word, and before its first. No word holds a blank.
END = b" "
MOST_ENTRIES = 2**27
BITS_PER_ENTRY, PROBES = 12, 8
# How often the filter takes an absent n-gram for a present one.
FALSE_SHARE = (1 - math.exp(-PROBES / BITS_PER_ENTRY)) ** PROBES
# What the levels stand for.
LEVEL_COUNTS = np.array([1, 2, 3, *(c * 2**k for k in range(60) for c in (4, 5, 6, 7))], np.int64)
# The filter has this many parts, each built on its own. Pairs are summed in groups
# of about GROUP_PAIRS keys, one or more to a part.
PARTS = 1024
GROUP_PAIRS = 1_000_000
# Weight of the word's own frequency against the counts that follow a word, and how
# much it rises with the number of pairs that are expected to be there by mistake.
BACKOFF, BACKOFF_PER_MISTAKE = 40.0, 4.0
# The most frequent words, at most so many, are counted in place; the rest meet their counts in a join.
HEAD_WORDS = 700_000
FLUSH_WORDS, FLUSH_PAIRS = 100_000, 1_000_000
MIX, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Vocabulary(dict):
    """Numbers the words of some texts and keeps a 64-bit hash of each."""

    def __init__(self):
        super().__init__()
        self.hashes: list[int] = []

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh64_intdigest(word, 42))
        self[word] = number = len(self.hashes) - 1
        return number

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all tokens, and how many each text has."""
        words = [[*lower_words(t), END] for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        return np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum()), lengths


def pair_keys(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; before a text's first stands the end of another."""
    before = np.roll(hashes, 1)
    before[np.concatenate([[0], np.cumsum(lengths)[:-1]])] = np.uint64(xxhash.xxh64_intdigest(END, 42))
    keys = (before * ODD + hashes) * MIX
    return keys ^ (keys >> np.uint64(31))


def slices(batches, rows: int = 1000):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def count_words(batches):
    """Counts of the tokens, summed within the task as far as memory allows."""
    vocabulary, counts = Vocabulary(), np.zeros(0, np.int64)

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(list(vocabulary), pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "n"])

    for batch in slices(batches):
        numbers, _ = vocabulary.tokens(text_bytes(batch))
        own = np.bincount(numbers, minlength=len(vocabulary))
        own[: len(counts)] += counts
        counts = own
        if len(vocabulary) > FLUSH_WORDS:
            yield flush()
            vocabulary, counts = Vocabulary(), np.zeros(0, np.int64)
    yield flush()


def part_of(keys: np.ndarray) -> np.ndarray:
    """The part of the filter that a key belongs to: its upper ten bits."""
    return (keys >> np.uint64(54)).astype(np.int64)


def packed_groups(keys: np.ndarray, counts: np.ndarray, split: int) -> pa.RecordBatch:
    """Keys and counts packed into one row for each group: ``split`` groups make a part."""
    group = part_of(keys) * split + (keys % np.uint64(split)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    ends = [*first[1:], len(order)]
    keys, counts = keys[order], counts[order].astype(np.int64)
    columns = [[x[a:b].tobytes() for a, b in zip(first, ends)] for x in (keys, counts)]
    return pa.RecordBatch.from_arrays([pa.array(groups), *(pa.array(c, pa.binary()) for c in columns)], ["part", "packed", "counts"])


def count_pairs(batches, split: int):
    """Counts of the word pairs' keys, summed within the task as far as memory allows."""
    waiting, size = [], 0
    for batch in slices(batches):
        vocabulary = Vocabulary()
        numbers, lengths = vocabulary.tokens(text_bytes(batch))
        waiting.append(pair_keys(np.array(vocabulary.hashes, np.uint64)[numbers], lengths))
        size += len(numbers)
        if size > FLUSH_PAIRS:
            yield packed_groups(*np.unique(np.concatenate(waiting), return_counts=True), split)
            waiting, size = [], 0
    if waiting:
        yield packed_groups(*np.unique(np.concatenate(waiting), return_counts=True), split)


def level_of(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The level of each count, from 1 on; between two levels a hash of the key decides, with the chances that keep the mean."""
    below = np.searchsorted(LEVEL_COUNTS, counts, side="right")
    low, high = LEVEL_COUNTS[below - 1], LEVEL_COUNTS[below]
    draw = ((keys * ODD) >> np.uint64(40)).astype(np.float64) / 2**24
    return below + (draw < (counts - low) / (high - low))


def level_column(n: str) -> Column:
    """The level just below a count."""
    octave = f"greatest(0, int(log2({n}) + 1e-9) - 2)"
    return F.expr(f"4 * {octave} + {n} DIV shiftleft(1L, {octave})")


def packed_levels(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Keys packed into one row for each part of the filter and level."""
    group = part_of(keys) * 256 + level_of(keys, counts)
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    keys = keys[order]
    packed = [keys[a:b].tobytes() for a, b in zip(first, [*first[1:], len(order)])]
    return pa.RecordBatch.from_arrays([pa.array(groups // 256), pa.array(groups % 256), pa.array(packed, pa.binary())], ["part", "level", "packed"])


def sum_group(rows: pa.Table) -> pa.Table:
    """The pairs of one group by the levels of their whole counts."""
    keys, counts = (np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in (("packed", np.uint64), ("counts", np.int64)))
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return pa.Table.from_batches([packed_levels(keys, np.add.reduceat(counts[order], first))])


def pair_names(keys: np.ndarray) -> list[bytes]:
    """What stands for pairs in a column of words: no word begins with a blank."""
    packed = keys.astype(np.uint64).tobytes()
    return [b"  " + packed[i : i + 8] for i in range(0, len(packed), 8)]


def unpack_pairs(batches):
    """One row for each packed pair, with the count of its level."""
    for batch in batches:
        for packed, level in zip(batch.column("packed").to_pylist(), batch.column("level").to_pylist()):
            names = pair_names(np.frombuffer(packed, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(np.full(len(names), LEVEL_COUNTS[level - 1]))], ["word", "n"])


def bit_places(keys: np.ndarray, level: np.ndarray | int, sizes: np.ndarray | int, probes: range = range(PROBES)) -> list[np.ndarray]:
    """The bits that stand for ``keys`` at ``level`` in parts of ``sizes`` bits."""
    x = (keys ^ (np.uint64(1) + np.asarray(level).astype(np.uint64)) * ODD) * MIX
    x ^= x >> np.uint64(29)
    x *= ODD
    low, high = x & np.uint64(0xFFFFFFFF), (x >> np.uint64(32)) | np.uint64(1)
    return [((low + np.uint64(i) * high) % sizes).astype(np.int64) for i in probes]


def build_part(rows: pa.Table, first: int) -> pa.Table:
    """One part of the filter from the keys that belong to it; level ``first`` is the lowest that it tells."""
    packed = [np.frombuffer(p, np.uint64) for p in rows.column("packed").to_pylist()]
    levels = np.repeat(rows.column("level").to_numpy() - first + 1, [len(p) for p in packed])
    keys = np.repeat(np.concatenate(packed), levels)
    each = np.arange(len(keys)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    size = -(-len(keys) * BITS_PER_ENTRY // 64) * 64
    bits = np.zeros(size, bool)
    for places in bit_places(keys, each, np.uint64(max(1, size))) if size else ():
        bits[places] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.Table.from_arrays([rows.column("part").combine_chunks()[:1], pa.array([packed], pa.binary())], ["part", "bits"])


class ModelFile:
    """Where the counts lie in a file that Spark copies to every machine.

    All Python workers of a machine map that copy and so share its memory. It holds
    the hashes of the ``head`` most frequent words, sorted, their exact counts, and
    the filter's parts, whose places are ``offsets`` and ``sizes`` in bits.
    """

    def __init__(self, name: str, head: int, offsets: np.ndarray, sizes: np.ndarray):
        self.name, self.head, self.offsets, self.sizes = name, head, offsets, sizes

    def mapped(self) -> np.ndarray:
        return np.asarray(np.memmap(SparkFiles.get(self.name), np.uint8, mode="r"))

    def head_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Exact counts of the words that are among the most frequent, 0 for others."""
        if not self.head:
            return np.zeros(len(hashes), np.int64)
        known, counts = self.mapped()[: 16 * self.head].view(np.uint64).reshape(2, -1)
        place = np.minimum(np.searchsorted(known, hashes), self.head - 1)
        return np.where(known[place] == hashes, counts[place].view(np.int64), 0)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 if the filter doesn't hold it: ask for 1, 2, ... until one is missing.

        Equal keys are asked about once, and in order, so that neighbours read the same part.
        """
        keys, own = np.unique(keys, return_inverse=True)
        levels, part, held = np.zeros(len(keys), np.int64), part_of(keys), self.mapped()
        asked = np.flatnonzero(self.sizes[part] > 1)
        while len(asked):
            # Most keys that are missing show it at the first two places.
            for probes in (range(2), range(2, PROBES)):
                sizes, offsets = self.sizes[part[asked]], self.offsets[part[asked]]
                there = np.ones(len(asked), bool)
                for places in bit_places(keys[asked], levels[asked] + 1, sizes, probes):
                    places += offsets
                    there &= (held[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0
                asked = asked[there]
            levels[asked] += 1
        return levels[own]


class LanguageModel:
    """Word probabilities given the word before, from counts that the filter remembers.

    ``first`` is the lowest level in the filter, ``total`` the number of training tokens,
    ``distinct`` that of different ones and ``unknown`` the chance of all others.
    """

    def __init__(self, counts: ModelFile, first: int, total: int, distinct: int, unknown: float):
        self.counts, self.first, self.total, self.unknown = counts, first, max(1, total), unknown
        # Among all words, what seems to follow a given one without ever doing so: each such pair has the lowest count
        # that is believed. That is the filter's second level if there is a table to ask about the first.
        wrong = 1 if first == 1 else 2
        self.mistaken = FALSE_SHARE**wrong * distinct * float(LEVEL_COUNTS[first + wrong - 2])
        self.backoff = BACKOFF + BACKOFF_PER_MISTAKE * self.mistaken

    def held(self, keys: np.ndarray) -> np.ndarray:
        """Counts that the filter has for n-grams, 0 for those that it doesn't hold or, if there is a table of the rare ones, may hold by mistake."""
        levels = self.counts.levels(keys)
        return np.where(levels > (self.first > 1), LEVEL_COUNTS[self.first - 2 + levels], 0).astype(np.float64)

    def held_counts(self, hashes: np.ndarray, numbers: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Counts of each token, of the one before it and of the two together; 0 if unknown here."""
        own = self.counts.head_counts(hashes).astype(np.float64)
        own[own == 0] = self.held(hashes[own == 0])
        own = own[numbers]
        # Every text closes with its end, which so comes before the next one's first token.
        return [own, np.roll(own, 1), self.held(pair_keys(hashes[numbers], lengths))]

    def log_chances(self, own: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """log10 probability of each token. All words without a count are one unknown word."""
        alone = np.where(own > 0, (1 - self.unknown) * own / self.total, self.unknown)
        return np.log10((np.minimum(pairs, before) + self.backoff * alone) / (before + self.mistaken + self.backoff))

    def log_chance(self) -> Column:
        """The same for columns ``own``, ``before`` and ``pair``."""
        alone = F.when(F.col("own") > 0, (1 - self.unknown) * F.col("own") / self.total).otherwise(self.unknown)
        return F.log10((F.least("pair", "before") + self.backoff * alone) / (F.col("before") + self.mistaken + self.backoff))


def pack_words(batches):
    """The words by level, under the keys by which the filter knows them."""
    for batch in batches:
        keys = [xxhash.xxh64_intdigest(w, 42) for w in text_bytes(batch, "word")]
        if keys:
            yield packed_levels(np.array(keys, np.uint64), batch.column("n").to_numpy())


def first_level(sizes: DataFrame) -> int:
    """The lowest level from which on the n-grams fit into the filter, given how many (``size``) each level has."""
    sizes = {r["level"]: r["size"] for r in sizes.collect()}
    first = 1
    while sum((level - first + 1) * n for level, n in sizes.items() if level >= first) > MOST_ENTRIES:
        first += 1
    return first


def train(training: DataFrame, words: DataFrame, tokens: int, distinct: int) -> tuple[LanguageModel, DataFrame | None]:
    """Gather the counts of all pairs, put them and the words' into the filter, and share it (its size is bounded).

    Pairs too rare for the filter come as a table ``word, n``; it is None when the filter holds all.
    """
    split = 1 + tokens // (PARTS * GROUP_PAIRS)
    pairs = map_batches(training.select("text"), lambda batches: count_pairs(batches, split), "part long, packed binary, counts binary")
    kind = "part long, level long, packed binary"
    pairs = pairs.groupBy("part").applyInArrow(sum_group, kind)
    first, rare = 1, None
    # An n-gram has no more entries than occurrences, so fewer tokens fit in any case.
    if tokens > MOST_ENTRIES:
        pairs = write_and_reread(training.sparkSession, pairs, "pair_levels")
        of_pairs = pairs.groupBy("level").agg(F.sum(F.expr("octet_length(packed) div 8")).alias("size"))
        of_words = words.groupBy(level_column("n").alias("level")).agg(F.count("*").alias("size"))
        first = max(first_level(of_pairs), first_level(of_words))
    if first > 1:
        rare = map_batches(pairs.where(F.col("level") <= first).select("level", "packed"), unpack_pairs, "word binary, n long")
    held = pairs.union(map_batches(words, pack_words, kind)).where(F.col("level") >= first)
    parts = held.groupBy("part").applyInArrow(lambda rows: build_part(rows, first), "part long, bits binary")
    parts = write_and_reread(training.sparkSession, parts, "ngram_filter")
    # Words seen once tell how often an unknown word comes.
    unseen = words.where("n = 1").count()
    unknown = min(0.5, (unseen + 1) / (tokens + 2))
    return LanguageModel(share_counts(parts, *most_frequent(words)), first, tokens, distinct, unknown), rare


def share_counts(parts: DataFrame, hashes: np.ndarray, counts: np.ndarray) -> ModelFile:
    """Write the frequent words and the filter's parts to a file, one after the other, and have Spark copy it to the executors.

    Executors that start later get it as well. They fetch it from Spark's driver, so no folder is shared for it.
    """
    folder = tempfile.mkdtemp(prefix="ngrams-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"{uuid.uuid4().hex}.ngrams"
    offsets, sizes = np.zeros(PARTS, np.int64), np.ones(PARTS, np.uint64)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(hashes.tobytes())
        file.write(counts.tobytes())
        for part, bits in parts.toLocalIterator():
            offsets[part], sizes[part] = file.tell() * 8, max(1, len(bits) * 8)
            file.write(bits)
        # An empty file can't be mapped.
        file.write(b"\0")
    parts.sparkSession.sparkContext.addFile(f"{folder}/{name}")
    return ModelFile(name, len(hashes), offsets, sizes)


def most_frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most frequent words: all down to the count from which there are at most ``HEAD_WORDS``."""
    step = F.floor(F.log2("n") * 8).cast("int")
    least, held = None, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > HEAD_WORDS:
            break
        least = row["step"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The hash with seed 42 that ``Vocabulary`` takes as well.
    table = words.where(step >= least).select(F.xxhash64("word").alias("hash"), "n").toArrow()
    hashes, counts = table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each text, one for each of its words whose count the model doesn't have exactly, and the counts it still asks for.

    The first kind has ``score``, the log10 probability of the text, and sums over
    the other words; its ``word`` is a blank and the row's number, which no
    word equals and which spreads these rows in a later join. Tokens with a count
    that is too rare for the filter are left out of ``score``. Each has a number
    ``ask``, a row for its pair with the counts that are known, and a row for each
    word whose count is not; ``role`` tells them apart.
    """

    def run(batches):
        for batch in slices(batches):
            vocabulary = Vocabulary()
            numbers, lengths = vocabulary.tokens(text_bytes(batch))
            text = np.repeat(np.arange(len(lengths)), lengths)
            hashes = np.array(vocabulary.hashes, np.uint64)
            held = model.held_counts(hashes, numbers, lengths)
            chances = model.log_chances(*held)
            asks = np.flatnonzero(np.min(held, axis=0) == 0) if model.first > 1 else np.zeros(0, np.int64)
            chances[asks] = 0.0
            counts = model.counts.head_counts(hashes)
            known = counts[numbers] > 0
            sums = [np.bincount(text, v, len(lengths)) for v in (chances, known, np.log10(counts + 1.0)[numbers])]
            row = batch.column("row").to_numpy()
            rest = text[~known] * len(counts) + numbers[~known]
            rest, times = np.unique(rest, return_counts=True)
            spelled = list(vocabulary)
            words = [b" %d" % r for r in row] + [spelled[i] for i in (rest % len(counts)).tolist()]
            own, before = (asks[x[asks] == 0] for x in held[:2])
            words += pair_names(pair_keys(hashes[numbers], lengths)[asks])
            words += [spelled[i] for x in (numbers[own], np.roll(numbers, 1)[before]) for i in x.tolist()]
            asked = np.concatenate([asks, own, before])
            none, last = [None] * (len(rest) + len(asked)), [None] * (len(own) + len(before))
            first = [None] * (len(row) + len(rest))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([row, row[rest // len(counts)], row[text[asked]]])),
                    pa.array(words, pa.binary()),
                    pa.array(np.concatenate([np.zeros(len(row), np.int64), times, np.zeros(len(asked), np.int64)])),
                    pa.array(batch.column("doc_id").to_pylist() + none, pa.int64()),
                    pa.array(lengths.tolist() + none, pa.int64()),
                    *(pa.array(s.tolist() + none, pa.float64()) for s in sums),
                    pa.array(first + asked.tolist(), pa.int64()),
                    pa.array(first + ["pair"] * len(asks) + ["own"] * len(own) + ["before"] * len(before), pa.string()),
                    *(pa.array(first + x[asks].tolist() + last, pa.float64()) for x in held[:2]),
                ],
                ["row", "word", "times", "doc_id", "n_tokens", "score", "known", "logs", "ask", "role", "own", "before"],
            )

    schema = (
        "row long, word binary, times long, doc_id long, n_tokens long, score double, known double, logs double, "
        "ask long, role string, own double, before double"
    )
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(numbered, run, schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, next to what plain word frequencies with add-one smoothing give it.

    ``base_score`` uses exact counts: frequent words are looked up in place and
    the others joined to their counts. A null text counts as empty and has only
    its end. Repeated rows are scored one by one.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    training = docs.where(~held_out(F.col("doc_id"), FOLDS))
    counted = map_batches(training.select("text"), count_words, "word string, n long")
    words = write_and_reread(spark, counted.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model, rare = train(training, words, tokens, distinct)
    scored = score_texts(docs, model)
    counts = words.select(F.col("word").cast("binary").alias("word"), "n")
    met = scored.join(counts if rare is None else counts.union(rare), "word", "left")
    asked = {c: F.max(F.when(F.col("role") == c, F.coalesce("n", F.lit(0)).cast("double"))) for c in ("own", "before", "pair")}
    found = met.repartition("row").groupBy("row", "ask").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        (F.max("known") + F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.max("logs") + F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))).alias("logs"),
        F.max("score").alias("score"),
        F.coalesce(asked["own"], F.max("own")).alias("own"),
        F.coalesce(asked["before"], F.max("before")).alias("before"),
        asked["pair"].alias("pair"),
    )
    found = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.max("n_known").cast("long").alias("n_known"),
        F.max("logs").alias("logs"),
        F.sum(F.when(F.col("ask").isNull(), F.col("score")).otherwise(model.log_chance())).alias("score"),
    )
    return found.select(
        "doc_id",
        held_out(F.col("doc_id"), FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        "score",
    )
