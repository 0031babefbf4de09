"""Byte-pair encoding and decoding with a published vocabulary file.

A word's adjacent pairs are the leaves of a segment tree, each holding the
pair's merge rank and position. The root is the leftmost pair of the lowest
rank; merging it changes three leaves, each repaired in logarithmic time, until
the root says that no pair can be merged. The trees of many words are rows of one
array and advance together. The vocabulary is of the kind that drops white
space, lower-cases, and marks the end of each word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from epiflow.llm.texts import map_batches, text_bytes
from epiflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_OF_WORD = "</w>"
# The vocabulary's split: contractions, runs of letters, single digits, runs of anything else but white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Chunks remembered per Python worker (the memory is emptied when full), and tree nodes merged at once.
CACHED_CHUNKS = 600_000
NODES_AT_ONCE = 1 << 20
NO_MERGE = np.int64(1 << 60)
POSITION = np.int64((1 << 32) - 1)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Merges:
    """The merge table: which pairs merge, in which order, into what."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self.keys, self.ranks = np.unique(keys, return_index=True)
        self.merged = np.array(merged, np.int64)

    def leaf(self, a: np.ndarray, b: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Leaf values of the pairs ``a, b``: rank and position, or ``NO_MERGE``. Symbol -1 merges with nothing."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at] << 32 | position, NO_MERGE)

    def apply(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge every row of ``symbols`` to the end; used-up places become -1.

        A row holds up to ``width`` + 1 symbols and then -1, two places longer than
        its longest word. ``width`` is a power of two.
        """
        n, places = symbols.shape
        tree = np.full((n, 2 * width), NO_MERGE)
        tree[:, width:] = self.leaf(symbols[:, :width], symbols[:, 1 : width + 1], np.arange(width))
        half = width
        while half > 1:
            tree[:, half // 2 : half] = np.minimum(tree[:, half : 2 * half : 2], tree[:, half + 1 : 2 * half : 2])
            half //= 2
        after = np.minimum(np.tile(np.arange(1, places + 1), (n, 1)), places - 1)
        before = np.tile(np.arange(-1, places - 1), (n, 1))
        before[:, 0] = places - 1
        rows = np.arange(n)
        while len(rows := rows[tree[rows, 1] < NO_MERGE]):
            root = tree[rows, 1]
            i = root & POSITION
            j = after[rows, i]
            k = after[rows, j]
            new = self.merged[root >> 32]
            symbols[rows, i], symbols[rows, j] = new, -1
            after[rows, i], before[rows, k] = k, i
            h = before[rows, i]
            inside = j < width
            self.put(tree, rows[inside], width + j[inside], NO_MERGE)
            self.put(tree, rows, width + i, self.leaf(new, symbols[rows, k], i))
            inside = h < width
            self.put(tree, rows[inside], width + h[inside], self.leaf(symbols[rows, h], new, h)[inside])
        return symbols

    @staticmethod
    def put(tree: np.ndarray, rows: np.ndarray, node: np.ndarray, value: np.ndarray) -> None:
        """Set one leaf of each row and repair the nodes above it."""
        tree[rows, node] = value
        for _ in range(tree.shape[1].bit_length() - 2):
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value


class Codec:
    """Encodes texts to token ids and ids back to text, for one vocabulary file."""

    def __init__(self, definition: dict):
        vocabulary = definition["model"]["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in definition["model"]["merges"]]
        self.merges = Merges([(vocabulary[a], vocabulary[b]) for a, b in pairs], [vocabulary[a + b] for a, b in pairs])
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + END_OF_WORD] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t.encode() for t, i in (vocabulary | self.special).items()}
        self.chunks: dict[bytes, bytes] = {}

    def __getstate__(self):
        return self.__dict__ | {"chunks": {}}

    def pieces(self, chunk: str) -> list[str]:
        """The words, or special tokens, of a stretch of text without ASCII white space."""
        if self.marks and "<" in chunk and (parts := self.marks.split(chunk))[1:]:
            return [piece for p in parts for piece in ([p] if p in self.special else self.pieces(p))]
        # Letters are lower-cased one by one: a final sigma stays an ordinary one.
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [plain] if plain.isalpha() else PIECES.findall(plain)

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each word. Words of like length share an array of trees."""
        known = {w: np.array([self.special[w]], "<u4").tobytes() for w in words if w in self.special}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            if word not in known:
                raw = word.encode()
                by_width.setdefault(1 << max(0, len(raw) - 2).bit_length(), []).append((word, raw))
        for width, group in by_width.items():
            step = max(1, NODES_AT_ONCE // width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                lengths = np.array([len(raw) for _, raw in part])
                codes = np.frombuffer(b"".join(raw for _, raw in part), np.uint8)
                ids = self.inner[codes]
                ends = np.cumsum(lengths) - 1
                ids[ends] = self.last[codes[ends]]
                symbols = np.full((len(part), width + 3), -1, np.int64)
                symbols[np.arange(width + 3) < lengths[:, None]] = ids
                symbols = self.merges.apply(symbols, width)
                kept = symbols >= 0
                packed = symbols[kept].astype("<u4").tobytes()
                stops = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                for (word, _), a, b in zip(part, [0, *stops], stops):
                    known[word] = packed[a:b]
        return known

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian 32-bit integers.

        No token crosses white space, so each chunk is encoded once and remembered.
        """
        known, out = self.chunks, []
        for text in texts:
            chunks = text.split()
            out.append(chunks)
        if len(known) > CACHED_CHUNKS:
            known.clear()
        new = {c: self.pieces(c.decode()) for c in set().union(*out).difference(known)}
        words = self.encode_words({w for pieces in new.values() for w in pieces})
        for chunk, pieces in new.items():
            known[chunk] = words[pieces[0]] if len(pieces) == 1 else b"".join([words[w] for w in pieces])
        return [b"".join([known[c] for c in chunks]) for chunks in out]

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of packed ids: the tokens as the vocabulary spells them, separated by spaces."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_codec(path: str | None = None) -> Codec:
    """The codec of a vocabulary file; by default the word vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return Codec(json.load(f))


def encoded_batches(codec: Codec, batches):
    """Each batch's ``doc_id`` column with the packed ids of its texts, about 1,000 texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield part.column("doc_id"), codec.encode(text_bytes(part))


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id``, ``ids`` (token ids) and ``decoded`` (the text that they give back) of every row.

    One pass without a shuffle. A null or empty text has no ids and decodes to "".
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches):
        for doc_id, ids in encoded_batches(shared.value, batches):
            lists = pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32()))
            decoded = pa.array([shared.value.decode(i) for i in ids], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([doc_id, lists, decoded], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, ids array<int>, decoded string")


def encode_digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """Per row, the number of tokens and the SHA-256 of the packed ids and of the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def run(batches):
        for doc_id, ids in encoded_batches(shared.value, batches):
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            of_ids = pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string())
            of_text = pa.array([hashlib.sha256(shared.value.decode(i)).hexdigest() for i in ids], pa.string())
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays([doc_id, counts, of_ids, of_text], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, reported by digests that any other codec can be held against."""
    return encode_digests(read_table(spark, tables_dir, "documents"), load_codec())
