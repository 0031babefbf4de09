"""Secret scan: known patterns, and character Markov models for secrets that no pattern names.

The patterns find assigned credentials, access keys and long hexadecimal
strings. What they find in the corpus also serves as labelled examples of random
strings, and all other text as examples of ordinary words and identifiers. Two
Markov models of neighbouring characters are counted from these over the corpus
without its held-out documents. A run of key characters is a secret when the random
model explains it better by a margin, which the held-out documents' own secrets and
ordinary runs decide.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.texts import held_out, map_batches, text_bytes
from epiflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
# Parts of every ASSIGN match; texts without them need no search.
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
ASSIGN_LEAST, ACCESS_LEAST, HEX_LEAST, RANDOM_LEAST = 6, 20, 24, 12
# An equals sign parts a name from its value.
KEY_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SYMBOLS = len(KEY_CHARACTERS) + 1
FOLDS = 7
# Share of the random model that is even over all key characters, so that keys unlike the examples count too.
EVEN = 0.5
# Margins (mean log-likelihood ratio per character) are told apart in steps of 1 / STEPS.
STEPS = 20
# Bytes handled at once, which bounds a task's memory whatever the batch size.
BLOCK_BYTES = 4 << 20


def lookup(characters: bytes) -> np.ndarray:
    """Code of each byte: 1 and up for ``characters``, 0 for all others."""
    table = np.zeros(256, np.uint8)
    table[list(characters)] = np.arange(1, len(characters) + 1)
    return table


KEY_CODE = lookup(KEY_CHARACTERS)
IS_HEX = lookup(b"0123456789abcdef") > 0


def runs(member: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values of at least ``least``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], member, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def blocks(texts: list[bytes]):
    """Texts joined by a zero byte into blocks of about ``BLOCK_BYTES``: (first index, texts, joined codes)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            part = texts[first : i + 1]
            yield first, part, np.frombuffer(b"\0".join(part) + b"\0", np.uint8)
            first, size = i + 1, 0


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of assigned credentials and access keys."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= ASSIGN_LEAST]
    if b"AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LEAST]
    return spans


def find_base(part: list[bytes], codes: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Per text of a block, its pattern spans (start, kind, end) in bytes."""
    found = [pattern_spans(text) for text in part]
    offsets = np.cumsum([0, *(len(t) + 1 for t in part)])
    starts, ends = runs(IS_HEX[codes], HEX_LEAST)
    for i, start, end in zip(np.searchsorted(offsets, starts, "right") - 1, starts, ends):
        found[i].append((int(start - offsets[i]), 2, int(end - offsets[i])))
    return found


def secret_value(text: bytes, start: int, kind: int, end: int) -> bytes:
    """The random part of a pattern's span."""
    return ASSIGN.match(text, start).group(2) if kind == 0 else text[start:end]


def pair_counts(batches):
    """Counts of neighbouring characters inside found secrets (``secret`` true) and in all text (false)."""
    counts = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
    for batch in batches:
        for _, part, codes in blocks(text_bytes(batch)):
            key = KEY_CODE[codes].astype(np.int32)
            counts[0] += np.bincount(key[:-1] * SYMBOLS + key[1:], minlength=SYMBOLS * SYMBOLS)
            for text, spans in zip(part, find_base(part, codes)):
                for start, kind, end in spans:
                    own = KEY_CODE[np.frombuffer(secret_value(text, start, kind, end), np.uint8)].astype(np.int32)
                    counts[1] += np.bincount(own[:-1] * SYMBOLS + own[1:], minlength=SYMBOLS * SYMBOLS)
    kind, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(kind == 1), pa.array(pair.astype(np.int32)), pa.array(counts[kind, pair])], ["secret", "pair", "n"]
    )


def fit_ratios(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character after each other one.

    The result has one number for each pair of characters, so
    it is as small for any corpus. Secrets are taken out of the ordinary counts.
    """
    counted = map_batches(docs.select("text"), pair_counts, "secret boolean, pair int, n long")
    counts = np.zeros((2, SYMBOLS, SYMBOLS))
    for row in counted.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect():
        counts[int(row["secret"])].flat[row["pair"]] = row["n"]
    ordinary = np.maximum(counts[0] - counts[1], 0)
    models = [c + 1.0 for c in (ordinary, counts[1])]
    chances = [m[:, 1:] / m[:, 1:].sum(axis=1, keepdims=True) for m in models]
    chances[1] = EVEN / (SYMBOLS - 1) + (1 - EVEN) * chances[1]
    ratios = np.zeros((SYMBOLS, SYMBOLS))
    ratios[:, 1:] = np.log(chances[1] / chances[0])
    ratios[0] = 0.0
    return ratios


def run_margins(codes: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and margins of the runs of key characters."""
    key = KEY_CODE[codes]
    starts, ends = runs(key > 0, RANDOM_LEAST)
    sums = np.concatenate([[0.0], np.cumsum(ratios[key[:-1], key[1:]])])
    return starts, ends, (sums[ends - 1] - sums[starts]) / (ends - starts - 1)


def random_runs(part: list[bytes], codes: np.ndarray, ratios: np.ndarray, least: float, found: list[list[tuple[int, int, int]]]):
    """The runs with a margin of at least ``least`` that touch no pattern's span: (text, start, end, margin)."""
    starts, ends, margins = run_margins(codes, ratios)
    kept = margins >= least
    offsets = np.cumsum([0, *(len(t) + 1 for t in part)])
    texts = np.searchsorted(offsets, starts[kept], "right") - 1
    places = zip(texts.tolist(), (starts[kept] - offsets[texts]).tolist(), (ends[kept] - offsets[texts]).tolist(), margins[kept].tolist())
    return [(i, a, b, m) for i, a, b, m in places if all(b <= s or e <= a for s, _, e in found[i])]


def fit_margin(docs: DataFrame, ratios: np.ndarray) -> float:
    """The margin halfway between the ordinary runs and the secrets in ``docs``.

    The least likely 1 % of the secrets and the top 0.1 % of the ordinary runs, where
    secrets that no pattern names may be, don't move it. Infinite without any secret.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches):
        for batch in batches:
            for _, part, codes in blocks(text_bytes(batch)):
                found = find_base(part, codes)
                values = [secret_value(text, *span) for text, spans in zip(part, found) for span in spans]
                known = run_margins(np.frombuffer(b"\0".join(values) + b"\0", np.uint8), shared.value)[2]
                other = np.array([m for *_, m in random_runs(part, codes, shared.value, -np.inf, found)])
                for secret, margins in ((True, known), (False, other)):
                    steps, n = np.unique(np.floor(margins * STEPS).astype(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([secret] * len(n), pa.bool_()), pa.array(steps), pa.array(n)], ["secret", "step", "n"])

    rows = map_batches(docs.select("text"), run, "secret boolean, step long, n long").groupBy("secret", "step").agg(F.sum("n").alias("n")).collect()
    secret, other = ([(r["step"], r["n"]) for r in sorted(rows) if r["secret"] == own] for own in (True, False))
    if not secret:
        return np.inf

    def quantile(steps: list[tuple[int, int]], share: float) -> int:
        places = np.cumsum([n for _, n in steps])
        return steps[int(np.searchsorted(places, share * places[-1]))][0]

    return (quantile(secret, 0.01) + (quantile(other, 0.999) + 1 if other else 0)) / 2 / STEPS


def in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans, sorted, with byte offsets turned into code points."""
    out, at, points = [], 0, {0: 0}
    for offset in sorted({x for start, _, end in spans for x in (start, end)}):
        points[offset] = points[at] + len(text[at:offset].decode())
        at = offset
    for start, kind, end in sorted(spans):
        out.append((points[start], kind, points[end]))
    return out


def scan_texts(docs: DataFrame, ratios: np.ndarray, margin: float) -> DataFrame:
    """``doc_id`` and ``found``, the secrets of each text as (kind, start, end) in code points, by start.

    One pass without a shuffle; a null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches):
        for batch in batches:
            rows: list[list[dict]] = []
            for _, part, codes in blocks(text_bytes(batch)):
                found = find_base(part, codes)
                for i, start, end, _ in random_runs(part, codes, shared.value, margin, found):
                    found[i].append((start, 3, end))
                for text, spans in zip(part, found):
                    rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in in_code_points(text, spans)] if spans else [])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, found array<struct<kind: string, start: bigint, end: bigint>>"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document by pattern and list all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents")
    apart = held_out(F.col("doc_id"), FOLDS)
    ratios = fit_ratios(docs.where(~apart))
    scanned = scan_texts(docs, ratios, fit_margin(docs.where(apart), ratios))

    def spans(of: str) -> str:
        return f"array_join(transform({of}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"

    counts = [f"CAST(size(filter(found, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in KINDS[:3]]
    base = spans("filter(found, s -> s.kind != 'random')")
    return scanned.selectExpr("doc_id", *counts, f"sha2({base}, 256) AS base_sha256", f"{spans('found')} AS spans")
