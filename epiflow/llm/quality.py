"""Quality classifier by compression.

Two zstandard dictionaries are built, one from well-written and one from poor
labelled text. A text that the good dictionary compresses better than the poor
one reads like good text; the difference of the two sizes, relative to the
text's length, is calibrated into a probability. The size under the good
dictionary goes in as well, because text that repeats itself compresses well
under either.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.calibration import Calibration, fit_calibration
from epiflow.llm.texts import held_out, labelled_sample, map_batches, set_aside, text_bytes
from epiflow.sources.tables import read_table

FOLDS = 4
GOOD_SCORE = 0.7
# Labelled texts of each class to learn from, and blocks of them that a dictionary is made of.
SAMPLE_PER_CLASS, DICTIONARY_BLOCKS = 4000, 3000
DICTIONARY_BYTES = 112_640
LEVEL = 3
# Texts are compressed in blocks of this size, so that the dictionary counts in
# every part of a long text and not only at its start.
BLOCK_BYTES = 4096


class CompressionClassifier:
    """Two dictionaries and a calibration; scores raw UTF-8 texts."""

    def __init__(self, dictionaries: list[bytes], calibration: Calibration | None, constant: float):
        self.dictionaries = dictionaries
        self.calibration = calibration
        self.constant = constant

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for raw in self.dictionaries:
            known = zstandard.ZstdCompressionDict(raw)
            known.precompute_compress(level=LEVEL)
            made.append(
                zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
                )
            )
        return made

    def measure(self, texts: Iterable[bytes]) -> np.ndarray:
        """Per text: (poor size - good size) / length, and good size / length."""
        poor, good = self.compressors()
        rows = []
        for text in texts:
            sizes = [0, 0]
            for start in range(0, len(text), BLOCK_BYTES):
                block = text[start : start + BLOCK_BYTES]
                sizes[0] += len(poor.compress(block))
                sizes[1] += len(good.compress(block))
            n = len(text) + 1
            rows.append(((sizes[0] - sizes[1]) / n, sizes[1] / n))
        return np.array(rows, dtype=float).reshape(-1, 2)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good; an empty text holds nothing worth keeping and gets 0."""
        if self.calibration is None:
            scores = np.full(len(texts), self.constant)
        else:
            scores = self.calibration(self.measure(texts))
        scores[[not t for t in texts]] = 0.0
        return scores


def text_blocks(batches):
    """The blocks of each text, numbered, in which it is also compressed later."""
    for batch in batches:
        rows = [
            (label, draw, start, text[start : start + BLOCK_BYTES])
            for label, draw, text in zip(batch.column("label").to_pylist(), batch.column("draw").to_pylist(), text_bytes(batch))
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["label", "draw", "start", "block"])


def fit(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Learn from a bounded sample of labelled rows: at most ``SAMPLE_PER_CLASS`` whole texts of each class.

    Half of the texts make the dictionaries, from blocks drawn from all their parts;
    the others are measured where they are and calibrate. If a class has no text in
    either half there is nothing to compare: every text then gets the share of
    good labels, or 1 if there are no labels at all.
    """
    sample, sizes = labelled_sample(docs, labels, "quality", folds=FOLDS, per_class=SAMPLE_PER_CLASS)
    sample = sample.where("octet_length(text) > 0")
    blocks = map_batches(sample.where("draw % 2 = 0").select("label", "draw", "text"), text_blocks, "label int, draw long, start long, block binary")
    place = F.xxhash64("draw", "start")
    drawn = [blocks.where(F.col("label") == y).orderBy(place, "block").limit(DICTIONARY_BLOCKS).select("block") for y in (0, 1)]
    texts = [[bytes(row[0]) for row in own.collect()] for own in drawn]
    total = sum(sizes.values())
    model = CompressionClassifier([], None, sizes.get(1, 0) / total if total else 1.0)
    if not all(texts):
        return model
    model.dictionaries = [dictionary(own) for own in texts]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            found = shared.value.measure(text_bytes(batch))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["label", "gain", "size"])

    rest = sample.where("draw % 2 != 0").select("label", "text")
    measured = map_batches(rest, measure, "label int, gain double, size double").orderBy("label", "gain", "size").toPandas()
    if measured["label"].nunique() == 2:
        model.calibration = fit_calibration(measured[["gain", "size"]].to_numpy(), measured["label"].to_numpy(), sizes)
    return model


def dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of ``texts``; plain text serves as one where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def score_texts(docs: DataFrame, model: CompressionClassifier, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and ``score``, the probability that the text is good. One pass, no shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*columns, *([] if "text" in columns else ["text"]))

    def run(batches):
        for batch in batches:
            scores = pa.array(shared.value.score(text_bytes(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), scores], [*columns, "score"])

    fields = ", ".join(f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in columns)
    return map_batches(kept, run, f"{fields}, score double")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality.

    Repeated rows get equal scores, a null text counts as empty, and an empty
    ``documents`` table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = score_texts(docs, model, ["doc_id"])
    return scored.select(
        "doc_id",
        held_out(scored["doc_id"], FOLDS).alias("held_out"),
        "score",
        (scored["score"] >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns, whatever their names.

    All are kept if there are too few labels to learn from.
    """
    model = fit(docs, labels)
    if model.calibration is None:
        return docs
    own, names = set_aside(docs, ("text",))
    return score_texts(own, model, own.columns).where(f"score >= {GOOD_SCORE}").select(*own.columns).withColumnsRenamed(names)
