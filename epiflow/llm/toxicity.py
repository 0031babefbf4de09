"""Toxicity by two Kneser-Ney character models, one per class.

Each model gives the probability of an expression letter by letter, from its
beginning. Letters seen after the same history get discounted class counts; what
the discount frees goes to shorter histories, whose counts both classes share.
A rare expression therefore gets nearly the same likelihood from either model,
and one that only toxic texts use stands out. A document is judged by its most
toxic expression and by the mean over its length.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.calibration import Calibration, fit_calibration
from epiflow.llm.texts import held_out, labelled_sample, map_batches, text_strings
from epiflow.sources.tables import read_table

FOLDS = 4
TOXIC_SCORE = 0.3
SAMPLE_PER_CLASS = 3000
HISTORY = 5
DISCOUNT = 0.75
LETTERS = 200
START, END = "\x02", "\x03"
CACHED_WORDS = 400_000


def letter_counts(words: Counter) -> Counter:
    """How often each letter follows each history of at most ``HISTORY`` letters, as history + letter."""
    counts: Counter = Counter()
    for word, n in words.items():
        s = START + word + END
        for i in range(1, len(s)):
            counts[s[max(0, i - HISTORY) : i + 1]] += n
    return counts


class ExpressionModel:
    """Log-likelihood ratio, toxic against ordinary, of any word."""

    def __init__(self, ratios: dict[str, float], unseen: dict[str, float]):
        self.ratios = ratios
        self.unseen = unseen

    @classmethod
    def fit(cls, counts: dict[str, tuple[int, int]]) -> ExpressionModel:
        """``counts``: by history + letter, how many ordinary and how many toxic texts have it."""
        shared = SharedBackoff(counts)
        totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for gram, pair in counts.items():
            t = totals[gram[:-1]]
            for k in (0, 1):
                t[k] += pair[k]
                t[2 + k] += pair[k] > 0
        freed = {h: [DISCOUNT * t[2 + k] / t[k] if t[k] else 1.0 for k in (0, 1)] for h, t in totals.items()}
        ratios = {}
        for gram, pair in counts.items():
            h = gram[:-1]
            lower = shared.probability(h[1:], gram[-1])
            p = [
                (max(pair[k] - DISCOUNT, 0) / totals[h][k] if totals[h][k] else 0.0) + freed[h][k] * lower
                for k in (0, 1)
            ]
            ratios[gram] = math.log(p[1] / p[0])
        # A letter new to a known history gets only the freed mass, so the shared part cancels out.
        return cls(ratios, {h: math.log(f[1] / f[0]) for h, f in freed.items()})

    def ratio(self, word: str) -> float:
        s, total = START + word + END, 0.0
        for i in range(1, len(s)):
            gram = s[max(0, i - HISTORY) : i + 1]
            r = self.ratios.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if r is None else r
        return total


class SharedBackoff:
    """The lower orders: in how many different contexts a letter continues a history, both classes together."""

    def __init__(self, grams: dict[str, tuple[int, int]]):
        self.after: dict[str, Counter] = defaultdict(Counter)
        seen = set()
        for gram in grams:
            for start in range(len(gram) - 1):
                longer = gram[start:]
                if longer in seen:
                    break
                seen.add(longer)
                self.after[longer[1:-1]][longer[-1]] += 1
        self.totals = {h: sum(c.values()) for h, c in self.after.items()}
        self.known: dict[str, float] = {}

    def probability(self, history: str, letter: str) -> float:
        key = history + letter
        p = self.known.get(key)
        if p is None:
            after = self.after.get(history)
            if not history:
                p = ((after[letter] if after else 0) + 1) / (self.totals.get("", 0) + LETTERS)
            elif not after:
                p = self.probability(history[1:], letter)
            else:
                p = max(after[letter] - DISCOUNT, 0) + DISCOUNT * len(after) * self.probability(history[1:], letter)
                p /= self.totals[history]
            self.known[key] = p
        return p


class ToxicityClassifier:
    """The expression model and a calibration of three readings of a text."""

    def __init__(self, model: ExpressionModel | None, calibration: Calibration | None, constant: float):
        self.model = model
        self.calibration = calibration
        self.constant = constant
        self.words: dict[str, float] = {}

    def measure(self, texts: list[str]) -> np.ndarray:
        """Per text: the highest ratio of a word, that ratio per letter, and the mean ratio per letter of the text."""
        known, rows = self.words, []
        for text in texts:
            words = text.lower().split()
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in set(words).difference(known):
                known[w] = self.model.ratio(w)
            if not words:
                rows.append((0.0, 0.0, 0.0))
                continue
            ratios = [known[w] for w in words]
            top = max(ratios)
            rows.append((top, top / (len(words[ratios.index(top)]) + 1), sum(ratios) / (len(text) + 1)))
        return np.array(rows, dtype=float).reshape(-1, 3)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; an empty text gets what a text without any telling word gets."""
        if self.calibration is None:
            return np.full(len(texts), self.constant)
        return self.calibration(self.measure(texts))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityClassifier:
    """Learn from at most ``SAMPLE_PER_CLASS`` labelled texts of each class.

    Two thirds of the sample give the counts, summed on the executors, and one
    third calibrates. Without texts of both classes every text gets the share
    of toxic labels, or 0 if there are none.
    """
    sample, sizes = labelled_sample(docs, labels, "toxic", folds=FOLDS, per_class=SAMPLE_PER_CLASS)
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 5:
        total = sum(sizes.values())
        return ToxicityClassifier(None, None, sizes.get(1, 0) / total if total else 0.0)
    counted = map_batches(sample.where("pmod(draw, 3) != 0").select("label", "text"), count_letters, "gram string, label int, n long")
    rows = (
        counted.groupBy("gram")
        .agg(F.sum(F.expr("IF(label = 0, n, 0)")).alias("ordinary"), F.sum(F.expr("IF(label = 1, n, 0)")).alias("toxic"))
        .toArrow()
    )
    counts = dict(zip(rows["gram"].to_pylist(), zip(rows["ordinary"].to_pylist(), rows["toxic"].to_pylist())))
    model = ToxicityClassifier(ExpressionModel.fit(counts), None, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            found = shared.value.measure(text_strings(batch))
            columns = [batch.column("label"), *(pa.array(found[:, i]) for i in range(3))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "top", "dense", "mean"])

    rest = sample.where("pmod(draw, 3) = 0").select("label", "text")
    measured = map_batches(rest, measure, "label int, top double, dense double, mean double").toPandas()
    truth = measured["label"].to_numpy()
    if len(set(truth)) < 2:
        model.constant = sizes[1] / sum(sizes.values())
        return model
    model.calibration = fit_calibration(measured[["top", "dense", "mean"]].to_numpy(), truth, sizes)
    return model


def count_letters(batches):
    """Per class, in how many texts each letter sequence of a word occurs (a word counts once a text)."""
    words = (Counter(), Counter())
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), text_strings(batch)):
            words[label].update(set(text.lower().split()))
    for label in (0, 1):
        counts = letter_counts(words[label])
        grams = pa.array(list(counts), pa.string())
        labels = pa.array(np.full(len(counts), label), pa.int32())
        yield pa.RecordBatch.from_arrays([grams, labels, pa.array(list(counts.values()), pa.int64())], ["gram", "label", "n"])


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity in one pass without a shuffle.

    A null text counts as empty, repeated rows get equal scores, and an empty
    ``documents`` table gives an empty result.
    """
    docs = read_table(spark, tables_dir, "documents")
    shared = spark.sparkContext.broadcast(fit(docs, read_table(spark, tables_dir, "labels")))

    def run(batches):
        for batch in batches:
            scores = pa.array(shared.value.score(text_strings(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id",
        held_out(scored["doc_id"], FOLDS).alias("held_out"),
        "score",
        (scored["score"] >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
