"""The language model's probabilities against exact counts, on texts made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from epiflow.llm import language_model
from samples import prose


def trained(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    counts = Counter(w for t in texts for w in [*t.lower().split(), " "])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return language_model.train(docs, words, sum(counts.values()), len(counts)), counts


def hashes_of(words):
    return np.array([xxhash.xxh64_intdigest(w.encode(), 42) for w in words], np.uint64)


def chances_after(model, before, words):
    """The probability of each of ``words`` after ``before``, by the model's own steps."""
    hashes = np.column_stack([np.repeat(hashes_of([before]), len(words)), hashes_of(words)]).reshape(-1)
    counts = model.held_counts(hashes, np.arange(len(hashes)), np.array([len(hashes)]))
    return 10 ** model.log_chances(*counts)[1::2]


@pytest.mark.parametrize("rare_words", [0, 20_000])
def test_chances_after_frequent_words_add_up_to_one(spark, rare_words):
    texts = [prose(i, 400) + "".join(f" only{i}x{k}" for k in range(rare_words // 300)) for i in range(300)]
    (model, _), counts = trained(spark, texts)
    words = list(counts)
    sums = [chances_after(model, before, words).sum() + model.unknown * model.backoff / (counts[before] + model.mistaken + model.backoff)
            for before, _ in counts.most_common(40)]
    assert max(abs(s - 1) for s in sums) < 0.05, [round(float(s), 3) for s in sums]


def test_likely_words_are_told_from_unlikely_ones(spark):
    (model, _), _ = trained(spark, ["red apples and green pears are good"] * 300 + [prose(i, 50) for i in range(100)])
    likely, other = chances_after(model, "red", ["apples", "pears"])
    assert likely > 0.5 and other < 0.1


def test_counts_keep_their_mean():
    keys = np.random.default_rng(1).integers(0, 2**63, 40_000).astype(np.uint64)
    for count in (1, 2, 5, 7, 11, 1000):
        levels = language_model.level_of(keys, np.full(len(keys), count))
        assert language_model.LEVEL_COUNTS[levels - 1].mean() == pytest.approx(count, rel=0.01)


def test_words_are_hashed_alike_by_tables_and_tasks(spark):
    words = ["", "a", "word", "é 😀", "x" * 100]
    rows = spark.createDataFrame([(w,) for w in words], "word string").select(F.xxhash64("word")).collect()
    assert [r[0] % 2**64 for r in rows] == hashes_of(words).tolist()


def test_levels_are_the_same_in_tables_and_tasks(spark):
    counts = [*range(1, 70), 1000, 2**20, 2**20 - 1]
    levels = spark.createDataFrame([(c,) for c in counts], "n long").select(language_model.level_column("n")).collect()
    assert [int(language_model.LEVEL_COUNTS[r[0] - 1]) <= c < int(language_model.LEVEL_COUNTS[r[0]]) for r, c in zip(levels, counts)] == [True] * len(counts)
