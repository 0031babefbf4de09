"""Ranked search against scoring every document for every item, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from epiflow.llm import search
from samples import prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def expected(texts, items, best=10):
    documents = [(i, Counter(own), len(own)) for i, own in ((i, terms(t)) for i, t in texts) if own]
    n_docs, n_terms = len(documents), sum(n for *_, n in documents)
    held_by = Counter(t for _, counts, _ in documents for t in counts)
    rows = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) for t in terms(text)}
        scored = []
        for doc_id, counts, n in documents:
            measure = 10 + 90 * n * n_docs // n_terms
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * measure)) for t, w in weights.items())
            if score:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=str)


def found(spark, texts, items, best=10):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), best).collect()), key=str)


def collection(seed, size):
    rng = random.Random(seed)
    return [(i, prose(rng.randrange(size // 2), rng.randrange(1, 60))) for i in range(size)]


def test_finds_what_a_full_scan_finds(spark):
    items = [(i, prose(i, 3 + i)) for i in range(25)]
    texts = collection(1, 700)
    assert found(spark, texts, items) == expected(texts, items)
    assert found(spark, texts, items, best=3) == expected(texts, items, best=3)


def test_small_trees_and_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(search, "TREE_ROWS", 40)
    monkeypatch.setattr(search, "LEAF_ROWS", 1)
    monkeypatch.setattr(search, "BLOCK_TERMS", 10)
    items, texts = [(i, prose(i, 4)) for i in range(12)], collection(2, 300)
    assert found(spark, texts, items) == expected(texts, items)


def test_copies_are_ranked_by_id(spark):
    texts = [(i, "Ba co, du!") for i in range(200, 100, -1)] + [(1, "é ba 9")]
    assert found(spark, texts, [(1, "BA"), (2, "É9 É é")]) == expected(texts, [(1, "BA"), (2, "É9 É é")])


def test_odd_rows(spark, odd_texts):
    items = [(1, None), (2, ""), (3, "one"), (4, "absent"), (None, "word ß"), (6, prose(9, 5))]
    assert found(spark, odd_texts, items) == expected(odd_texts, items)
    assert found(spark, [], items) == [] and found(spark, odd_texts, []) == []


def test_rows_of_one_item_are_one_item(spark):
    texts = collection(3, 50)
    assert found(spark, texts, [(1, "ba co"), (1, "co du")]) == expected(texts, [(1, "ba co du")])
