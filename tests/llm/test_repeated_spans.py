"""Repeated passages against a count of all runs of words, on texts made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from epiflow.llm import repeated_spans
from samples import prose

DOCS = "doc_id long, text string"


def expected(texts, window):
    """What each text keeps when every run of ``window`` words is counted."""
    documents = [(i, (t or "").encode().split()) for i, t in texts]
    seen = Counter(tuple(words[k : k + window]) for _, words in documents for k in range(len(words) - window + 1))
    kept = []
    for doc_id, words in documents:
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k : k + window])] > 1:
                gone.update(range(k, k + window))
        kept.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(kept, key=str)


def found(spark, texts, window):
    docs = spark.createDataFrame(texts, DOCS).repartition(3)
    return sorted(map(tuple, repeated_spans.delete_repeated_runs(docs, window).collect()), key=str)


def passages():
    shared, long = prose(100, 60), prose(101, 400)
    texts = [(i, f"{prose(i, 30 + i)} {shared} {prose(50 + i, 20)}") for i in range(12)]
    texts += [(20, long), (21, f"Start {long}\tend"), (22, long + "\n" + long), (23, " ".join(long.split()[5:300]))]
    texts += [(30, "a b " * 60), (31, "a " * 36), (32, "a " * 35), (33, prose(7, 35)), (34, prose(7, 35).upper()), (35, prose(7, 34))]
    return texts


@pytest.mark.parametrize("window", [1, 5, 12, 35])
def test_removes_exactly_the_repeated_runs(spark, window):
    texts = passages()
    assert found(spark, texts, window) == expected(texts, window)


def test_odd_rows(spark, odd_texts):
    texts = odd_texts + [(5, dict(odd_texts)[5]), (10, "x " * 5000), (None, prose(9, 80))]
    assert found(spark, texts, 35) == expected(texts, 35)


def test_empty_table_and_clashing_columns(spark):
    assert found(spark, [], 35) == []
    docs = spark.createDataFrame([(1, prose(1, 40), 7, "x"), (2, prose(1, 40), 8, "y")], DOCS + ", runs int, anchor string")
    assert [r["n_removed"] for r in repeated_spans.delete_repeated_runs(docs).collect()] == [40, 40]


def test_query_digests_the_kept_words(spark, write_tables):
    texts = passages()
    rows = repeated_spans.delete_repeated_passages(spark, write_tables(texts)).collect()
    digests = {(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in expected(texts, repeated_spans.WINDOW)}
    assert set(map(tuple, rows)) == digests
