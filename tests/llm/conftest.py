"""A small collection, invented for these tests, written as the tables that the jobs read."""

from __future__ import annotations

import pytest

from samples import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Write documents (id -> text, or rows) and labels (id, quality, toxic) to a fresh folder."""

    def write(texts, labels=()):
        folder = str(tmp_path_factory.mktemp("tables"))
        rows = [(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in texts]
        spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return write


@pytest.fixture(scope="session")
def empty_tables(write_tables):
    return write_tables([])


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long and repeated texts, and a row without an id."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "x" * 50_000), (5, prose(5, 30_000)), (6, "one word"), (6, "one word"), (None, prose(9, 80)), (8, "é Ünï 😀 ß")]
