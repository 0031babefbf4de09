"""The filter audit against SQL and against applying the filters one after another."""

from __future__ import annotations

import os
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from epiflow.llm import filter_audit


def by_sql(folder):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        files = f"{folder}/{table}.parquet" + ("/*.parquet" if os.path.isdir(f"{folder}/{table}.parquet") else "")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return sorted(con.execute(filter_audit.AUDIT_FILTERS_SQL).fetchall())


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_equals_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert sorted(map(tuple, filter_audit.audit_filters(spark, folder).collect())) == by_sql(folder)


def test_odd_and_empty_tables(spark, write_tables, odd_texts, empty_tables):
    folder = write_tables(odd_texts + [(11, "A" * 9), (12, "A" * 9), (13, "a $ b")], [(12, 1, 1), (12, 0, None), (2, 1, 0)])
    assert sorted(map(tuple, filter_audit.audit_filters(spark, folder).collect())) == by_sql(folder)
    assert filter_audit.audit_filters(spark, empty_tables).count() == 0


def test_shapley_coefficients_average_over_orders():
    """For any counts, the fitted shares are the mean contributions over all orders."""
    for n in (1, 2, 3, 5):
        counts = [0, *(s * s % 97 + s.bit_count() for s in range(1, 2**n))]
        totals = [0] * n
        for order in permutations(range(n)):
            before = 0
            for i in order:
                totals[i] += counts[before | 1 << i] - counts[before]
                before |= 1 << i
        assert [sum(k * c for k, c in zip(row, counts)) for row in filter_audit.shapley_coefficients(n)] == totals


def test_other_filters_and_clashing_columns(spark):
    """Two filters of one's own over documents that already have columns named like the audit's."""
    docs = spark.createDataFrame([(1, "x y", "a", 5), (2, "x", "a", 6), (3, "x", "b", 7)], "doc_id long, text string, part string, pattern int")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    patterns = filter_audit.failure_patterns(docs, labels, "part", {"L": F.length("text") > 1})
    rows = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_orders(patterns, "LC").collect()}
    assert len(rows) == 8 and rows["a", "LC", 1]["good_lost"] == 1
    assert (rows["b", "CL", 1]["removed"], rows["b", "CL", 1]["shapley"], rows["b", "CL", 2]["kept"]) == (1, 2, 0)
