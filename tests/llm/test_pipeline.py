"""The corpus pipeline stage by stage: columns stay, and each stage's decision takes effect."""

from __future__ import annotations

import corpus_pipeline
from samples import prose


def test_stages(spark, write_tables):
    # Shouted text stands for poor documents.
    texts = [(i, prose(i, 120)) for i in range(240)]
    texts = [(i, " ".join(w.upper() + "!!" for w in t.split()) if i % 4 == 0 else t) for i, t in texts]
    near = texts[1][1].split()
    near[60] = "changed"
    texts += [(900, " ".join(near)), (901, texts[2][1])]
    folder = write_tables(texts, [(i, int(i % 4 != 0), 0) for i in range(240)])
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        seen.append({r["doc_id"] for r in docs.collect()})
    assert len([i for i in seen[0] if i % 4 == 0 and i < 240]) < 5 and len(seen[0]) > 170
    assert 901 in seen[0] and 901 not in seen[1] and 900 in seen[1] and 900 not in seen[2]
    encoded = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert encoded.where("size(ids) > 0").count() == docs.count()


CLASHING = ["score", "spans", "deleted", "draws", "chances", "copies", "copy", "place", "mixed_source", "component_id", "id", "own", "gone_id", "a b"]


def test_stages_keep_columns_of_any_name(spark, write_tables):
    folder = write_tables([(i, prose(i, 60)) for i in range(40)], [(i, i % 2, 0) for i in range(40)])
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *(f"concat(doc_id, '{c}') AS `{c}`" for c in CLASHING))
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(r[c] == f"{r['doc_id']}{c}" for r in rows for c in CLASHING)


def test_odd_and_empty_documents(spark, write_tables, odd_texts, empty_tables):
    """No stage fails on nulls or on an empty table, and without labels the classifier rejects nothing."""
    assert corpus_pipeline.run(spark, empty_tables).count() == 0
    folder = write_tables(odd_texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert name == "source mixing" or 0 < out.count() <= len(odd_texts)
    assert corpus_pipeline.STAGES[0][1](spark, docs, folder).count() == len(odd_texts)


def test_few_labels_do_not_empty_the_collection(spark, write_tables):
    """With a handful of labels the classifier learns what it can and never rejects everything."""
    texts = [(i, prose(i, 200) if i % 3 else " ".join(prose(i, 200).upper().split()) + "!!") for i in range(30)]
    folder = write_tables(texts, [(i, int(i % 3 != 0), 0) for i in range(12)])
    kept = {r["doc_id"] for r in corpus_pipeline.STAGES[0][1](spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()}
    assert {i for i in range(30) if i % 3} <= kept
