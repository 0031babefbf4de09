"""Near-duplicate vectors against all pairs, with unusable vectors among them."""

from __future__ import annotations

import numpy as np
import pandas as pd

from epiflow.llm import embeddings


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    bases = rng.normal(size=(60, 16))
    rows = [bases[i % 60] + rng.normal(size=16) * 0.05 * (i % 4) for i in range(400)]
    vectors = [(i, [float(x) for x in row], 0) for i, row in enumerate(rows)]
    vectors += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] + [1.0] * 15, 0), (403, vectors[5][1], 0), (404, [1.0, None], 0)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    units = np.array([*rows, rows[5]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids = np.array([*range(400), 403])
    close = units @ units.T >= embeddings.SIMILARITY
    np.fill_diagonal(close, False)
    least = ids.copy()
    for _ in range(20):
        least = np.array([min([least[i], *least[close[i]]]) for i in range(len(ids))])
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.link_vectors(df).collect()}
    assert {i: found[i] for i in ids.tolist()} == {i: (n, c) for i, n, c in zip(ids.tolist(), close.sum(axis=1).tolist(), least.tolist())}
    assert all(found[i] == (0, i) for i in (400, 401, 402, 404))


def test_neighbouring_groups_of_many_near_copies():
    rng = np.random.default_rng(5)
    centres = np.eye(16)[[0, 1, 1]]
    centres[2, 2] = 0.25
    units = np.repeat(centres, [200, 60, 60], axis=0) + rng.normal(size=(320, 16)) * 0.001
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    frame = pd.DataFrame({"id": range(320), "copies": 1, "unit": list(units), "shards": [[0]] * 320, "shard": 0, "block": 0, "low": 0, "high": 0})
    found = embeddings.search_group(frame)
    assert found["links"].tolist() == [199] * 200 + [119] * 120
    assert found["root"].tolist() == [0] * 200 + [200] * 120


def test_classes_hold_no_list_of_their_ids(spark):
    df = spark.createDataFrame([(i // 2, [1.0, 2.0]) for i in range(20)], "vec_id long, embedding array<double>")
    rows = embeddings.unit_classes(embeddings.unit_vectors(df)).collect()
    assert [(r["id"], r["copies"]) for r in rows] == [(0, 10)] and set(rows[0].asDict()) == {"id", "copies", "unit"}
    assert {(r["n_links"], r["component_id"]) for r in embeddings.link_vectors(df).collect()} == {(9, 0)}


def test_empty_table(spark):
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
