"""The network kernel and the distributed regressor."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from epiflow.plans import learning
from epiflow.plans.learning import fixed_network


def test_fixed_network_forward():
    model = fixed_network()
    got = model.predict_numpy(np.array([[1.0, 2.0], [2.0, 0.0], [-1.0, 0.0]]))
    assert list(got) == [2.5, 4.5, 0.5]


def _toy(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.uniform(-1, 1, size=(n, 2))
    y = np.sin(3 * X[:, 0]) + X[:, 1] ** 2
    rows = [(float(a), float(b), float(t)) for (a, b), t in zip(X, y)]
    return spark.createDataFrame(rows, "a double, b double, label double")


def test_deep_model_streams_its_shards(monkeypatch):
    """Several local epochs per round would hold each shard in a task's memory."""
    class Fitted(Exception):
        pass

    def fit(split, hidden, epochs, **options):
        raise Fitted(options.get("syncEvery", 1))

    monkeypatch.setattr(learning, "coded_feature_table", lambda *_: None)
    monkeypatch.setattr(learning, "split_features", lambda *_: None)
    monkeypatch.setattr(learning, "fit_chained", fit)
    with pytest.raises(Fitted) as fitted:
        learning.train_deep_long_model(None, "")
    assert fitted.value.args == (1,)
