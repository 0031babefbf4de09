"""The training jobs: what they report, that their models are any good, and that runs are logged and reloaded."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml import PipelineModel

from epiflow.plans import learning
from epiflow.sources.tables import read_facts
from support import data_root


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def n_rows(spark, medium_dir):
    return read_facts(spark, medium_dir).count()


def check(row, n, least_r2=0.3):
    """An exact split, and a network that explains much of the test rows' spread."""
    assert (row["n_test"], row["n_train"]) == (math.ceil(0.33 * n), n - math.ceil(0.33 * n))
    assert least_r2 < row["r2"] <= 1


def test_train_and_score(spark, medium_dir, n_rows):
    check(learning.train_and_score_mlp(spark, medium_dir).first(), n_rows)


def test_losses_fall_and_repeat(spark, medium_dir):
    first, again = ({r["epoch"]: r["loss"] for r in learning.mlp_epoch_loss(spark, medium_dir).collect()} for _ in range(2))
    assert sorted(first) == list(range(1, 11))
    assert first == pytest.approx(again) and 0 <= first[10] < 0.6 * first[1]


def test_chained_model_is_logged_and_can_be_loaded(spark, medium_dir, n_rows):
    runs = learning.fresh_run_log(spark)
    row = learning.train_and_score_chained_model(spark, medium_dir, runs, "trial").first()
    check(row, n_rows)
    assert [(r["run_id"], r["experiment"], r["model_path"], r["r2"]) for r in runs.read().collect()] == [
        (row["run_id"], "trial", row["model_path"], row["r2"])
    ]
    assert len(PipelineModel.load(row["model_path"]).stages) == 2


def test_whole_jobs(spark, medium_dir, n_rows):
    separate, chained = learning.mask_regression_codes_end_to_end(spark, medium_dir).collect()
    check(separate, n_rows)
    check(chained, n_rows)
    check(learning.mask_regression_last_value_end_to_end(spark, medium_dir).first(), n_rows)


def test_one_hot_job_scores_the_model_that_it_logged(spark, medium_dir, n_rows):
    runs = learning.fresh_run_log(spark)
    row = learning.mask_regression_one_hot_logged(spark, medium_dir, runs).first()
    check(row, n_rows)
    assert [r["r2"] for r in runs.read().collect()] == [pytest.approx(row["r2"])]


def test_reloaded_model_predicts_the_same(spark, small_dir):
    row = learning.model_save_load_roundtrip(spark, small_dir).first()
    assert row["n_rows"] == math.ceil(0.33 * read_facts(spark, small_dir).count()) and row["max_abs_diff"] == 0
