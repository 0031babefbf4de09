"""Learning jobs: split, standardise, train the MLP regressor, score, save and log.

The feature table is built once, cached on the executors and split exactly
(``ceil(0.33 n)`` test rows chosen by a seeded hash of each row's location and
day). The scaler is fitted on training rows only; the regressor trains across
the cluster (see ``epiflow.ml.regressor``); R² is one aggregation over the
scored test rows. Models are saved whole (scaler and network) under the shared
folder and recorded in an append-only run log.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from epiflow.functions.hashing import location_day_identity, seeded_hash32
from epiflow.ml.regressor import DEFAULT_SHARDS, MLPRegressionModel, MLPRegressor
from epiflow.ml.runlog import Run, RunLog
from epiflow.ml.scaler import StandardScaler
from epiflow.operators.aggregates import r_squared
from epiflow.operators.columns import fill_nulls, zero_if_missing
from epiflow.operators.layout import write_and_reread
from epiflow.operators.splits import exact_split
from epiflow.plans.encodings import encode_codes_sized, features_codes
from epiflow.plans.enrich import enrich
from epiflow.plans.survey import survey_max_pad
from epiflow.session import new_path
from epiflow.sources.tables import LABEL, read_facts, read_survey

log = logging.getLogger(__name__)

HIDDEN = [100, 50, 25, 10, 5]
EPOCHS = 10
DEEP_HIDDEN = [100, 25, 5]
DEEP_EPOCHS = 500
# With this many epochs a model learns as well from smaller shards, and more of them train side by side.
DEEP_ROWS_PER_SHARD = 250_000
TEST_FRACTION = 0.33
SEED = 42
ID_COLUMNS = ("key", "date")
EXPERIMENT = "mask_mlp_pipeline"


def utc_now() -> dt.datetime:
    """The time in UTC, without a zone, as run logs keep it."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


@dataclass
class Split:
    train: DataFrame
    test: DataFrame
    n: int
    n_test: int
    features: list[str]
    source: DataFrame | None = None

    @property
    def n_train(self) -> int:
        return self.n - self.n_test

    def release(self) -> None:
        """Drop the cached feature table; later reads go to its written Parquet copy."""
        if self.source is not None:
            self.source.unpersist()


def id_columns(df: DataFrame) -> list[str]:
    """Columns carried for identity or splitting, never used as features."""
    return [c for c in df.columns if c.startswith("_id_") or c.startswith("__")]


def with_split_hash(features: DataFrame, seed: int = SEED) -> DataFrame:
    """The seeded hash of each row's location and day, as ``__h<seed>``."""
    identity = location_day_identity(F.col("_id_key"), F.col("_id_date"))
    return features.withColumn(f"__h{seed}", seeded_hash32(identity, seed))


def split_features(features: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Split:
    """Exact seeded split of a cached feature table that carries ``_id_key``/``_id_date``."""
    hashed = features if f"__h{seed}" in features.columns else with_split_hash(features, seed)
    flagged, n, k = exact_split(hashed, f"__h{seed}", ["_id_key", "_id_date"], test_fraction, flag="__is_test")
    cols = [c for c in features.columns if c != LABEL and not c.startswith(("_id_", "__"))]
    return Split(flagged.where(~F.col("__is_test")), flagged.where(F.col("__is_test")), n, k, cols, features)


def cached_features(df: DataFrame) -> DataFrame:
    """Write the feature table once to the shared folder and read it back.

    The write cuts the lineage of the enrichment: the split, the scaler, the
    shards and the scoring all start from the written table (pruned, columnar
    Parquet reads), and a lost executor re-reads files instead of recomputing
    the join. The training shards themselves are cached by the regressor.
    """
    return write_and_reread(df.sparkSession, df, "features")


def coded_feature_table(spark: SparkSession, tables_dir: str, mode: str = "max_pad", seed: int = SEED) -> DataFrame:
    """The integer-coded features with the split hash, cached for the passes of training."""
    facts, survey = read_facts(spark, tables_dir), read_survey(spark, tables_dir)
    return cached_features(with_split_hash(features_codes(facts, survey, keep=ID_COLUMNS, mode=mode), seed))


def regressor(hidden: Sequence[int] = HIDDEN, epochs: int = EPOCHS, seed: int = SEED, **kw) -> MLPRegressor:
    """The MLP regressor of the jobs: ReLU layers, Adam, batches of 200, L2 1e-4, label new_confirmed."""
    return MLPRegressor(featuresCol="features", labelCol=LABEL, hiddenLayers=list(hidden), maxIter=epochs, seed=seed, **kw)


def holdout_r2(scored: DataFrame) -> float | None:
    """R² of ``prediction`` against the label over the given scored rows."""
    row = scored.agg(r_squared(F.col(LABEL), F.col("prediction")).alias("r2")).first()
    return None if row["r2"] is None else float(row["r2"])


def fit_separate(split: Split, hidden=HIDDEN, epochs=EPOCHS, seed=SEED, **kw):
    """Scaler and regressor fitted one after the other; returns (scaler, network, scored test)."""
    scaler = StandardScaler(inputCols=split.features, outputCol="features").fit(split.train)
    network = regressor(hidden, epochs, seed, **kw).fit(scaler.transform(split.train))
    return scaler, network, network.transform(scaler.transform(split.test))


def fit_chained(
    split: Split, hidden=HIDDEN, epochs=EPOCHS, seed=SEED, one_hot: dict[str, int] | None = None, **kw
) -> tuple[PipelineModel, DataFrame]:
    """Scaler and regressor as one fitted ``PipelineModel``; returns it and the scored test rows.

    ``one_hot`` names integer-coded columns (with their number of categories)
    that enter the network as standardised one-hot blocks.
    """
    one_hot = one_hot or {}
    dense = [c for c in split.features if c not in one_hot]
    scaler = StandardScaler(
        inputCols=dense, outputCol="features", categoricalCols=list(one_hot), categorySizes=list(one_hot.values())
    )
    stages = [scaler, regressor(hidden, epochs, seed, **kw)]
    model = Pipeline(stages=stages).fit(split.train)
    return model, model.transform(split.test)


def _one_row(spark: SparkSession, schema: str, row: tuple) -> DataFrame:
    return spark.createDataFrame([row], schema)


def train_and_score_mlp(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Coded features, exact 67/33 split, scaler on train, MLP (100,50,25,10,5) for 10 epochs, test R².

    Here and in the other training jobs ``shards`` tasks train side by side; raise it on
    a large cluster. Like the seed, it is part of what defines the model.
    """
    split = split_features(coded_feature_table(spark, tables_dir))
    _, _, scored = fit_separate(split, numShards=shards)
    r2 = holdout_r2(scored)
    split.release()
    return _one_row(spark, "n_train bigint, n_test bigint, r2 double", (split.n_train, split.n_test, r2))


def mlp_epoch_loss(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """The model's loss over all training rows after each of the 10 epochs."""
    split = split_features(coded_feature_table(spark, tables_dir))
    _, network, _ = fit_separate(split, numShards=shards, lossOf="model")
    split.release()
    rows = [(i + 1, float(v)) for i, v in enumerate(network.loss_curve)]
    return spark.createDataFrame(rows, "epoch int, loss double")


def fresh_run_log(spark: SparkSession, history: DataFrame | None = None) -> RunLog:
    """A new run log under the shared folder, optionally starting from an exported history."""
    runs = RunLog(spark, new_path(spark, "run_logs"))
    if history is not None:
        runs.seed_from(history)
    return runs


def save_and_log(model: PipelineModel, runs: RunLog, experiment: str, started: dt.datetime,
                 split: Split, hidden, epochs, r2) -> tuple[str, str]:
    """Save the whole fitted model, append its run; returns (run_id, model_path)."""
    path = new_path(runs.spark, "models")
    model.write().save(path)
    run = Run(
        experiment=experiment, started_at=started, ended_at=utc_now(), status="FINISHED",
        model_path=path, hidden_layers=list(hidden), max_iter=epochs, test_size=TEST_FRACTION,
        n_train=split.n_train, n_test=split.n_test, r2=r2,
    )
    return runs.register(run), path


def chained_run(
    spark: SparkSession, tables_dir: str, runs: RunLog, experiment: str = EXPERIMENT, shards: int = DEFAULT_SHARDS
):
    """Build features, fit the chained model, save it and log the run; returns the split, run id, path and R²."""
    started = utc_now()
    split = split_features(coded_feature_table(spark, tables_dir))
    model, scored = fit_chained(split, numShards=shards)
    r2 = holdout_r2(scored)
    run_id, path = save_and_log(model, runs, experiment, started, split, HIDDEN, EPOCHS, r2)
    return split, run_id, path, r2


def train_and_score_chained_model(
    spark: SparkSession, tables_dir: str, runs: RunLog, experiment: str = EXPERIMENT, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Fit scaler + MLP as one model, save it whole and add the run to ``runs``."""
    split, run_id, path, r2 = chained_run(spark, tables_dir, runs, experiment, shards)
    split.release()
    return _one_row(
        spark, "run_id string, experiment string, model_path string, n_train bigint, n_test bigint, r2 double",
        (run_id, experiment, path, split.n_train, split.n_test, r2),
    )


def train_deep_long_model(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Hidden layers (100, 25, 5), up to 500 epochs with early stopping; the model is saved."""
    split = split_features(coded_feature_table(spark, tables_dir))
    model, scored = fit_chained(split, DEEP_HIDDEN, DEEP_EPOCHS, numShards=shards, rowsPerShard=DEEP_ROWS_PER_SHARD)
    model.write().save(new_path(spark, "models"))
    epochs_run = len(model.stages[-1].loss_curve)
    r2 = holdout_r2(scored)
    split.release()
    return _one_row(
        spark, "n_train bigint, n_test bigint, epochs_run int, r2 double", (split.n_train, split.n_test, epochs_run, r2)
    )


def latest_model(runs: RunLog, experiment: str) -> tuple[str, str, float | None]:
    """Run id, model path and R² of the experiment's latest finished run with a model."""
    row = runs.latest(experiment).first()
    if row is None:
        raise LookupError(f"no finished run with a model for experiment {experiment!r}")
    return row["run_id"], row["model_path"], row["r2"]


def score_latest_logged_model(spark: SparkSession, tables_dir: str, runs: RunLog, experiment: str = EXPERIMENT) -> DataFrame:
    """Load the model of the latest finished run in ``runs`` and score the rows held out from it."""
    _, path, _ = latest_model(runs, experiment)
    scored = PipelineModel.load(path).transform(split_features(coded_feature_table(spark, tables_dir)).test)
    return scored.select(
        "prediction", F.col(LABEL).alias("Reel"), F.pow(F.col(LABEL) - F.col("prediction"), 2).alias("square_diff_true_pred")
    )


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Save the fitted chained model, reload it and compare its predictions row by row."""
    split = split_features(coded_feature_table(spark, tables_dir))
    model, _ = fit_chained(split, numShards=shards)
    path = new_path(spark, "models")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    first = model.transform(split.test).withColumnRenamed("prediction", "__before").drop("features")
    both = reloaded.transform(first)
    row = both.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.max(F.abs(F.col("prediction") - F.col("__before"))), F.lit(0.0)).alias("max_abs_diff"),
    ).first()
    split.release()
    return _one_row(spark, "n_rows bigint, max_abs_diff double", (row["n_rows"], row["max_abs_diff"]))


def batch_score_all_facts(spark: SparkSession, tables_dir: str, runs: RunLog, experiment: str = EXPERIMENT) -> DataFrame:
    """Score every fact row with the model of the latest finished run in ``runs`` and write the predictions."""
    _, path, _ = latest_model(runs, experiment)
    facts, survey = read_facts(spark, tables_dir), read_survey(spark, tables_dir)
    scored = PipelineModel.load(path).transform(features_codes(facts, survey, keep=ID_COLUMNS)).select(
        F.col("_id_key").alias("key"), F.col("_id_date").alias("date"), "prediction"
    )
    out = new_path(spark, "predictions")
    scored.write.parquet(out)
    return spark.read.parquet(out)


def mask_regression_codes_end_to_end(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Whole job, integer-code edition: separate fit, then chained fit on another split."""
    survey, facts = read_survey(spark, tables_dir), read_facts(spark, tables_dir)
    daily = survey_max_pad(survey)
    log.info("survey readings: %d, daily rows: %d", survey.count(), daily.count())
    features = cached_features(with_split_hash(features_codes(facts, survey, keep=ID_COLUMNS)))
    log.info("feature rows: %d", features.count())
    first = split_features(features, SEED)
    _, _, scored = fit_separate(first, numShards=shards)
    second = split_features(features, SEED + 1)
    _, chained_scored = fit_chained(second, numShards=shards)
    rows = [
        ("separate", first.n_train, first.n_test, holdout_r2(scored)),
        ("chained", second.n_train, second.n_test, holdout_r2(chained_scored)),
    ]
    features.unpersist()
    return spark.createDataFrame(rows, "fit string, n_train bigint, n_test bigint, r2 double")


def regression_last_value(facts: DataFrame, survey: DataFrame, shards: int = DEFAULT_SHARDS) -> tuple[Split, float | None]:
    """Last-reading survey, enrichment, integer codes, exact split and the separate fit; returns split and R²."""
    features = cached_features(with_split_hash(features_codes(facts, survey, keep=ID_COLUMNS, mode="last_zero")))
    split = split_features(features)
    _, _, scored = fit_separate(split, numShards=shards)
    r2 = holdout_r2(scored)
    split.release()
    return split, r2


def mask_regression_last_value_end_to_end(spark: SparkSession, tables_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Whole job, last-reading edition, from the Parquet tables."""
    split, r2 = regression_last_value(read_facts(spark, tables_dir), read_survey(spark, tables_dir), shards)
    return _one_row(spark, "n_train bigint, n_test bigint, r2 double", (split.n_train, split.n_test, r2))


def one_hot_feature_table(facts: DataFrame, survey: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Enriched facts with country and day as codes that the model treats as one-hot blocks.

    One 0/1 column per distinct country and day, none dropped, standardised
    like every other feature: held as two codes per row instead of about a
    thousand columns (see ``epiflow.ml.network.OneHotBlocks``).
    """
    enriched = enrich(facts, survey_max_pad(survey), keep=ID_COLUMNS)
    coded, sizes = encode_codes_sized(enriched, vocabulary_source=facts)
    return cached_features(with_split_hash(fill_nulls(coded, 0))), sizes


def mask_regression_one_hot_logged(
    spark: SparkSession, tables_dir: str, runs: RunLog, experiment: str = "mask_mlp_one_hot", shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Whole job, one-hot edition: train, save and add the run to ``runs``, reload the model from there, score."""
    started = utc_now()
    features, sizes = one_hot_feature_table(read_facts(spark, tables_dir), read_survey(spark, tables_dir))
    split = split_features(features)
    model, scored = fit_chained(split, one_hot=sizes, numShards=shards)
    save_and_log(model, runs, experiment, started, split, HIDDEN, EPOCHS, holdout_r2(scored))
    _, path, _ = latest_model(runs, experiment)
    rescored = PipelineModel.load(path).transform(split.test)
    r2 = holdout_r2(rescored)
    split.release()
    return _one_row(spark, "n_train bigint, n_test bigint, r2 double", (split.n_train, split.n_test, r2))


# Weights of the small fixed network: inputs (new_deceased, stringency_index / 100).
FIXED_W1 = [[1.0, -1.0], [0.5, 2.0]]
FIXED_B1 = [0.0, -1.0]
FIXED_W2 = [2.0, -1.0]
FIXED_B2 = 0.5


def fixed_network() -> MLPRegressionModel:
    """The small two-input network with fixed weights, as a fitted model."""
    model = MLPRegressionModel(featuresCol="features", hiddenLayers=[2], numFeatures=2)
    flat = np.concatenate([np.asarray(FIXED_W1).ravel(), FIXED_B1, FIXED_W2, [FIXED_B2]])
    return model.set_weights(flat)


def _zero_filled(name: str):
    return zero_if_missing(F.col(name))


def mlp_forward_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed two-input network applied to every distinct location-day."""
    from epiflow.operators.dedupe import distinct_rows

    facts = read_facts(spark, tables_dir).select("key", "date", "new_deceased", "stringency_index")
    once = distinct_rows(facts)
    x = F.array(_zero_filled("new_deceased"), _zero_filled("stringency_index") / F.lit(100.0))
    scored = fixed_network().transform(once.withColumn("features", x))
    return scored.select("key", "date", "prediction")


MLP_FORWARD_FIXED_WEIGHTS_SQL = """
WITH d AS (SELECT DISTINCT key, date, coalesce(CASE WHEN isnan(new_deceased) THEN NULL ELSE new_deceased END, 0) AS x1,
                  coalesce(CASE WHEN isnan(stringency_index) THEN NULL ELSE stringency_index END, 0) / 100.0 AS x2
           FROM covid_facts)
SELECT key, date, (greatest(x1 * 1.0 + x2 * 0.5 + 0.0, 0) * 2.0 + greatest(x1 * -1.0 + x2 * 2.0 + -1.0, 0) * -1.0 + 0.5)::DOUBLE AS prediction
FROM d
"""


