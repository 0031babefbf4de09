"""Jobs over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.ml.runlog import latest_finished_runs, run_history
from epiflow.sources.tables import read_runs


def latest_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, the latest finished run that has a stored model."""
    return latest_finished_runs(read_runs(spark, tables_dir))


LATEST_RUN_PER_EXPERIMENT_SQL = """
SELECT experiment, arg_max(run_id, (started_at, run_id)) AS run_id, max(started_at) AS started_at,
       arg_max(model_path, (started_at, run_id)) AS model_path, arg_max(r2, (started_at, run_id)) AS r2
FROM model_runs WHERE status = 'FINISHED' AND model_path IS NOT NULL GROUP BY experiment
"""


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment: runs by status, best finished R² and its run, latest start."""
    return run_history(read_runs(spark, tables_dir))


RUN_HISTORY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_runs)
SELECT experiment, count(*)::BIGINT AS runs,
       count_if(status = 'FINISHED')::BIGINT AS finished, count_if(status = 'FAILED')::BIGINT AS failed,
       count_if(status = 'RUNNING')::BIGINT AS running,
       max(CASE WHEN status = 'FINISHED' THEN r2 END) AS best_r2,
       arg_max(run_id, (r2, started_at, run_id)) FILTER (WHERE status = 'FINISHED' AND r2 IS NOT NULL) AS best_run_id,
       max(started_at) AS latest_started_at
FROM r GROUP BY experiment
"""
