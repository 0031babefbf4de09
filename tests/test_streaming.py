"""Streaming jobs on small landed files (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from epiflow.streaming import feed_ingest

HEADER = "key,date,country_code,country_name,subregion1_code,subregion1_name,subregion2_code,subregion2_name,3166-1-alpha-2,aggregation_level,new_confirmed,new_deceased,new_tested,population"


def _feed_rows(first_id: int, lines: list[str]):
    arrived = dt.datetime(2021, 3, 4, 14, 0, 0)
    return [
        (first_id + i, "incoming/2021-03-04/drop-7.csv", i + 1, arrived, line) for i, line in enumerate(lines)
    ]


def test_feed_ingest_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, good, bad, ckpt = (str(tmp_path / k) for k in ("landing", "good", "bad", "ckpt"))
    schema = feed_ingest.FEED_SCHEMA
    first = [HEADER, "AA,2021-03-01,AA,Aland,,,,,AA,0,5,0,,10", "AA,2021-13-01,AA,Aland,,,,,AA,0,5,0,,10"]
    spark.createDataFrame(_feed_rows(1, first), schema).coalesce(1).write.mode("append").parquet(landing)
    feed_ingest.run_feed_ingest(spark, landing, good, bad, ckpt, max_files_per_trigger=1)
    second = ["BB,2021-03-02,BB,Bland,,,,,BB,0,7.0,1,2,20", "BB,2021-03-02,BB,Bland,,,,,BB,0,7,1,2"]
    rows = [(10 + i, "incoming/2021-03-05/drop-8.csv", i + 2, dt.datetime(2021, 3, 5), line) for i, line in enumerate(second)]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    feed_ingest.run_feed_ingest(spark, landing, good, bad, ckpt, max_files_per_trigger=1)
    parsed = feed_ingest.read_ingested(spark, good)
    assert sorted(r.line_id for r in parsed.collect()) == [2, 10]
    quarantined = {r.line_id: r.reason for r in spark.read.parquet(bad).collect()}
    assert quarantined == {3: "bad_date", 11: "field_count"}
