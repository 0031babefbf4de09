"""Survey reshaping on a small hand-made survey (values invented for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from epiflow.plans.survey import survey_last_zero, survey_max_pad

SCHEMA = T.StructType(
    [
        T.StructField("date_time", T.StringType()),
        T.StructField("france", T.DoubleType()),
        T.StructField("italy", T.DoubleType()),
        T.StructField("united_kingdom", T.DoubleType()),
    ]
)
ROWS = [
    ("2020-03-01 08:00:00", 10.0, None, 1.0),
    ("2020-03-01 20:00:00", 7.0, 30.0, None),
    ("2020-03-04 09:30:00", None, 40.0, 2.5),
    ("2020-03-06 12:00:00", 20.0, 45.0, None),
    ("2020-03-06 12:00:00", 20.0, 45.0, None),
]


def _table(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["DateTime"], {})[r["country"]] = r["percent_wearing_mask"]
    return {d: (v["france"], v["italy"], v["united_kingdom"]) for d, v in sorted(out.items())}


@pytest.fixture()
def survey(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_max_pad_copies_whole_rows(survey):
    got = _table(survey_max_pad(survey))

    def day(n: int) -> dt.date:
        return dt.date(2020, 3, n)

    assert got == {
        day(1): (10.0, 30.0, 1.0),
        day(2): (10.0, 30.0, 1.0),
        day(3): (10.0, 30.0, 1.0),
        day(4): (0.0, 40.0, 2.5),
        day(5): (0.0, 40.0, 2.5),
        day(6): (20.0, 45.0, 0.0),
    }


def test_last_reading_without_carry(survey):
    got = _table(survey_last_zero(survey))
    assert got[dt.date(2020, 3, 1)] == (7.0, 30.0, 1.0)
    assert got[dt.date(2020, 3, 2)] == (0.0, 0.0, 0.0)
    assert got[dt.date(2020, 3, 4)] == (0.0, 40.0, 2.5)
    assert got[dt.date(2020, 3, 5)] == (0.0, 0.0, 0.0)
    assert got[dt.date(2020, 3, 6)] == (20.0, 45.0, 0.0)


def test_nan_is_not_a_maximum(spark):
    rows = [("2020-03-01 08:00:00", float("nan"), 5.0, None), ("2020-03-01 09:00:00", 3.0, None, None)]
    got = _table(survey_max_pad(spark.createDataFrame(rows, SCHEMA)))
    assert got[dt.date(2020, 3, 1)] == (3.0, 5.0, 0.0)


def test_row_count_is_days_times_columns(survey):
    assert survey_max_pad(survey).count() == 6 * 3
    assert survey_last_zero(survey).count() == 6 * 3


def test_survey_file_columns_are_double_even_when_empty(spark, tmp_path):
    from epiflow.plans import survey

    (tmp_path / "a.csv").write_text("date_time;whole;none\n2021-01-01 10:00:00;10;\n2021-01-02 10:00:00;20;\n")
    df = survey.read_survey_file(spark, str(tmp_path))
    assert df.dtypes == [("date_time", "string"), ("whole", "double"), ("none", "double")]
    assert [tuple(r)[1:] for r in df.orderBy("date_time").collect()] == [(10.0, None), (20.0, None)]
