"""Jobs without an exact SQL statement, checked against brute force on the small tables."""

from __future__ import annotations

import os

import pytest

from epiflow.plans import encodings, facts_reports, survey
from support import data_root, duck_views


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_within_five_percent(spark, folder):
    con = duck_views(folder)
    exact = dict(con.execute("SELECT country_name, count(DISTINCT key) FROM covid_facts GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in facts_reports.approx_distinct_locations_by_country(spark, folder).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    exact_days = dict(con.execute("SELECT CAST(date AS DATE), count(DISTINCT key) FROM covid_facts GROUP BY 1").fetchall())
    days = {r[0]: r[1] for r in facts_reports.approx_daily_reporting_locations(spark, folder).collect()}
    assert days.keys() == exact_days.keys()
    assert sum(abs(days[k] - exact_days[k]) <= 0.05 * exact_days[k] for k in exact_days) >= 0.95 * len(exact_days)


def test_approx_quantiles_within_rank_error(spark, folder):
    con = duck_views(folder)
    values: dict[str, list[float]] = {}
    for name, v in con.execute("SELECT country_name, new_confirmed FROM covid_facts WHERE new_confirmed IS NOT NULL").fetchall():
        values.setdefault(name, []).append(v)
    for r in facts_reports.approx_label_quantiles(spark, folder).collect():
        xs = sorted(values[r.country_name])
        n = len(xs)
        assert r.n_label == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_null_profile_matches_brute_force(spark, folder):
    import pandas as pd

    pdf = pd.read_parquet(os.path.join(folder, "covid_facts.parquet"))
    got = {r.column_name: (r.n_rows, r.n_null, r.n_nan) for r in facts_reports.facts_null_profile(spark, folder).collect()}
    assert len(got) == len(pdf.columns) == 75
    for c in pdf.columns:
        col = pdf[c]
        if col.dtype == "float64":
            assert got[c][0] == len(pdf)
            assert got[c][1] + got[c][2] == int(col.isna().sum())
        else:
            assert got[c] == (len(pdf), int(col.isna().sum()), 0)


def test_one_hot_features_have_one_hot_per_group(spark):
    folder = os.path.join(data_root(), "sf0.001")
    con = duck_views(folder)
    n_countries, n_days = con.execute("SELECT count(DISTINCT country_name), count(DISTINCT date) FROM covid_facts").fetchall()[0]
    df = encodings.build_features_one_hot(spark, folder)
    names = encodings.slot_names(df)
    countries = {i for i, n in enumerate(names) if n.startswith("country_name_is_")}
    days = {i for i, n in enumerate(names) if n.startswith("date_is_")}
    assert (len(countries), len(days)) == (n_countries, n_days)
    rows = df.collect()
    assert len(rows) == con.execute("SELECT count(*) FROM covid_facts").fetchall()[0][0]
    for row in rows:
        hot = {i: row["features"][i] for i in map(int, row["features"].indices)} if hasattr(row["features"], "indices") else dict(enumerate(row["features"]))
        for group in (countries, days):
            assert [v for i, v in hot.items() if i in group and v] == [1.0]


def test_sample_rows_come_from_the_table_and_repeat(spark, folder):
    first = survey.survey_sample_rows(spark, folder, seed=3).collect()
    again = survey.survey_sample_rows(spark, folder, seed=3).collect()
    assert len(first) == 5 and sorted(map(str, first)) == sorted(map(str, again))
    table = {str(r) for r in spark.read.parquet(os.path.join(folder, "mask_survey.parquet")).collect()}
    assert all(str(r) in table for r in first)
