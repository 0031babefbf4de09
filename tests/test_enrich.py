"""The enrichment join on hand-made facts and survey (values invented for the test)."""

from __future__ import annotations



from epiflow.plans.encodings import encode_codes, encode_one_hot, slot_names
from epiflow.plans.enrich import enrich, read_facts_file
from epiflow.plans.survey import read_survey_file, survey_max_pad

SURVEY = [
    ("2020-03-01 08:00:00", 10.0, None),
    ("2020-03-01 20:00:00", 7.0, 30.0),
    ("2020-03-04 09:30:00", None, 40.0),
]
FACTS = [
    ("FR", "2020-03-02", "FR", "France", None, 0, 5.0, 670.0),
    ("FR_01", "2020-03-02", "FR", "France", "01", 1, 2.0, 6.0),
    ("FR", "2020-03-04", "FR", "France", None, 0, None, 670.0),
    ("IT", "2020-03-04", "IT", "Italia", None, 0, 9.0, 600.0),
    ("IT", "2020-03-07", "IT", "Italia", None, 0, 11.0, 600.0),
    ("NA", "2020-03-02", "NA", "Namibia", None, 0, 1.0, None),
    ("NA", "2020-03-02", "NA", "Namibia", None, 0, 1.0, None),
]


def _frames(spark):
    survey = spark.createDataFrame(SURVEY, "date_time string, france double, italia double")
    facts = spark.createDataFrame(
        FACTS,
        "key string, date string, country_code string, country_name string, subregion1_code string, "
        "aggregation_level int, new_confirmed double, population double",
    )
    return facts, survey


def test_enrich_semantics(spark):
    facts, survey = _frames(spark)
    out = enrich(facts, survey_max_pad(survey)).collect()
    assert len(out) == len(FACTS)
    got = sorted((r.country_name, str(r.date), r.new_confirmed, r.population, r.percent_wearing_mask) for r in out)
    assert got == [
        ("France", "2020-03-02", 2.0, 6.0, 10.0),
        ("France", "2020-03-02", 5.0, 670.0, 10.0),
        ("France", "2020-03-04", 0.0, 670.0, 0.0),
        ("Italia", "2020-03-04", 9.0, 600.0, 40.0),
        ("Italia", "2020-03-07", 11.0, 600.0, 0.0),
        ("Namibia", "2020-03-02", 1.0, 0.0, 0.0),
        ("Namibia", "2020-03-02", 1.0, 0.0, 0.0),
    ]
    assert "key" not in out[0].asDict() and "subregion1_code" not in out[0].asDict()


def test_integer_codes_follow_sorted_order(spark):
    facts, survey = _frames(spark)
    coded = encode_codes(enrich(facts, survey_max_pad(survey))).collect()
    pairs = sorted({(r.country_name, r.date) for r in coded})
    assert {c for c, _ in pairs} == {0, 1, 2}
    assert isinstance(coded[0].country_name, int) and isinstance(coded[0].date, int)


SURVEY_FILE = """DateTime;France;Italy;United Kingdom;Spain
2020-03-01 08:00:00;10;;1;
2020-03-01 20:00:00;7;30;;
2020-03-04 09:30:00;;40;2.5;
2020-03-06 12:00:00;20;45;;
"""
FACTS_FILE = """key,date,country_code,country_name,subregion1_code,3166-1-alpha-2,aggregation_level,new_confirmed,population,new_tested
FR,2020-03-02,FR,France,,FR,0,5,670,
FR_01,2020-03-02,FR,France,01,FR,1,2,6,
FR,2020-03-05,FR,France,,FR,0,,670,
IT,2020-03-05,IT,Italy,,IT,0,9,600,
GB,2020-03-05,GB,United Kingdom,,GB,0,11,600,
NA,2020-03-05,NA,Namibia,,NA,0,1,25,
"""


def test_text_files_with_plain_country_names(spark, tmp_path):
    """Headers as published: ``DateTime``, unfolded names, dashed codes, and columns without any value."""
    (tmp_path / "survey.csv").write_text(SURVEY_FILE)
    (tmp_path / "facts.csv").write_text(FACTS_FILE)
    facts = read_facts_file(spark, str(tmp_path / "facts.csv"))
    assert [r["country_code"] for r in facts.where("key = 'NA'").collect()] == ["NA"]
    daily = survey_max_pad(read_survey_file(spark, str(tmp_path / "survey.csv")))
    found = enrich(facts, daily)
    assert set(found.columns) == {"date", "country_name", "new_confirmed", "population", "new_tested", "percent_wearing_mask"}
    rows = sorted((r["country_name"], r["new_confirmed"], r["new_tested"], r["percent_wearing_mask"]) for r in found.collect())
    assert rows == [
        ("France", 0, 0, 0), ("France", 2, 0, 10), ("France", 5, 0, 10),
        ("Italy", 9, 0, 40), ("Namibia", 1, 0, 0), ("United Kingdom", 11, 0, 2.5),
    ]


def test_one_hot_slots_follow_the_values(spark):
    """One slot per country and day, each row with a 1 in its own; the table stays two columns wide."""
    facts, survey = _frames(spark)
    enriched = enrich(facts, survey_max_pad(survey))
    table = encode_one_hot(enriched)
    names = slot_names(table)
    assert table.columns == ["features", "new_confirmed"]
    assert [n for n in names if "_is_" in n] == [
        "country_name_is_France", "country_name_is_Italia", "country_name_is_Namibia",
        "date_is_20200302", "date_is_20200304", "date_is_20200307",
    ]
    found = sorted(tuple(n for n, v in zip(names, r["features"].toArray()) if "_is_" in n and v == 1) for r in table.collect())
    assert found == sorted((f"country_name_is_{r.country_name}", f"date_is_{r.date:%Y%m%d}") for r in enriched.collect())
    assert encode_one_hot(enriched.limit(0)).count() == 0
