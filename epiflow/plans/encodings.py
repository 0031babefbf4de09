"""Category encodings of the facts and the two numeric feature tables.

``build_features_codes`` replaces country and day by their integer codes (ranks
in sorted order); ``build_features_one_hot`` gives one 0/1 slot of a sparse
vector per distinct country and per distinct day. Vocabularies are fitted before any split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions.dates import day_of_text, format_date
from epiflow.ml.encoders import LabelEncoder
from epiflow.operators.columns import fill_nulls
from epiflow.plans.enrich import ENRICH_FACTS_SQL, enrich, enrich_facts
from epiflow.plans.survey import survey_last_zero, survey_max_pad
from epiflow.sources.tables import LABEL, read_facts, read_survey


def country_encoder(facts: DataFrame):
    """Fit the country vocabulary (distinct names in code-point order)."""
    return LabelEncoder(inputCol="country_name", outputCol="code").fit(facts)


def label_encode_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct country name with its rank in code-point order."""
    model = country_encoder(read_facts(spark, tables_dir).select("country_name"))
    return model.vocabulary(spark, "country_name", "code")


LABEL_ENCODE_COUNTRIES_SQL = """
SELECT country_name, (dense_rank() OVER (ORDER BY country_name) - 1)::BIGINT AS code
FROM (SELECT DISTINCT country_name FROM covid_facts WHERE country_name IS NOT NULL)
"""


def label_encode_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported day with its yyyyMMdd text and its rank in date order."""
    days = read_facts(spark, tables_dir).select(format_date(day_of_text(F.col("date"))).alias("yyyymmdd"))
    model = LabelEncoder(inputCol="yyyymmdd", outputCol="code").fit(days)
    vocab = model.vocabulary(spark, "yyyymmdd", "code")
    return vocab.select(F.to_date("yyyymmdd", "yyyyMMdd").alias("date"), "yyyymmdd", "code")


LABEL_ENCODE_DATES_SQL = """
SELECT CAST(d AS DATE) AS date, strftime(CAST(d AS DATE), '%Y%m%d') AS yyyymmdd,
       (dense_rank() OVER (ORDER BY strftime(CAST(d AS DATE), '%Y%m%d')) - 1)::BIGINT AS code
FROM (SELECT DISTINCT date AS d FROM covid_facts)
"""


def one_hot_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country as a 0/1 array with one position per distinct name, none dropped."""
    model = country_encoder(read_facts(spark, tables_dir).select("country_name"))
    k = len(model.getLabels())
    vocab = model.vocabulary(spark, "country_name", "code")
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == F.col("code"), 1).otherwise(0))
    return vocab.select("country_name", one_hot.cast("array<int>").alias("one_hot"))


ONE_HOT_COUNTRIES_SQL = """
WITH v AS (SELECT country_name, dense_rank() OVER (ORDER BY country_name) - 1 AS code, count(*) OVER () AS k
           FROM (SELECT DISTINCT country_name FROM covid_facts WHERE country_name IS NOT NULL))
SELECT country_name, list_transform(range(k), lambda i: CASE WHEN i = code THEN 1 ELSE 0 END)::INTEGER[] AS one_hot FROM v
"""


def encode_codes(enriched: DataFrame, vocabulary_source: DataFrame | None = None) -> DataFrame:
    return encode_codes_sized(enriched, vocabulary_source)[0]


def encode_codes_sized(enriched: DataFrame, vocabulary_source: DataFrame | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Country name and day replaced in place by their integer codes, with the vocabulary sizes.

    The vocabularies are fitted on ``vocabulary_source`` (by default the table
    itself); passing the raw facts, whose country names and days are the same,
    fits them from two pruned column scans instead of the whole enrichment.
    """
    coded, labels = encode_codes_labelled(enriched, vocabulary_source)
    return coded, {name: len(values) for name, values in labels.items()}


def encode_codes_labelled(enriched: DataFrame, vocabulary_source: DataFrame | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Country name and day replaced by their codes, with the names and days (``yyyyMMdd``) that the codes stand for."""
    with_text = enriched.withColumn("date", format_date(F.col("date")))
    source = with_text if vocabulary_source is None else vocabulary_source.select(
        "country_name", format_date(day_of_text(F.col("date"))).alias("date")
    )
    countries = LabelEncoder(inputCol="country_name", outputCol="country_name").fit(source.select("country_name"))
    days = LabelEncoder(inputCol="date", outputCol="date").fit(source.select("date"))
    labels = {"country_name": countries.getLabels(), "date": days.getLabels()}
    return days.transform(countries.transform(with_text)), labels


def features_codes(facts: DataFrame, survey: DataFrame, keep: Sequence[str] = (), mode: str = "max_pad") -> DataFrame:
    """The integer-coded feature table from raw facts and survey."""
    daily = survey_max_pad(survey) if mode == "max_pad" else survey_last_zero(survey)
    return encode_codes(enrich(facts, daily, keep=keep), vocabulary_source=facts)


BUILD_FEATURES_CODES_SQL = (
    "WITH e AS (" + ENRICH_FACTS_SQL + """),
cv AS (SELECT country_name, (dense_rank() OVER (ORDER BY country_name) - 1)::BIGINT AS code
       FROM (SELECT DISTINCT country_name FROM covid_facts)),
dv AS (SELECT d, (dense_rank() OVER (ORDER BY d) - 1)::BIGINT AS code
       FROM (SELECT DISTINCT strftime(CAST(date AS DATE), '%Y%m%d') AS d FROM covid_facts))
SELECT dv.code AS date, cv.code AS country_name, e.* EXCLUDE (date, country_name)
FROM e JOIN cv ON cv.country_name = e.country_name JOIN dv ON dv.d = strftime(e.date, '%Y%m%d')
"""
)


def build_features_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched facts, numeric: country and day as integer codes, nulls zeroed before encoding."""
    return features_codes(read_facts(spark, tables_dir), read_survey(spark, tables_dir))


def encode_one_hot(enriched: DataFrame, vocabulary_source: DataFrame | None = None) -> DataFrame:
    """The label beside one sparse vector ``features``: every measure, then a 0/1 slot per distinct country and per distinct day.

    Nulls are 0. The slots are named in the column's metadata (``slot_names``), so the
    table has the same few columns however many countries and days there are.
    """
    coded, labels = encode_codes_labelled(enriched, vocabulary_source)
    coded = fill_nulls(coded, 0)
    one_hot = list(labels)
    for name, values in labels.items():
        coded = coded.withMetadata(name, {"ml_attr": {"type": "nominal", "name": name, "vals": values}})
    encoder = OneHotEncoder(inputCols=one_hot, outputCols=[f"{c}_is" for c in one_hot], dropLast=False, handleInvalid="error")
    measures = [c for c in coded.columns if c not in (*one_hot, LABEL)]
    # Without rows there are no countries or days to encode.
    slots = [f"{c}_is" for c in one_hot] if all(labels.values()) else []
    hot = encoder.fit(coded).transform(coded) if slots else coded
    return VectorAssembler(inputCols=[*measures, *slots], outputCol="features").transform(hot).select("features", LABEL)


def slot_names(features: DataFrame, column: str = "features") -> list[str]:
    """The names of a feature vector's slots, such as ``population`` or ``country_name_is_Valdoria``."""
    kinds = features.schema[column].metadata["ml_attr"]["attrs"].values()
    return [a["name"] for a in sorted((a for kind in kinds for a in kind), key=lambda a: a["idx"])]


def build_features_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched facts, numeric: one 0/1 slot per distinct country and day, nulls zeroed after encoding."""
    return encode_one_hot(enrich_facts(spark, tables_dir), read_facts(spark, tables_dir))
