"""Enrichment: each fact row with its country's survey value that day.

The flagship join. Facts are the large side and are never shuffled for it: the
prepared survey is bounded by (calendar days x survey columns), is counted, and
is broadcast when within the bound; beyond it the join shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.dates import day_of_text
from epiflow.functions.text import fold_name
from epiflow.operators.columns import drop_columns, fill_nulls
from epiflow.operators.joins import DEFAULT_BROADCAST_ROWS, left_join_multi_key
from epiflow.operators.reshape import pack_columns
from epiflow.plans.survey import (
    COUNTRY,
    DAY,
    PREPARE_SURVEY_LAST_ZERO_SQL,
    PREPARE_SURVEY_MAX_PAD_SQL,
    VALUE,
    read_survey_file,
    survey_last_zero,
    survey_max_pad,
)
from epiflow.sources.delimited import read_by_name
from epiflow.sources.tables import (
    FACT_FILE_NAMES,
    FACT_ID_COLUMNS,
    FACT_ID_FIELDS,
    FACT_TEXT_COLUMNS,
    measure_columns,
    read_facts,
    read_survey,
)


def with_survey_value(
    facts: DataFrame, survey_long: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every fact row, copies included, with ``percent_wearing_mask`` of its country and day, null if there is none.

    Both sides' country names are folded to one spelling for the match and the fact's
    ``date`` becomes a date. The survey's own country and day are kept beside it.
    """
    return left_join_multi_key(
        facts.withColumn("date", day_of_text(F.col("date"))),
        survey_long.withColumn(COUNTRY, fold_name(F.col(COUNTRY))),
        [fold_name(F.col("country_name")), F.col("date")],
        [COUNTRY, DAY],
        broadcast_rows=broadcast_rows,
    )


def enrich(
    facts: DataFrame,
    survey_long: DataFrame,
    keep: Sequence[str] = (),
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join the daily survey onto the facts, drop identifiers, zero the nulls.

    Every fact row is kept, copies included. Columns named in ``keep`` (e.g. ``key``)
    are carried as ``_id_<name>`` beside the result.
    """
    carried = [F.col(k).alias(f"_id_{k}") for k in keep]
    joined = with_survey_value(facts.select("*", *carried), survey_long, broadcast_rows)
    dropped = drop_columns(joined, FACT_ID_COLUMNS, missing_ok=True)
    return fill_nulls(dropped, 0)


def enrich_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts enriched with the max-and-pad survey value of their country and day."""
    return enrich(read_facts(spark, tables_dir), survey_max_pad(read_survey(spark, tables_dir)))


def enrich_facts_last_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts enriched with the last-reading survey value of their country and day."""
    return enrich(read_facts(spark, tables_dir), survey_last_zero(read_survey(spark, tables_dir)))


def read_facts_file(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Read the flat fact file, or a folder of them: code and name columns are text, the level an integer, all measures double.

    The types follow from the header, so a measure without values stays a number and
    the rows are read once. The files of a folder may have their columns in different
    orders. Only the empty field is null, so the country code ``NA`` stays a value,
    and codes such as ``000012`` keep their leading zeros.
    """
    kinds = {c: T.StringType() for c in FACT_TEXT_COLUMNS} | {"aggregation_level": T.IntegerType()}
    facts = read_by_name(
        spark, path, sep, type_of=lambda name: kinds.get(FACT_FILE_NAMES.get(name, name), T.DoubleType()), multi_line=multi_line
    )
    return facts.withColumnsRenamed(FACT_FILE_NAMES)


def ingest_facts(spark: SparkSession, path: str, measures: Sequence[str] | None = None) -> DataFrame:
    """The fact rows of delivered text files, copies included, with all measures in one list ``measures``.

    ``measures`` names the columns to list and their order; by default all number
    columns in the order in which the headers first name them.
    """
    facts = read_facts_file(spark, path)
    return pack_columns(facts.select(*FACT_ID_FIELDS, *(measures or measure_columns(facts))), measures or measure_columns(facts), "measures")


def enrich_from_files(spark: SparkSession, survey_path: str, facts_path: str, measures: Sequence[str] | None = None) -> DataFrame:
    """The enriched facts from delivered text files: the max-and-pad survey matched by country and day, nulls zeroed.

    Columns: ``date, country_name, measures`` (as in ``ingest_facts``) and ``percent_wearing_mask``.
    """
    facts = read_facts_file(spark, facts_path)
    measures = measures or measure_columns(facts)
    enriched = enrich(facts, survey_max_pad(read_survey_file(spark, survey_path)))
    return pack_columns(enriched.select("date", "country_name", *measures, VALUE), measures, "measures")


def _enriched_sql(padded_survey_sql: str) -> str:
    """Expected result of the enrichment over a given daily-survey query, for DuckDB."""
    return (
        "WITH p AS (" + padded_survey_sql + """),
f AS (SELECT * EXCLUDE (key, country_code, subregion1_code, subregion1_name, subregion2_code, subregion2_name,
                        locality_code, locality_name, iso_3166_1_alpha_2, iso_3166_1_alpha_3, aggregation_level,
                        wikidata, datacommons)
      FROM covid_facts),
j AS (SELECT f.*, p.percent_wearing_mask AS pwm
      FROM f LEFT JOIN p
        ON p.country = replace(strip_accents(lower(replace(replace(f.country_name, 'Ł', 'L'), 'ł', 'l'))), ' ', '_')
       AND p."DateTime" = CAST(f.date AS DATE))
SELECT CAST(date AS DATE) AS date, country_name,
       coalesce(CASE WHEN isnan(COLUMNS(* EXCLUDE (date, country_name, pwm))) THEN NULL
                     ELSE COLUMNS(* EXCLUDE (date, country_name, pwm)) END, 0),
       coalesce(pwm, 0)::DOUBLE AS percent_wearing_mask
FROM j
"""
    )


ENRICH_FACTS_SQL = _enriched_sql(PREPARE_SURVEY_MAX_PAD_SQL)
ENRICH_FACTS_LAST_MODE_SQL = _enriched_sql(PREPARE_SURVEY_LAST_ZERO_SQL)

# The same results with the measures in one list.
INGEST_FACTS_SQL = """
SELECT key, date, country_code, country_name, subregion1_code, subregion1_name, subregion2_code, subregion2_name, locality_code,
       locality_name, iso_3166_1_alpha_2, iso_3166_1_alpha_3, aggregation_level, wikidata, datacommons,
       list_value(*COLUMNS(* EXCLUDE (key, date, country_code, country_name, subregion1_code, subregion1_name, subregion2_code,
                  subregion2_name, locality_code, locality_name, iso_3166_1_alpha_2, iso_3166_1_alpha_3, aggregation_level,
                  wikidata, datacommons))) AS measures
FROM covid_facts
"""
ENRICH_FROM_FILES_SQL = "WITH listed AS (" + ENRICH_FACTS_SQL + """)
SELECT date, country_name, list_value(*COLUMNS(* EXCLUDE (date, country_name, percent_wearing_mask)))::DOUBLE[] AS measures,
       percent_wearing_mask FROM listed
"""
