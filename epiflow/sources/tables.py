"""Readers for the Parquet tables the jobs work on.

Each job names the table and, where it helps, the columns it needs; Spark then
prunes the scan to those columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.session import compile_wide_rows

FACTS = "covid_facts"
SURVEY = "mask_survey"
FEED = "fact_feed_lines"
RUNS = "model_runs"

# Identifier and join-key columns removed from the enriched facts before learning.
FACT_ID_COLUMNS = [
    "key", "country", "aggregation_level", "locality_code", "wikidata", "datacommons",
    "country_code", "subregion1_code", "subregion1_name", "subregion2_code",
    "subregion2_name", "locality_name", "iso_3166_1_alpha_2", "iso_3166_1_alpha_3",
    "DateTime",
]

# Text columns of the facts whose values must stay text (leading zeros, the code `NA`).
FACT_TEXT_COLUMNS = [
    "key", "date", "country_code", "country_name", "subregion1_code", "subregion1_name",
    "subregion2_code", "subregion2_name", "locality_code", "locality_name",
    "iso_3166_1_alpha_2", "iso_3166_1_alpha_3", "wikidata", "datacommons",
]

# What identifies and places a fact row, in table order; every other column is a measure.
FACT_ID_FIELDS = [*FACT_TEXT_COLUMNS[:12], "aggregation_level", *FACT_TEXT_COLUMNS[12:]]

# Names in the flat fact file that differ from the table's.
FACT_FILE_NAMES = {"3166-1-alpha-2": "iso_3166_1_alpha_2", "3166-1-alpha-3": "iso_3166_1_alpha_3"}

SURVEY_TIME_COLUMN = "date_time"
LABEL = "new_confirmed"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact table (one row per location and day, copies possible)."""
    compile_wide_rows(spark)
    return read_table(spark, tables_dir, FACTS)


def read_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide mask-wearing survey (one row per reading)."""
    return read_table(spark, tables_dir, SURVEY)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines of the delivered feed files."""
    return read_table(spark, tables_dir, FEED)


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported training run log."""
    return read_table(spark, tables_dir, RUNS)


def survey_value_columns(survey: DataFrame, time_column: str = SURVEY_TIME_COLUMN) -> list[str]:
    """The per-country value columns of the wide survey: every column but the time."""
    return [c for c in survey.columns if c != time_column]


def measure_columns(facts: DataFrame) -> list[str]:
    """The numeric measure columns of the facts (every double column)."""
    return [f.name for f in facts.schema.fields if f.dataType.typeName() == "double"]
