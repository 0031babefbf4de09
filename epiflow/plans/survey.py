"""Survey jobs: wide, irregular mask-wearing readings to daily series per country.

The survey has one row per reading and one value column per country. Two daily
forms are built from it:

- max-and-pad: each observed day's per-country maximum; a day without readings
  copies the whole previous observed day; remaining nulls become 0.
- last-reading: each day's last non-null reading per country; days without a
  value become 0 and nothing carries forward.

Both aggregate the wide table by day first (map-side partial aggregation, so a
billion readings shrink to one row per day before the shuffle), then melt the
small daily table and resample it per country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.dates import parse_timestamp, truncate_to_day
from epiflow.operators.aggregates import daily_max
from epiflow.operators.columns import fill_nulls, null_if_nan, quoted
from epiflow.operators.ordering import head_n, sample_n
from epiflow.operators.reshape import melt
from epiflow.operators.timeseries import calendar, last_value_per_day, resample_pad
from epiflow.sources.delimited import header_names, read_csv
from epiflow.sources.tables import SURVEY_TIME_COLUMN, read_survey, survey_value_columns

DAY = "DateTime"
COUNTRY = "country"
VALUE = "percent_wearing_mask"


def parsed_readings(survey: DataFrame, time_column: str = SURVEY_TIME_COLUMN) -> DataFrame:
    """Reading time parsed, its day as ``DateTime``, NaN cells as null."""
    values = survey_value_columns(survey, time_column)
    ts = parse_timestamp(quoted(time_column))
    return survey.select(
        ts.alias("__ts"),
        truncate_to_day(ts).alias(DAY),
        *[null_if_nan(quoted(c)).alias(c) for c in values],
    )


def survey_max_pad(survey: DataFrame, time_column: str = SURVEY_TIME_COLUMN) -> DataFrame:
    """(DateTime, country, percent_wearing_mask), one row per calendar day and column."""
    values = survey_value_columns(survey, time_column)
    observed = daily_max(parsed_readings(survey, time_column), DAY, values)
    long = melt(observed, [DAY], values, COUNTRY, VALUE)
    return fill_nulls(resample_pad(long, [COUNTRY], DAY), 0, [VALUE])


def survey_last_zero(survey: DataFrame, time_column: str = SURVEY_TIME_COLUMN) -> DataFrame:
    """(DateTime, country, percent_wearing_mask) from each day's last reading; empty days 0."""
    values = survey_value_columns(survey, time_column)
    readings = parsed_readings(survey, time_column)
    daily = last_value_per_day(readings, DAY, "__ts", values)
    wide = calendar(readings, DAY).join(daily, DAY, "left")
    return fill_nulls(melt(wide, [DAY], values, COUNTRY, VALUE), 0, [VALUE])


def read_survey_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the survey text file: the time stays text, every other column of its header is double.

    The header may call the time ``date_time`` or ``DateTime``; it is ``date_time`` in the result.
    """
    names = header_names(spark, path, sep)
    times = [n for n in names if n in (SURVEY_TIME_COLUMN, DAY)]
    if len(times) != 1:
        raise ValueError(f"expected one time column, {SURVEY_TIME_COLUMN} or {DAY}, but found {times}")
    kinds = [T.StructField(n, T.StringType() if n in times else T.DoubleType()) for n in names]
    return read_csv(spark, path, sep, schema=T.StructType(kinds)).withColumnRenamed(times[0], SURVEY_TIME_COLUMN)


def prepare_survey_max_pad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey as one row per calendar day and country: daily maximum, empty days padded, nulls as 0."""
    return survey_max_pad(read_survey(spark, tables_dir))


def prepare_survey_max_pad_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The max-and-pad survey straight from its delimited text file."""
    return survey_max_pad(read_survey_file(spark, path, sep))


def prepare_survey_last_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey as one row per calendar day and country: each day's last reading, empty days 0."""
    return survey_last_zero(read_survey(spark, tables_dir))


def survey_parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its parsed timestamp and day; unparsable text fails the job."""
    survey = read_survey(spark, tables_dir)
    text = quoted(SURVEY_TIME_COLUMN)
    ts = parse_timestamp(text)
    checked = F.when(
        text.isNotNull() & ts.isNull(),
        F.raise_error(F.concat(F.lit("unparsable reading time: "), text)),
    ).otherwise(ts)
    return survey.select(text.alias("date_time"), checked.alias("reading_ts")).withColumn(
        "day", truncate_to_day(F.col("reading_ts"))
    )


def survey_coverage(survey: DataFrame, time_column: str = SURVEY_TIME_COLUMN) -> DataFrame:
    """Per survey column: readings, observed days, first/last such day, mean value."""
    values = survey_value_columns(survey, time_column)
    long = melt(parsed_readings(survey, time_column).drop("__ts"), [DAY], values, COUNTRY, VALUE)
    per_day = long.groupBy(COUNTRY, DAY).agg(
        F.count(VALUE).alias("n"), F.sum(VALUE).alias("s")
    )
    seen = F.col("n") > 0
    return per_day.groupBy(COUNTRY).agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count_if(seen).cast("bigint").alias("observed_days"),
        F.min(F.when(seen, F.col(DAY))).alias("first_day"),
        F.max(F.when(seen, F.col(DAY))).alias("last_day"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("mean_percent"),
    )


def survey_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey column: readings, observed days, first and last such day, mean value."""
    return survey_coverage(read_survey(spark, tables_dir))


def edition_coverage(survey: DataFrame, time_column: str = SURVEY_TIME_COLUMN) -> DataFrame:
    """Per survey column, how many calendar days hold a real reading in each of the two daily forms.

    The last-reading form keeps a value only on days with one; the padded form also
    on the days without any row that follow such a day. Readings are reduced to one row
    per day before they are melted.
    """
    values = survey_value_columns(survey, time_column)
    observed = daily_max(parsed_readings(survey, time_column), DAY, values)
    long = melt(observed, [DAY], values, COUNTRY, VALUE)
    own = Window.partitionBy(COUNTRY).orderBy(DAY)
    held = F.coalesce(F.date_diff(F.lead(DAY).over(own), DAY), F.lit(1))
    read = F.col(VALUE).isNotNull()
    per_country = long.withColumn("held", held).groupBy(COUNTRY).agg(
        F.sum("held").cast("bigint").alias("calendar_days"),
        F.count_if(read).alias("last_days"),
        F.coalesce(F.sum(F.when(read, F.col("held"))), F.lit(0)).cast("bigint").alias("pad_days"),
    )
    return per_country.select(
        COUNTRY,
        "calendar_days",
        "last_days",
        F.try_divide("last_days", "calendar_days").alias("last_share"),
        "pad_days",
        F.try_divide("pad_days", "calendar_days").alias("pad_share"),
    )


def survey_last_zero_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each country's daily survey rests on readings, in last-reading and in max-and-pad form."""
    return edition_coverage(read_survey(spark, tables_dir))


def survey_earliest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five readings in time order (the text sorts in time order)."""
    survey = read_survey(spark, tables_dir).select(SURVEY_TIME_COLUMN)
    top = head_n(survey, [F.col(SURVEY_TIME_COLUMN).asc_nulls_last()], 5)
    return top.select(F.col("position").cast("int"), SURVEY_TIME_COLUMN)


def survey_sample_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Five readings drawn at random without replacement, repeatable by seed."""
    return sample_n(read_survey(spark, tables_dir), 5, seed)


def survey_monthly(padded: DataFrame) -> DataFrame:
    """Days, mean and maximum of a padded daily survey per country and month."""
    return padded.groupBy(COUNTRY, F.date_format(DAY, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(VALUE).alias("mean_percent"),
        F.max(VALUE).alias("max_percent"),
    )


def survey_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The max-and-pad daily survey averaged per country and calendar month."""
    return survey_monthly(prepare_survey_max_pad(spark, tables_dir))


PREPARE_SURVEY_MAX_PAD_SQL = """
WITH r AS (SELECT CAST(strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, * EXCLUDE (date_time) FROM mask_survey),
long AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (v FOR country IN (COLUMNS(* EXCLUDE (d))))),
obs AS (SELECT d, country, max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS v FROM long GROUP BY d, country),
days AS (SELECT DISTINCT d FROM obs),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM obs),
src AS (SELECT cal.d, (SELECT max(days.d) FROM days WHERE days.d <= cal.d) AS sd FROM cal)
SELECT src.d AS "DateTime", obs.country, coalesce(obs.v, 0)::DOUBLE AS percent_wearing_mask
FROM src JOIN obs ON obs.d = src.sd
"""

SURVEY_DAILY_MAX_SQL = """
WITH r AS (SELECT CAST(strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, * EXCLUDE (date_time) FROM mask_survey),
long AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (v FOR country IN (COLUMNS(* EXCLUDE (d)))))
SELECT d AS "DateTime", country, max(CASE WHEN isnan(v) THEN NULL ELSE v END)::DOUBLE AS percent_wearing_mask
FROM long GROUP BY d, country
"""

_READINGS_LONG_SQL = """
WITH r AS (SELECT strptime(date_time, '%Y-%m-%d %H:%M:%S') AS ts, CAST(strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS d,
                  * EXCLUDE (date_time) FROM mask_survey),
long AS (SELECT ts, d, country, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
         FROM r UNPIVOT INCLUDE NULLS (v FOR country IN (COLUMNS(* EXCLUDE (ts, d)))))
"""

PREPARE_SURVEY_LAST_ZERO_SQL = _READINGS_LONG_SQL + """
, last AS (SELECT d, country, arg_max(v, (ts, v)) AS v FROM long WHERE v IS NOT NULL GROUP BY d, country),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM r),
names AS (SELECT DISTINCT country FROM long)
SELECT cal.d AS "DateTime", names.country, coalesce(last.v, 0)::DOUBLE AS percent_wearing_mask
FROM cal CROSS JOIN names LEFT JOIN last ON last.d = cal.d AND last.country = names.country
"""

SURVEY_COVERAGE_BY_COUNTRY_SQL = _READINGS_LONG_SQL + """
SELECT country, count(v)::BIGINT AS readings,
       count(DISTINCT CASE WHEN v IS NOT NULL THEN d END)::BIGINT AS observed_days,
       min(CASE WHEN v IS NOT NULL THEN d END) AS first_day, max(CASE WHEN v IS NOT NULL THEN d END) AS last_day,
       avg(v)::DOUBLE AS mean_percent
FROM long GROUP BY country
"""

SURVEY_MONTHLY_AVERAGE_SQL = "WITH p AS (" + PREPARE_SURVEY_MAX_PAD_SQL + """)
SELECT country, strftime("DateTime", '%Y-%m') AS month, count(*)::BIGINT AS days,
       avg(percent_wearing_mask)::DOUBLE AS mean_percent, max(percent_wearing_mask)::DOUBLE AS max_percent
FROM p GROUP BY 1, 2
"""

SURVEY_PARSE_TIMESTAMPS_SQL = """
SELECT date_time, strptime(date_time, '%Y-%m-%d %H:%M:%S') AS reading_ts,
       CAST(strptime(date_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
FROM mask_survey
"""

SURVEY_EARLIEST_READINGS_SQL = """
SELECT (row_number() OVER (ORDER BY date_time))::INTEGER AS position, date_time
FROM mask_survey ORDER BY date_time LIMIT 5
"""

SURVEY_LAST_ZERO_COVERAGE_SQL = _READINGS_LONG_SQL + """
, cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM r),
days AS (SELECT DISTINCT d FROM r),
src AS (SELECT cal.d, (SELECT max(days.d) FROM days WHERE days.d <= cal.d) AS sd FROM cal),
obs AS (SELECT country, d, count(v) > 0 AS has FROM long GROUP BY 1, 2),
k AS (SELECT obs.country, count(*) AS calendar_days, count(*) FILTER (obs.has AND src.d = src.sd) AS last_days,
             count(*) FILTER (obs.has) AS pad_days FROM src JOIN obs ON obs.d = src.sd GROUP BY 1)
SELECT country, calendar_days, last_days, last_days / calendar_days AS last_share, pad_days, pad_days / calendar_days AS pad_share FROM k
"""
