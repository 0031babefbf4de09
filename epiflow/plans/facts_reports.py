"""Reports over the daily fact table: counts, rollups, windows and checks.

Every report reads only the columns it needs (Spark prunes the Parquet scan) and
aggregates with map-side partial aggregation. Where repeated rows must count
once, rows are shuffled once on the grouping columns and deduplicated there, so
the grouping reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.functions.dates import day_of_text, is_calendar_day, week_start
from epiflow.operators.aggregates import sum_squared_deviations
from epiflow.operators.dedupe import distinct_rows
from epiflow.sources.tables import LABEL, read_facts


def facts_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, locations, days and countries.

    Copies are combined first. Days and countries are few, so they are gathered as
    sets; only the locations are counted as distinct values.
    """
    once = read_facts(spark, tables_dir).groupBy("key", "date").agg(
        F.count("*").alias("copies"), F.first("country_name").alias("country_name")
    )
    return once.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count_distinct("key").alias("n_locations"),
        F.size(F.collect_set("date")).cast("bigint").alias("n_days"),
        F.size(F.collect_set("country_name")).cast("bigint").alias("n_countries"),
    )


FACTS_ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       count(DISTINCT (key, date))::BIGINT AS n_distinct_rows,
       count(DISTINCT key)::BIGINT AS n_locations,
       count(DISTINCT date)::BIGINT AS n_days,
       count(DISTINCT country_name)::BIGINT AS n_countries
FROM covid_facts
"""


def label_sum_mean_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and mean of the non-null label per country, copies included."""
    facts = read_facts(spark, tables_dir)
    return facts.groupBy("country_name").agg(
        F.count(F.col(LABEL)).alias("n_label"), F.sum(F.col(LABEL)).alias("label_sum"), F.avg(F.col(LABEL)).alias("label_mean")
    )


LABEL_SUM_MEAN_BY_COUNTRY_SQL = """
SELECT country_name, count(new_confirmed)::BIGINT AS n_label,
       sum(new_confirmed)::DOUBLE AS label_sum, avg(new_confirmed)::DOUBLE AS label_mean
FROM covid_facts GROUP BY country_name
"""


def label_sum_squared_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the sum of squared deviations of the label from its mean, one pass."""
    facts = read_facts(spark, tables_dir)
    return facts.groupBy("country_name").agg(
        F.count(F.col(LABEL)).alias("n_label"), sum_squared_deviations(F.col(LABEL)).alias("ss_dev")
    )


LABEL_SUM_SQUARED_DEVIATIONS_SQL = """
WITH m AS (SELECT country_name, avg(new_confirmed) AS mu FROM covid_facts GROUP BY country_name)
SELECT f.country_name, count(new_confirmed)::BIGINT AS n_label,
       CASE WHEN count(new_confirmed) > 0 THEN sum((new_confirmed - mu) * (new_confirmed - mu)) END::DOUBLE AS ss_dev
FROM covid_facts f JOIN m USING (country_name) GROUP BY f.country_name
"""


def _level(facts: DataFrame, level: int) -> DataFrame:
    return facts.where(F.col("aggregation_level") == level)


def region_daily(facts: DataFrame, by: str) -> DataFrame:
    """First-level regions summed per (``by``, day), copies counted once."""
    rows = _level(facts, 1).select("key", "date", by, LABEL).withColumn("day", day_of_text(F.col("date")))
    # Copies meet at their own key and date; a country with many regions is then summed in every task first.
    once = distinct_rows(rows, cluster_by=["key", "date"])
    return once.groupBy(by, "day").agg(
        F.count(F.lit(1)).alias("regions"),
        F.count(F.col(LABEL)).alias("reported"),
        F.sum(F.col(LABEL)).alias(LABEL),
    )


def country_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases per country over its first-level regions, copies counted once."""
    daily = region_daily(read_facts(spark, tables_dir), "country_name")
    return daily.select("country_name", F.col("day").alias("date"), "regions", "reported", LABEL)


COUNTRY_DAILY_CASES_SQL = """
WITH d AS (SELECT DISTINCT key, date, country_name, new_confirmed FROM covid_facts WHERE aggregation_level = 1)
SELECT country_name, CAST(date AS DATE) AS date, count(*)::BIGINT AS regions,
       count(new_confirmed)::BIGINT AS reported, sum(new_confirmed)::DOUBLE AS new_confirmed
FROM d GROUP BY country_name, CAST(date AS DATE)
"""


def subregion_rollup_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-level daily figure against the sum of its first-level regions.

    Both sides are aggregated on (country_code, day), so the join reuses their
    partitioning. Copies of the country row are identical, so ``max`` picks it.
    """
    facts = read_facts(spark, tables_dir)
    country = (
        _level(facts, 0)
        .groupBy("country_code", day_of_text(F.col("date")).alias("day"))
        .agg(F.max(F.col(LABEL)).alias("country_new_confirmed"))
    )
    regions = region_daily(facts, "country_code").select(
        "country_code", "day", F.col(LABEL).alias("regions_sum")
    )
    joined = country.join(regions, ["country_code", "day"], "left")
    return joined.select(
        "country_code",
        F.col("day").alias("date"),
        "country_new_confirmed",
        "regions_sum",
        (F.col("country_new_confirmed") - F.col("regions_sum")).alias("gap"),
    )


SUBREGION_ROLLUP_GAP_SQL = """
WITH c AS (SELECT country_code, CAST(date AS DATE) AS d, max(new_confirmed) AS v
           FROM covid_facts WHERE aggregation_level = 0 GROUP BY 1, 2),
r AS (SELECT country_code, CAST(date AS DATE) AS d, sum(new_confirmed) AS s
      FROM (SELECT DISTINCT key, date, country_code, new_confirmed FROM covid_facts WHERE aggregation_level = 1)
      GROUP BY 1, 2)
SELECT c.country_code, c.d AS date, c.v::DOUBLE AS country_new_confirmed, r.s::DOUBLE AS regions_sum,
       (c.v - r.s)::DOUBLE AS gap
FROM c LEFT JOIN r ON c.country_code = r.country_code AND c.d = r.d
"""


def rolling_7day_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and mean over the seven calendar days ending each reported day, per location.

    One shuffle on ``key``: deduplication and the range window share it. A
    location has at most one row per day, so a window partition is bounded by
    the date span however hot a country is.
    """
    facts = read_facts(spark, tables_dir).select("key", "date", LABEL)
    once = distinct_rows(facts.withColumn("day", day_of_text(F.col("date"))), cluster_by=["key"])
    w = Window.partitionBy("key").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    reported = F.count(F.col(LABEL)).over(w)
    total = F.sum(F.col(LABEL)).over(w)
    return once.select(
        "key",
        F.col("day").alias("date"),
        reported.cast("int").alias("days_reported"),
        total.alias("sum_7d"),
    ).withColumn("mean_7d", F.try_divide(F.col("sum_7d"), F.col("days_reported")))


ROLLING_7DAY_CASES_SQL = """
WITH d AS (SELECT DISTINCT key, CAST(date AS DATE) AS d, new_confirmed FROM covid_facts)
SELECT key, d AS date, count(new_confirmed) OVER w :: INTEGER AS days_reported,
       sum(new_confirmed) OVER w :: DOUBLE AS sum_7d,
       (sum(new_confirmed) OVER w / nullif(count(new_confirmed) OVER w, 0))::DOUBLE AS mean_7d
FROM d
WINDOW w AS (PARTITION BY key ORDER BY d RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def country_weekly_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases per 100,000 people from the country-level rows."""
    facts = _level(read_facts(spark, tables_dir), 0).select("key", "date", "country_code", LABEL, "population")
    weekly = facts.withColumn("week_start", week_start(day_of_text(F.col("date"))))
    once = distinct_rows(weekly, cluster_by=["country_code", "week_start"])
    agg = once.groupBy("country_code", "week_start").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.col(LABEL)).alias(LABEL),
        F.max("population").alias("population"),
    )
    per_100k = F.try_divide(
        F.col(LABEL) * F.lit(100000.0), F.when(F.col("population") != 0, F.col("population"))
    )
    return agg.withColumn("per_100k", per_100k)


COUNTRY_WEEKLY_INCIDENCE_SQL = """
WITH d AS (SELECT DISTINCT key, date, country_code, new_confirmed, population
           FROM covid_facts WHERE aggregation_level = 0)
SELECT country_code, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_start,
       count(*)::INTEGER AS days, sum(new_confirmed)::DOUBLE AS new_confirmed,
       max(population)::DOUBLE AS population,
       (sum(new_confirmed) * 100000.0 / nullif(max(population), 0))::DOUBLE AS per_100k
FROM d GROUP BY 1, 2
"""


def cumulative_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: does the last cumulative count equal the sum of daily counts?"""
    facts = read_facts(spark, tables_dir).select("key", "date", LABEL, "cumulative_confirmed")
    once = distinct_rows(facts, cluster_by=["key"])
    agg = once.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.coalesce(F.col(LABEL), F.lit(0.0))).alias("sum_new"),
        F.max_by(F.struct("cumulative_confirmed"), F.col("date")).getField("cumulative_confirmed").alias(
            "last_cumulative"
        ),
    )
    return agg.withColumn("consistent", F.col("last_cumulative") == F.col("sum_new"))


CUMULATIVE_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT key, date, new_confirmed, cumulative_confirmed FROM covid_facts)
SELECT key, count(*)::BIGINT AS n_rows, sum(coalesce(new_confirmed, 0))::DOUBLE AS sum_new,
       arg_max({'v': cumulative_confirmed}, date).v::DOUBLE AS last_cumulative,
       (arg_max({'v': cumulative_confirmed}, date).v = sum(coalesce(new_confirmed, 0))) AS consistent
FROM d GROUP BY key
"""


def negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported days with a negative new-case count; the filter reaches the scan."""
    facts = read_facts(spark, tables_dir).where(F.col(LABEL) < 0)
    once = distinct_rows(facts.select("key", "date", "country_name", "aggregation_level", LABEL))
    return once.select(
        "key", day_of_text(F.col("date")).alias("date"), "country_name", "aggregation_level", LABEL
    )


NEGATIVE_CORRECTIONS_SQL = """
SELECT DISTINCT key, CAST(date AS DATE) AS date, country_name, aggregation_level, new_confirmed
FROM covid_facts WHERE new_confirmed < 0
"""


def top_countries_by_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the largest first-level-region totals (a top-k).

    Copies are removed by a shuffle on (key, date), which spreads every country
    over the cluster; the per-country totals are then partial sums per task, so
    a country holding a third of the rows never lands in one task.
    """
    facts = _level(read_facts(spark, tables_dir), 1).select("key", "date", "country_name", LABEL)
    once = distinct_rows(facts)
    totals = (
        once.groupBy("country_name")
        .agg(F.sum(F.col(LABEL)).alias("total"), F.count(F.col(LABEL)).alias("n"))
        .where(F.col("n") > 0)
    )
    order = [F.col("total").desc(), F.col("country_name").asc()]
    top = totals.orderBy(*order).limit(10)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country_name", "total"
    )


TOP_COUNTRIES_BY_CASES_SQL = """
WITH t AS (SELECT country_name, sum(new_confirmed) AS total, count(new_confirmed) AS n
           FROM (SELECT DISTINCT key, date, country_name, new_confirmed FROM covid_facts WHERE aggregation_level = 1)
           GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total DESC, country_name))::INTEGER AS rank, country_name, total::DOUBLE AS total
FROM t WHERE n > 0 ORDER BY total DESC, country_name LIMIT 10
"""


def facts_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls (and NaN for doubles) of every fact column, in one scan."""
    facts = read_facts(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("__n")]
    doubles = {f.name for f in facts.schema.fields if f.dataType.typeName() == "double"}
    for i, c in enumerate(facts.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"null_{i}"))
        nan = F.count_if(F.isnan(col)) if c in doubles else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"nan_{i}"))
    wide = facts.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").alias("n_null"), F.col(f"nan_{i}").alias("n_nan"))
        for i, c in enumerate(facts.columns)
    ]
    long = wide.select(F.col("__n").alias("n_rows"), F.explode(F.array(*entries)).alias("e"))
    return long.select(
        "e.column_name", "n_rows", F.col("e.n_null").cast("bigint").alias("n_null"),
        F.col("e.n_nan").cast("bigint").alias("n_nan"),
    )


def facts_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each format rule of the fact file, counted in one scan."""
    facts = read_facts(spark, tables_dir)
    key, cc, level = F.col("key"), F.col("country_code"), F.col("aggregation_level")
    rules = {
        "bad_date": ~is_calendar_day(F.col("date")),
        "bad_level": ~F.coalesce(level.isin(0, 1, 2, 3), F.lit(False)),
        "key_country": ~F.coalesce(key.startswith(cc), F.lit(False)),
        "key_parts": ~F.coalesce(F.size(F.split(key, "_")) == level + 1, F.lit(False)),
        "iso_mismatch": ~F.col("iso_3166_1_alpha_2").eqNullSafe(cc),
    }
    wide = facts.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    entries = [F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing_rows")) for n in rules]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.rule", F.col("e.failing_rows").cast("bigint").alias("failing_rows")
    )


FACTS_SCHEMA_VALIDATION_SQL = """
WITH f AS (SELECT * FROM covid_facts)
SELECT 'bad_date' AS rule, count_if(NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false))::BIGINT AS failing_rows FROM f
UNION ALL SELECT 'bad_level', count_if(NOT coalesce(aggregation_level IN (0, 1, 2, 3), false))::BIGINT FROM f
UNION ALL SELECT 'key_country', count_if(NOT coalesce(starts_with(key, country_code), false))::BIGINT FROM f
UNION ALL SELECT 'key_parts', count_if(NOT coalesce(len(string_split(key, '_')) = aggregation_level + 1, false))::BIGINT FROM f
UNION ALL SELECT 'iso_mismatch', count_if(iso_3166_1_alpha_2 IS DISTINCT FROM country_code)::BIGINT FROM f
"""


def approx_distinct_locations_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per country (1 % relative error)."""
    facts = read_facts(spark, tables_dir)
    return facts.groupBy("country_name").agg(
        F.approx_count_distinct("key", 0.01).cast("bigint").alias("approx_locations")
    )


def approx_daily_reporting_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting locations per day."""
    facts = read_facts(spark, tables_dir)
    return facts.groupBy(day_of_text(F.col("date")).alias("date")).agg(
        F.approx_count_distinct("key", 0.01).cast("bigint").alias("approx_locations")
    )


def approx_label_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentiles of the label per country (rank error 1e-4 n)."""
    facts = read_facts(spark, tables_dir).where(F.col(LABEL).isNotNull())
    q = F.percentile_approx(F.col(LABEL), [0.5, 0.9, 0.99], 10000)
    agg = facts.groupBy("country_name").agg(F.count(F.col(LABEL)).alias("n_label"), q.alias("q"))
    return agg.select(
        "country_name", "n_label", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


FACTS_NULL_PROFILE_SQL = """
WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM covid_facts),
nans AS (SELECT count_if(isnan(COLUMNS(* EXCLUDE (key, date, country_code, country_name, subregion1_code, subregion1_name,
                                                  subregion2_code, subregion2_name, locality_code, locality_name,
                                                  iso_3166_1_alpha_2, iso_3166_1_alpha_3, aggregation_level, wikidata,
                                                  datacommons))))
         FROM covid_facts),
nl AS (SELECT * FROM nulls UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))),
nn AS (SELECT * FROM nans UNPIVOT (n_nan FOR column_name IN (COLUMNS(*))))
SELECT nl.column_name, (SELECT count(*) FROM covid_facts)::BIGINT AS n_rows, nl.n_null::BIGINT AS n_null,
       coalesce(nn.n_nan, 0)::BIGINT AS n_nan
FROM nl LEFT JOIN nn USING (column_name)
"""


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """The runs of missing days between two reported days of a location: ``key, gap_start, gap_end, missing_days``.

    The inverse of padding a series. A row without values still reports its day.
    """
    days = distinct_rows(facts.select("key", "date"), cluster_by=["key"]).select("key", day_of_text(F.col("date")).alias("day"))
    before = F.lag("day").over(Window.partitionBy("key").orderBy("day"))
    gaps = days.withColumn("missing_days", F.date_diff("day", before) - 1).where("missing_days > 0")
    return gaps.select(
        "key",
        F.expr("date_sub(day, missing_days)").alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        "missing_days",
    )


def reporting_gaps_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a location's series has holes, which distort rolling sums and day-to-day forecasts."""
    return reporting_gaps(read_facts(spark, tables_dir))


REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT key, CAST(date AS DATE) AS d FROM covid_facts),
n AS (SELECT key, d, lead(d) OVER (PARTITION BY key ORDER BY d) AS next FROM d)
SELECT key, d + 1 AS gap_start, next - 1 AS gap_end, (next - d - 1)::INTEGER AS missing_days FROM n WHERE next - d > 1
"""
