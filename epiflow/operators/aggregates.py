"""Aggregations: daily maxima, counts, sums, means and squared deviations.

All are single passes with map-side partial aggregation, so a group as hot as a
third of the table is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.operators.columns import quoted


def daily_max(df: DataFrame, day: str, columns: Iterable[str]) -> DataFrame:
    """One row per day with each column's maximum non-null value (else null).

    NaN must already be null: Spark orders NaN above every number.
    """
    return df.groupBy(day).agg(*[F.max(quoted(c)).alias(c) for c in columns])


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def global_sum_mean(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count of non-null values, their sum and mean, optionally per group."""
    c = quoted(column)
    aggs = [F.count(c).alias("n"), F.sum(c).alias("sum"), F.avg(c).alias("mean")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def sum_squared_deviations(c: Column) -> Column:
    """Sum of (x - mean(x))^2 over non-null x in one pass: var_pop * count.

    0 for a single value, null when there is none.
    """
    return F.when(F.count(c) > 0, F.var_pop(c) * F.count(c))


def r_squared(label: Column, prediction: Column) -> Column:
    """Coefficient of determination 1 - SSres/SStot about the mean label.

    Null when SStot is 0 (constant label) or there are no rows.
    """
    ss_res = F.sum(F.pow(label - prediction, 2))
    ss_tot = sum_squared_deviations(label)
    return F.lit(1.0) - F.try_divide(ss_res, F.when(ss_tot != 0, ss_tot))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation; null for fewer than two rows or a constant column."""
    spread = F.sqrt(F.var_pop(x) * F.var_pop(y))
    r = F.try_divide(F.covar_pop(x, y), F.when(spread > 0, spread))
    return F.when(F.count(F.lit(1)) >= 2, r)
