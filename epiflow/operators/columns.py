"""Column-level table operators: assign, drop, rename, fill, pick features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> Column:
    """A column reference safe for names with hyphens, dots or spaces."""
    return F.col(f"`{name}`")


def assign_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace one column."""
    return df.withColumn(name, expr)


def drop_columns(df: DataFrame, names: Iterable[str], *, missing_ok: bool = False) -> DataFrame:
    """Remove the listed columns; an unknown name is an error unless ``missing_ok``."""
    names = list(names)
    unknown = [n for n in names if n not in df.columns]
    if unknown and not missing_ok:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*[n for n in names if n in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    unknown = [n for n in mapping if n not in df.columns]
    if unknown:
        raise ValueError(f"cannot rename unknown columns: {unknown}")
    return df.withColumnsRenamed(dict(mapping))


def null_if_nan(c: Column) -> Column:
    """NaN becomes null. (A ``when`` on ``isnan`` stays in fast generated code.)"""
    return F.when(~F.isnan(c), c)


def zero_if_missing(c: Column, value: float = 0.0) -> Column:
    """Null and NaN become ``value`` in a floating-point column."""
    return F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given (default: every floating-point) column."""
    fp = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cols = [c for c in (columns if columns is not None else df.columns) if c in fp]
    if not cols:
        return df
    return df.withColumns({c: null_if_nan(quoted(c)) for c in cols})


def fill_nulls(df: DataFrame, value: float = 0, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace null (and NaN) in numeric columns by ``value``; text and dates are kept.

    A zero in a text or date column would only break a later encoding, so those
    keep their nulls. Same result as ``DataFrame.fillna``, in one projection.
    """
    wanted = set(df.columns if columns is None else columns)
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if f.name in wanted and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(zero_if_missing(c, float(value)).cast(f.dataType).alias(f.name))
        elif f.name in wanted and isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(value).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def feature_columns(df: DataFrame, label: str, exclude: Iterable[str] = ()) -> list[str]:
    """Every column but the label (and the excluded id columns), in table order."""
    skip = set(exclude) | {label}
    return [c for c in df.columns if c not in skip]


def select_features_label(
    df: DataFrame, label: str, exclude: Iterable[str] = (), features_col: str = "features"
) -> DataFrame:
    """One array<double> ``features`` column beside ``label``; extra id columns kept."""
    excluded = list(exclude)
    feats = feature_columns(df, label, excluded)
    return df.select(
        *[quoted(c) for c in excluded],
        F.array(*[quoted(c).cast("double") for c in feats]).alias(features_col),
        quoted(label).cast("double").alias(label),
    )
