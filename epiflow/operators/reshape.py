"""Wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.columns import quoted


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str] | None = None,
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Every non-id column becomes (name, value) rows; null cells are kept.

    Runs as Spark's ``Expand`` inside one stage: no shuffle, one output row per
    input cell.
    """
    values = [c for c in df.columns if c not in id_columns] if value_columns is None else list(value_columns)
    return df.unpivot([quoted(c) for c in id_columns], [quoted(c) for c in values], var_name, value_name)


def pack_columns(df: DataFrame, names: Sequence[str], into: str) -> DataFrame:
    """Put the named columns, in that order, in one list column ``into`` where the first of them stood."""
    names = list(names)
    packed = F.array(*[quoted(c) for c in names]).alias(into)
    first = next((c for c in df.columns if c in names), None)
    return df.select(*[packed if c == first else quoted(c) for c in df.columns if c == first or c not in names])
