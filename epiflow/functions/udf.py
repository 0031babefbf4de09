"""Applying a plain Python function to every value of a column.

This is the slow path: prefer built-in functions (for example
``functions.dates.format_date`` instead of formatting dates in Python). When a
Python function is unavoidable it runs as a pandas UDF, so values travel to the
Python worker in Arrow batches rather than one row at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_elementwise(c: Column, fn: Callable[[Any], Any], return_type: T.DataType) -> Column:
    """``fn`` applied to each non-null value of ``c``; null stays null."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v))

    return apply(c)
