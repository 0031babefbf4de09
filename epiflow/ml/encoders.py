"""Category encoders as ``pyspark.ml`` stages.

``LabelEncoder`` gives each distinct value its 0-based rank in sorted (binary,
code-point) order; null and unseen values get null. The fitted vocabulary is
model state, like ``StringIndexerModel.labels``: bounded by the number of
categories, not by the rows. Encoding is a join with the vocabulary, broadcast
when its (known) size is within the broadcast bound.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.operators.joins import DEFAULT_BROADCAST_ROWS


class _HasLabels(Params):
    labels = Param(Params._dummy(), "labels", "sorted vocabulary", typeConverter=TypeConverters.toList)
    labelType = Param(Params._dummy(), "labelType", "type of the values, as a DDL string", typeConverter=TypeConverters.toString)


class LabelEncoder(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the sorted vocabulary of a text column."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LabelEncoderModel":
        c = F.col(f"`{self.getInputCol()}`")
        dtype = dataset.select(c).schema.fields[0].dataType
        if not isinstance(dtype, (T.StringType, T.NumericType, T.BooleanType)):
            raise TypeError(f"cannot encode values of type {dtype.simpleString()}")
        distinct = dataset.select(c.alias("v")).where(F.col("v").isNotNull()).distinct()
        labels = sorted((r["v"] for r in distinct.collect()), key=_native_order)
        model = LabelEncoderModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(), labels=labels, labelType=dtype.simpleString()
        )
        return self._copyValues(model)


class LabelEncoderModel(Model, HasInputCol, HasOutputCol, _HasLabels, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        outputCol: str | None = None,
        labels: list | None = None,
        labelType: str = "string",
    ):
        super().__init__()
        self._setDefault(labelType="string")
        self._set(**self._input_kwargs)

    def getLabels(self) -> list:
        return self.getOrDefault(self.labels)

    def vocabulary(self, spark: SparkSession, value_col: str = "value", code_col: str = "code") -> DataFrame:
        """(value, code) rows of the fitted vocabulary, in the values' own type."""
        dtype = T.DataType.fromDDL(self.getOrDefault(self.labelType))
        schema = T.StructType([T.StructField(value_col, dtype), T.StructField(code_col, T.LongType())])
        return spark.createDataFrame([(v, i) for i, v in enumerate(self.getLabels())], schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        vocab = self.vocabulary(dataset.sparkSession, "__value", "__code")
        if len(self.getLabels()) <= DEFAULT_BROADCAST_ROWS:
            vocab = F.broadcast(vocab)
        key = F.col(f"`{self.getInputCol()}`")
        joined = dataset.join(vocab, key == vocab["__value"], "left")
        kept = [F.col(f"`{c}`") for c in dataset.columns if c != out]
        return joined.select(*kept, F.col("__code").alias(out)).select(
            *[F.col(f"`{c}`") for c in _ordered(dataset.columns, out)]
        )


def _native_order(v):
    """Spark's ascending order for one type: code points for text (the order of
    UTF-8 bytes), numbers by value with NaN last."""
    if isinstance(v, float) and math.isnan(v):
        return (1, 0.0)
    return (0, v)


def _ordered(columns: list[str], out: str) -> list[str]:
    return columns if out in columns else [*columns, out]


def one_hot_columns(column: str, labels: list[str]) -> list[tuple[str, str]]:
    """(value, output column name) pairs: ``<column>_<value>``, none dropped."""
    return [(v, f"{column}_{v}") for v in labels]


def one_hot_expand(df: DataFrame, column: str, labels: list[str], drop_source: bool = True) -> DataFrame:
    """One 0/1 int column per label; a null value gives all zeros."""
    src = F.col(f"`{column}`").cast("string")
    cols = [F.when(src == F.lit(v), 1).otherwise(0).alias(name) for v, name in one_hot_columns(column, labels)]
    rest = [F.col(f"`{c}`") for c in df.columns if not (drop_source and c == column)]
    return df.select(*rest, *cols)
