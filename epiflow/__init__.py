"""epiflow: epidemic facts, mask-wearing survey and neural regression on Spark.

The library turns a wide, irregular survey into daily series, joins it onto large
daily fact tables, encodes, splits and scales features, trains a multilayer
perceptron across the cluster, and saves, reloads and scores the fitted models.
Every step is an ordinary DataFrame function or a ``pyspark.ml`` stage.

Subpackages:

- ``sources``: readers for Parquet tables and delimited text files.
- ``functions``: column expressions (dates, name folding, hashing, CSV lines).
- ``operators``: DataFrame-to-DataFrame building blocks (reshape, resample,
  joins, encoding, splits, metrics, layout).
- ``ml``: scaler, encoders, the distributed regressor and the run log.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and rollups.
"""

__version__ = "0.1.0"
