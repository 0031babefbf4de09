"""Session-level helpers: shared storage for checkpoints, models and logs.

Jobs that write (models, run logs, stream outputs, checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``, which on a cluster
is shared storage that survives the loss of an executor. Only when the setting is
absent and Spark runs in local mode is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

CODE_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM never compiles a method with more bytes of code than this.
COMPILED_METHOD_BYTES = 8000


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables, creating a local one if unset."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster needs shared storage for checkpoints"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epiflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, not yet existing path under the shared folder, e.g. for one model."""
    return f"{shared_dir(spark)}/{kind}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for a remote URI."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path or path.startswith(("hdfs:", "s3a:", "gs:", "abfs:")):
        return None
    return path


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split its generated code for wide rows into methods that the JVM compiles.

    By default one generated method handles all columns of a row. With some 60 columns
    it is too long to be compiled, and every row is interpreted, up to ten times slower.
    A limit that the session already has is kept.
    """
    if spark.conf.get(CODE_LIMIT_CONF, None) is None:
        spark.conf.set(CODE_LIMIT_CONF, str(COMPILED_METHOD_BYTES))


def ship_library() -> None:
    """Send this package's functions to Python workers by value.

    Workers then need only NumPy, pandas and PyArrow, not an installed copy of
    the package, which keeps UDF-backed stages portable between clusters.
    """
    import epiflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(epiflow)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system layer."""
    local = local_path(path)
    if local is not None and "://" not in path:
        return os.path.exists(local)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)
