"""Building blocks: columns, splits, hashing, metrics, encoders, scaler, CSV reading."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.functions.hashing import seeded_hash32
from epiflow.functions.text import fold_name, fold_name_py
from epiflow.ml.encoders import LabelEncoder, one_hot_expand
from epiflow.operators import dedupe
from epiflow.operators.aggregates import r_squared, sum_squared_deviations
from epiflow.operators.columns import drop_columns, fill_nulls
from epiflow.operators.ordering import head_n, sample_n
from epiflow.operators.reshape import melt
from epiflow.operators.splits import exact_split, hash_split, exact_test_rows
from epiflow.operators.timeseries import resample_last, resample_pad
from epiflow.sources.tables import read_facts


def test_drop_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        drop_columns(df, ["c"])
    assert drop_columns(df, ["a"]).columns == ["b"]


def test_fill_nulls_keeps_text_and_fills_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a double, b double, c string")
    row = fill_nulls(df, 0).first()
    assert (row["a"], row["b"], row["c"]) == (0.0, 0.0, None)


def test_melt_keeps_null_cells(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "id int, x double, y double")
    assert melt(df, ["id"], None, "k", "v").count() == 2


def test_seeded_hash_matches_the_shared_definition(spark):
    row = spark.range(1).select(seeded_hash32(F.lit("7"), 42).alias("h")).first()
    assert row["h"] == 1409445407


def test_hash_and_exact_split_sizes(spark):
    ids = spark.range(10000).select(F.col("id").cast("string").alias("id"))
    hashed = ids.withColumn("h", seeded_hash32(F.col("id"), 42))
    assert hash_split(hashed, "h", 0.33).where("is_test").count() == 3210
    flagged, n, k = exact_split(hashed.repartition(7), "h", ["id"], 0.33)
    assert (n, k) == (10000, 3300)
    assert flagged.where("is_test").count() == 3300
    again, _, _ = exact_split(hashed.repartition(3), "h", ["id"], 0.33)
    assert sorted(r.id for r in flagged.where("is_test").collect()) == sorted(
        r.id for r in again.where("is_test").collect()
    )


def test_exact_split_count_rule():
    assert exact_test_rows(10, 0.33) == 4
    assert exact_test_rows(100, 0.33) == 33
    assert exact_test_rows(1, 0.33) == 1


def test_r_squared_and_constant_label(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5), (4.0, 5.0)], "y double, p double")
    r2 = df.agg(r_squared(F.col("y"), F.col("p"))).first()[0]
    assert r2 == pytest.approx(0.7)
    flat = spark.createDataFrame([(1.0, 1.5), (1.0, 2.0)], "y double, p double")
    assert flat.agg(r_squared(F.col("y"), F.col("p"))).first()[0] is None


def test_sum_squared_deviations(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    assert df.agg(sum_squared_deviations(F.col("x"))).first()[0] == pytest.approx(2.0)
    one = spark.createDataFrame([(5.0,)], "x double")
    assert one.agg(sum_squared_deviations(F.col("x"))).first()[0] == 0.0


def test_label_encoder_ranks_in_native_type(spark):
    nums = spark.createDataFrame([(2,), (10,), (1,), (None,)], "v int")
    model = LabelEncoder(inputCol="v", outputCol="code").fit(nums)
    got = {r["v"]: r["code"] for r in model.transform(nums).collect()}
    assert got == {2: 1, 10: 2, 1: 0, None: None}
    names = spark.createDataFrame([("b",), ("a",), ("É",), ("e",)], "v string")
    codes = LabelEncoder(inputCol="v", outputCol="c").fit(names).getLabels()
    assert codes == ["a", "b", "e", "É"]


def test_one_hot_keeps_every_category_and_null_is_zero(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    out = one_hot_expand(df, "c", ["x", "y"]).collect()
    assert [tuple(r) for r in out] == [(1, 0), (0, 1), (0, 0)]


def test_fold_name_matches_survey_spelling(spark):
    names = ["Ísafold", "Łuvania", "Côte Verdane", "Cyrene Isles"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(fold_name(F.col("n"))).collect()]
    assert got == ["isafold", "luvania", "cote_verdane", "cyrene_isles"]
    assert [fold_name_py(n) for n in names] == got


def test_pad_is_keyed_by_series(spark):
    df = spark.createDataFrame(
        [("a", "2020-01-01", 1.0), ("a", "2020-01-03", None), ("b", "2020-01-02", 5.0)], "k string, d string, v double"
    ).withColumn("d", F.to_date("d"))
    got = sorted((r.k, str(r.d), r.v) for r in resample_pad(df, ["k"], "d").collect())
    assert got == [("a", "2020-01-01", 1.0), ("a", "2020-01-02", 1.0), ("a", "2020-01-03", None), ("b", "2020-01-02", 5.0)]


def test_resample_last_takes_latest_non_null(spark):
    df = spark.createDataFrame(
        [("2020-01-01", 1, 3.0), ("2020-01-01", 2, None), ("2020-01-03", 1, 4.0)], "d string, t int, v double"
    ).withColumn("d", F.to_date("d"))
    got = sorted((str(r.d), r.v) for r in resample_last(df, "d", "t", ["v"]).collect())
    assert got == [("2020-01-01", 3.0), ("2020-01-02", None), ("2020-01-03", 4.0)]


def test_head_and_sample_are_bounded_and_repeatable(spark):
    df = spark.range(100).withColumn("s", F.col("id").cast("string"))
    top = head_n(df, [F.col("id").desc()], 3).collect()
    assert [(r.position, r.id) for r in top] == [(1, 99), (2, 98), (3, 97)]
    a = sorted(r.id for r in sample_n(df.repartition(4), 5, seed=7).collect())
    b = sorted(r.id for r in sample_n(df.repartition(2), 5, seed=7).collect())
    assert len(a) == 5 and a == b
    assert sample_n(df.limit(3), 5).count() == 3


def test_apply_elementwise_formats_like_the_builtin(spark):
    import datetime as dt

    from epiflow.functions.dates import format_date
    from epiflow.functions.udf import apply_elementwise

    df = spark.createDataFrame([(dt.date(2021, 3, 4),), (None,)], "d date")
    got = df.select(
        apply_elementwise(F.col("d"), lambda v: v.strftime("%Y%m%d"), T.StringType()).alias("py"),
        format_date(F.col("d")).alias("jvm"),
    ).collect()
    assert [(r.py, r.jvm) for r in got] == [("20210304", "20210304"), (None, None)]


def test_small_table_operators(spark):
    from pyspark import StorageLevel

    from epiflow.operators.aggregates import global_sum_mean, row_count
    from epiflow.operators.columns import assign_column, rename_columns, select_features_label
    from epiflow.operators.joins import align_columns
    from epiflow.operators.layout import partition_by_time, persist_table, repartition_scaled

    df = spark.createDataFrame([(1, 2.0, "x"), (2, None, "y"), (3, 4.0, "x")], "id int, v double, g string")
    assert row_count(df).first()["n_rows"] == 3
    stats = {r.g: (r.n, r.sum, r.mean) for r in global_sum_mean(df, "v", ["g"]).collect()}
    assert stats == {"x": (2, 6.0, 3.0), "y": (0, None, None)}
    assert rename_columns(df, {"v": "value"}).columns == ["id", "value", "g"]
    with pytest.raises(ValueError):
        rename_columns(df, {"nope": "x"})
    assert assign_column(df, "w", F.col("id") * 2).first()["w"] == 2
    feats = select_features_label(df.withColumn("w", F.col("id") * 10), "v", exclude=["g"]).first()
    assert feats["features"] == [1.0, 10.0] and feats["g"] == "x" and feats["v"] == 2.0
    other = spark.createDataFrame([(1, "a"), (4, "b")], "id int, t string")
    assert align_columns(df, other, ["id"]).count() == 4
    ranged = partition_by_time(df, "id", 2)
    assert ranged.rdd.getNumPartitions() == 2
    assert [r.id for r in ranged.collect()] == [1, 2, 3]
    assert repartition_scaled(df.repartition(2), 2.0).rdd.getNumPartitions() == 4
    kept = persist_table(df)
    assert kept.storageLevel == StorageLevel.MEMORY_AND_DISK
    kept.unpersist()


def test_time_parsing_rules(spark):
    from epiflow.functions.dates import parse_day_or_timestamp, parse_timestamp, truncate_to_day

    df = spark.createDataFrame([("2020-03-02 23:59:59",), ("2020-03-02",)], "t string")
    rows = df.select(parse_day_or_timestamp(F.col("t")).alias("ts")).collect()
    assert [str(r.ts) for r in rows] == ["2020-03-02 23:59:59", "2020-03-02 00:00:00"]
    day = df.limit(1).select(truncate_to_day(parse_timestamp(F.col("t"))).alias("d")).first()["d"]
    assert str(day) == "2020-03-02"
    with pytest.raises(Exception):
        df.select(parse_timestamp(F.col("t"))).collect()


def test_sort_puts_nulls_last(spark):
    from epiflow.operators.ordering import sort_by

    df = spark.createDataFrame([(None,), (2,), (1,)], "v int")
    assert [r.v for r in sort_by(df, ["v"]).collect()] == [1, 2, None]


def test_more_rows_are_cleared_of_copies_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "VALUES_PER_PARTITION", 100)
    rows = spark.range(2000).selectExpr("id div 2 AS key", "1 AS date")
    once = dedupe.distinct_rows(rows, cluster_by=["key"])
    assert once.count() == 1000
    assert once.rdd.getNumPartitions() == 40


def test_facts_are_read_with_code_that_the_jvm_compiles(spark, small_dir):
    """Too long a generated method is interpreted; a limit of the session's own stays."""
    limit = "spark.sql.codegen.hugeMethodLimit"
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set(limit, "20000")
    for session, expected in ((plain, "8000"), (own, "20000")):
        read_facts(session, small_dir)
        assert session.conf.get(limit) == expected
