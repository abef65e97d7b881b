"""Salting hot keys gives exactly the results of the plain plan."""

from __future__ import annotations

from pyspark.sql import functions as F

from sourcelens.operators.kpis import category_shares, source_kpis
from sourcelens.operators.model import ExportModel
from sourcelens.operators.skew import SALT, HotKeys, find_hot_keys, salted_left_join
from tests.compare import normalize, spark_rows


def test_find_hot_keys_bounds(spark):
    # one key holds half the rows
    rows = [("hot", i) for i in range(500)] + [(f"k{i}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    hot = find_hot_keys(df, "k", rows_per_split=100)
    assert hot.splits == {"hot": 5}
    assert not find_hot_keys(df, "k", rows_per_split=1000)


def test_any_number_of_hot_keys_is_split(spark):
    df = spark.range(20_000).selectExpr("CAST(id % 5000 AS STRING) AS k", "id AS v")
    hot = find_hot_keys(df, "k", rows_per_split=2)
    assert len(hot.splits) == 5000 and set(hot.splits.values()) == {2}
    names = df.select("k").distinct().withColumn("name", F.concat(F.lit("n"), "k"))
    joined = salted_left_join(df, names, "k", hot, F.col("v"))
    assert joined.count() == 20_000 and joined.where("name = 'n' || k").count() == 20_000
    assert hot.salted(df, "k", F.col("v")).select("k", SALT).distinct().count() > 8000


def test_buckets_of_the_largest_key_stay_small(spark):
    hot = find_hot_keys(spark.range(30_000).selectExpr("'hot' AS k"), "k", rows_per_split=5)
    assert hot.splits == {"hot": 6000}


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([("a", i) for i in range(300)] + [("b", 1), ("c", 2)], "k string, v long")
    right = spark.createDataFrame([("a", "A"), ("b", "B")], "k string, name string")
    plain = left.join(right, "k", "left")
    salted = salted_left_join(left, right, "k", HotKeys({"a": 7}), F.col("v"))
    assert spark_rows(salted.select("k", "v", "name")) == spark_rows(plain.select("k", "v", "name"))


def test_model_with_salting_matches(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_export.parquet")
    plain = ExportModel(raw)
    salted = ExportModel(raw, rows_per_split=500)
    assert salted.hot_contacts, "the monitoring contact should be hot at this threshold"
    assert "1000" in salted.hot_contacts.splits
    assert spark_rows(salted.users) == spark_rows(plain.users)
    assert spark_rows(source_kpis(salted.users)) == spark_rows(source_kpis(plain.users))
    assert spark_rows(category_shares(salted)) == spark_rows(category_shares(plain))
    assert normalize(salted.flagged.drop("row_order").collect()) == normalize(plain.flagged.drop("row_order").collect())


def test_no_python_or_cartesian_in_core_plan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_export.parquet")
    plan = source_kpis(ExportModel(raw).users)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_users_scan_the_export_once_per_table(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_export.parquet")
    plan = ExportModel(raw).users._jdf.queryExecution().executedPlan().toString()
    # contacts, sources and events each read their own columns once
    assert plan.count("FileScan parquet") == 3
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
