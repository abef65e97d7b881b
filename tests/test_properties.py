"""Laws of the KPIs on the odd table (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sourcelens.operators.kpis import source_kpis
from sourcelens.operators.model import ExportModel
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/crm_export.parquet")


@pytest.fixture(scope="module")
def kpis(raw):
    return source_kpis(ExportModel(raw).users).collect()


def test_volumes_sum_to_non_null_contacts(raw, kpis):
    model = ExportModel(raw)
    assert sum(r.acquisition_volume for r in kpis) == model.contacts.where(F.col("contact_id").isNotNull()).count()


def test_rates_are_proportions(kpis):
    for r in kpis:
        for rate in (r.engagement_rate, r.retention_rate):
            assert rate is None or 0.0 <= rate <= 1.0


def test_sorted_by_volume_then_source(kpis):
    keys = [(-r.acquisition_volume, r.utm_source) for r in kpis]
    assert keys == sorted(keys)


def test_appending_a_copy_of_a_line_changes_nothing(spark, raw, kpis):
    last = raw.agg(F.max("row_order")).first()[0]
    # a copy of an event line, placed at the end of the file
    copy = raw.where(F.col("event_id").isNotNull()).limit(1).withColumn("row_order", F.lit(last + 1))
    assert spark_rows(source_kpis(ExportModel(raw.unionByName(copy)).users)) == spark_rows(spark.createDataFrame(kpis))


def test_repartitioning_changes_nothing(raw, kpis):
    again = source_kpis(ExportModel(raw.repartition(7, "event_id")).users)
    assert spark_rows(again) == spark_rows(again.sparkSession.createDataFrame(kpis))
