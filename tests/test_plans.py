"""The report job and the published model, read back from a fresh session."""

from __future__ import annotations

import pytest

from sourcelens.operators.kpis import source_kpis
from sourcelens.operators.model import ExportModel
from sourcelens.plans.publish import MODEL_TABLES, list_model_tables, top_sources_by_volume
from sourcelens.plans.report import acquisition_report


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/crm_export.parquet")


def test_report_writes_and_reruns(spark, raw, tmp_path):
    location = str(tmp_path / "out")
    first = {r.output_name: r.row_count for r in acquisition_report(spark, raw, location).collect()}
    assert set(first) == {"per_utm_metrics", "users_table", "event_category_mix", *MODEL_TABLES}
    second = {r.output_name: r.row_count for r in acquisition_report(spark, raw, location).collect()}
    assert first == second
    metrics = spark.read.option("header", True).option("inferSchema", True).csv(f"{location}/reports/per_utm_metrics")
    assert metrics.count() == first["per_utm_metrics"]
    only_reports = acquisition_report(spark, raw, str(tmp_path / "plain"), publish=False).collect()
    assert {r.output_name for r in only_reports} == {"per_utm_metrics", "users_table", "event_category_mix"}


def test_published_model_lists_and_queries(spark, raw, tmp_path):
    location = str(tmp_path / "out")
    acquisition_report(spark, raw, location, database="test_model")
    model_location = f"{location}/model"
    assert sorted(r.table_name for r in list_model_tables(spark, model_location, "test_model").collect()) == sorted(MODEL_TABLES)
    top = top_sources_by_volume(spark, model_location).collect()
    kpis = source_kpis(ExportModel(raw).users).collect()[:5]
    assert [(r.position, r.utm_source, r.acquisition_volume) for r in top] == [
        (i + 1, k.utm_source, k.acquisition_volume) for i, k in enumerate(kpis)
    ]


def test_missing_column_fails_before_any_job(spark, raw, tmp_path):
    with pytest.raises(ValueError, match="event_hash"):
        acquisition_report(spark, raw.drop("event_hash"), str(tmp_path / "x"))
