"""Incremental store, batch merges, backfills and cutoff snapshots against full recomputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS, prepare_export
from sourcelens.operators.kpis import source_kpis
from sourcelens.operators.model import ExportModel, contact_table
from sourcelens.operators.reports import source_kpis_as_of
from sourcelens.plans.batches import (
    incremental_acquisition_refresh,
    merge_contacts_batch,
    reprocess_batches,
    weekly_kpi_snapshots,
)
from sourcelens.plans.store import ModelStore
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/crm_export.parquet")


@pytest.fixture(scope="module")
def batch_ids(raw):
    return sorted(r[0] for r in raw.select("export_batch").distinct().collect())


def test_store_resumes_and_is_idempotent(spark, raw, batch_ids, tmp_path):
    location = str(tmp_path / "store")
    lines = prepare_export(raw)
    first = ModelStore(spark, location)
    for b in batch_ids[:5]:
        first.merge(lines.where(F.col("export_batch") == b), b)
    # a new store object stands for a restarted job: it reads the commit log
    resumed = incremental_acquisition_refresh(spark, raw, batch_ids, location)
    assert spark_rows(resumed) == spark_rows(source_kpis(ExportModel(raw).users))
    again = ModelStore(spark, location)
    assert spark_rows(again.users()) == spark_rows(ExportModel(raw).users)
    sixth = raw.where(F.col("export_batch") <= batch_ids[5])
    assert spark_rows(again.source_kpis(batch_ids[5])) == spark_rows(source_kpis(ExportModel(sixth).users))
    before = again.commits().count()
    again.merge(lines.where(F.col("export_batch") == batch_ids[0]), batch_ids[0])
    assert ModelStore(spark, location).commits().count() == before


def test_a_refresh_reads_the_export_once_for_all_batches(spark, tmp_path, monkeypatch):
    columns = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    rows = [(i, *["x"] * len(RAW_TEXT_COLUMNS), i % 3) for i in range(9)]
    spark.createDataFrame(rows, f"row_order long, {columns}, export_batch long").write.parquet(str(tmp_path / "export"))
    export = spark.read.parquet(str(tmp_path / "export"))
    merged, merge = [], ModelStore.merge

    def spied(store, lines, commit_id):
        merged.append((commit_id, sorted(r.row_order for r in lines.collect()), set(lines.inputFiles())))
        merge(store, lines, commit_id)

    monkeypatch.setattr(ModelStore, "merge", spied)
    for _ in range(2):  # the second run finds all batches committed
        incremental_acquisition_refresh(spark, export, [0, 1, 2, 3], str(tmp_path / "store"))
    assert [m[:2] for m in merged] == [(0, [0, 3, 6]), (1, [1, 4, 7]), (2, [2, 5, 8]), (3, [])]
    assert not any(files & set(export.inputFiles()) for _, _, files in merged)


def test_commits_in_any_order_with_runs_and_stops(spark, raw, batch_ids, tmp_path, monkeypatch):
    lines, parts = prepare_export(raw), 9
    part = F.pmod(F.xxhash64("row_order"), F.lit(parts))  # every contact has lines in several commits

    def stop(*_):
        raise KeyboardInterrupt

    for i in range(parts):
        store = ModelStore(spark, str(tmp_path), commits_per_run=4)
        if i in (2, 6):
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(ModelStore, "_append", stop)
                store.merge(lines.where(part == (i * 4 + 3) % parts), i)
        store.merge(lines.where(part == (i * 4 + 3) % parts), i)
    model = ExportModel(raw)
    assert spark_rows(store.source_kpis()) == spark_rows(source_kpis(model.users))
    assert spark_rows(store.users()) == spark_rows(model.users)
    assert spark_rows(store.contacts()) == spark_rows(model.contacts)
    assert store.commits().count() == parts and len(store._folders()) == 3  # two runs of four, and one commit


def test_merge_contacts_batch(spark, raw, batch_ids, tmp_path):
    b = batch_ids[len(batch_ids) // 2]
    got = merge_contacts_batch(spark, raw, b, str(tmp_path / "contacts"))
    want = contact_table(prepare_export(raw).where(F.col("export_batch") <= b))
    assert spark_rows(got) == spark_rows(want)


def test_reprocess_batches_replaces_only_its_range(spark, raw, batch_ids, tmp_path):
    location = str(tmp_path / "events")
    first, last = batch_ids[2], batch_ids[4]
    once = spark_rows(reprocess_batches(spark, raw, first, last, location))
    twice = spark_rows(reprocess_batches(spark, raw, first, last, location))
    assert once == twice
    stored = spark.read.parquet(f"{location}/events")
    assert stored.count() == ExportModel(raw).events.count()


def test_snapshots_equal_as_of_kpis(spark, raw, data_root):
    batches = spark.read.parquet(f"{data_root}/sf0.001/export_batches.parquet")
    snaps = weekly_kpi_snapshots(raw, batches)
    for row in batches.where("status = 'delivered'").orderBy("cutoff_at").collect()[::9]:
        want = source_kpis_as_of(raw, str(row.cutoff_at)).select(
            "utm_source", "acquisition_volume", "engaged_users", "retention_users"
        )
        got = snaps.where(F.col("batch_id") == row.batch_id).drop("batch_id")
        assert spark_rows(got) == spark_rows(want)


def test_reprocessing_empties_batches_without_events(spark, raw, batch_ids, tmp_path):
    location, batch = str(tmp_path / "events"), batch_ids[3]
    reprocess_batches(spark, raw, batch, batch, location)
    without = raw.withColumn("event_id", F.when(F.col("export_batch") != batch, F.col("event_id")))
    assert spark_rows(reprocess_batches(spark, without, batch, batch, location)) == [(batch, 0, 0)]
    assert spark.read.parquet(f"{location}/events").count() == ExportModel(without).events.count()


def test_snapshots_do_not_depend_on_the_session_zone(spark, raw, data_root):
    batches = spark.read.parquet(f"{data_root}/sf0.001/export_batches.parquet")
    here = spark_rows(weekly_kpi_snapshots(raw, batches))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark_rows(weekly_kpi_snapshots(raw, batches)) == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
