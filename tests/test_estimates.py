"""Approximate, sampled and learned outputs meet their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sourcelens.functions import clean_text_value
from sourcelens.operators import approx as A
from sourcelens.operators import learning as L
from sourcelens.operators.kpis import source_kpis
from sourcelens.operators.model import ExportModel
from sourcelens.operators.reports import engagement_hours, time_to_first_engagement


@pytest.fixture(scope="module")
def model(spark, sf001):
    return ExportModel(spark.read.parquet(f"{sf001}/crm_export.parquet"))


def test_approx_contacts_within_five_percent(model):
    exact = {r.utm_source: r.acquisition_volume for r in source_kpis(model.users).collect()}
    approx = {r.utm_source: r.approx_contacts for r in A.approx_contacts_per_source(model).collect()}
    assert set(approx) == set(exact)
    for source, volume in exact.items():
        assert abs(approx[source] - volume) <= max(0.05 * volume, 1)


def test_distinct_field_values_within_six_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_export.parquet")
    lines = raw.select(clean_text_value("field_title").alias("title"), clean_text_value("field_value").alias("value"))
    exact = {r.title: r.n for r in lines.where("title IS NOT NULL").groupBy("title").agg(F.count_distinct("value").alias("n")).collect()}
    approx = {r.field_title: r.approx_values for r in A.approx_distinct_field_values(raw).collect()}
    assert set(approx) == set(exact)
    for title, n in exact.items():
        assert abs(approx[title] - n) <= max(0.06 * n, 1)


def test_segments_hold_every_user_once(model):
    users = model.known_users.groupBy("utm_source").agg(F.count("*").alias("n"), F.sum("total_events").alias("events")).collect()
    rows = L.engagement_segments(model).collect()
    for u in users:
        own = [r for r in rows if r.utm_source == u.utm_source]
        assert sum(r.users for r in own) == u.n
        assert sum(r.share for r in own) == pytest.approx(1)
    # the segments' means, weighted by their users, give back all events
    assert sum(r.users * r.segment_mean_events for r in rows) == pytest.approx(sum(u.events for u in users))
    means = {r.segment: r.segment_mean_events for r in rows}
    assert len(means) == L.SEGMENTS and len(set(means.values())) > 1


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(0.01 * n, 1)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def test_activity_quantiles_rank_error(model):
    values = {}
    for r in model.known_users.select("utm_source", "total_events").collect():
        values.setdefault(r.utm_source, []).append(r.total_events)
    for r in A.approx_activity_quantiles(model).collect():
        assert _rank_ok(values[r.utm_source], r.quantile, r.total_events_at)


def test_time_to_engage_quantiles_and_exact_median(model):
    hours = {}
    for r in engagement_hours(model).collect():
        hours.setdefault(r.utm_source, []).append(r.hours)
    for r in A.approx_time_to_engage_quantiles(model).collect():
        assert _rank_ok(hours[r.utm_source], r.quantile, r.hours_at)
    for r in time_to_first_engagement(model).collect():
        values = sorted(hours[r.utm_source])
        assert r.median_hours == values[math.ceil(len(values) / 2) - 1]
        assert r.engaged_users == len(values)


def test_sampled_kpis_independent_per_contact(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_export.parquet")
    sampled = A.contact_sample(raw, 0.3)
    kept = ExportModel(sampled).known_users
    full = ExportModel(raw).known_users
    # a sampled user's row is exactly its row in the full model
    assert kept.exceptAll(full).count() == 0
    share = kept.count() / full.count()
    assert 0.25 < share < 0.35


def test_retention_propensity_auc(model):
    result = L.retention_propensity(model)
    assert result.metrics["heldout_auc"] >= 0.65
    scores = result.rows.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= scores[0] <= scores[1] <= 1.0


def test_source_classifier_beats_majority(model):
    result = L.unknown_source_classifier(model)
    assert result.metrics["heldout_accuracy"] >= result.metrics["baseline_accuracy"]
    training_sources = {r.utm_source for r in model.known_users.where("utm_source <> 'unknown'").select("utm_source").distinct().collect()}
    predicted = result.rows.collect()
    assert predicted and all(r.predicted_source in training_sources and 0 <= r.confidence <= 1 for r in predicted)


def test_source_lines_tell_the_classifier_nothing(spark, sf001):
    """Made-up changes: lines that state a source get other events, times and categories."""
    raw = spark.read.parquet(f"{sf001}/crm_export.parquet")
    states_source = F.coalesce(F.lower("field_title").like("%utm%"), F.lit(False))
    changes = {"event_id": F.concat(F.lit("x"), F.col("row_order")), "event_created_at": F.lit("2031-05-06 07:08:09"), "event_category": F.lit("Meetings")}
    changed = raw.withColumns({c: F.when(states_source, v).otherwise(F.col(c)) for c, v in changes.items()})
    before, after = (L.profile_features(ExportModel(t)) for t in (raw, changed))
    assert changed.exceptAll(raw).count() > 0
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))
