"""Model rules on a hand-made export with every edge case."""

from __future__ import annotations

import datetime as dt

import pytest

from sourcelens.operators.kpis import category_shares, source_kpis
from sourcelens.operators.model import ExportModel
from tests.fixtures import edge_export


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def model(spark):
    return ExportModel(edge_export(spark))


def test_table_sizes(model):
    assert model.contacts.count() == 7
    assert model.utm.count() == 5
    assert model.events.count() == 9
    flagged = model.flagged
    assert flagged.count() == 9
    assert flagged.where("is_after_acq").count() == 5


def test_users(model):
    got = {r["contact_id"]: tuple(r)[1:] for r in model.users.collect()}
    expected = {
        "1": (ts("2024-01-10 12:00:00"), ts("2024-02-01 00:00:00"), "newsletter", 2, 3, ts("2024-01-10 12:00:00"), 2, True, True),
        "2": (ts("2024-01-10 12:00:00"), ts("2100-01-01 00:00:00"), "newsletter", 2, 0, ts("2024-01-01 23:59:59"), 2, False, True),
        "3": (ts("2024-01-10 12:00:00"), None, "newsletter", 0, 0, None, 0, False, False),
        "4": (None, ts("2000-01-01 00:00:00"), "unknown", 1, 0, ts("2024-01-15 08:00:00"), 1, False, False),
        "5": (ts("2024-01-10 12:00:00"), None, "unknown", 2, 1, ts("2024-01-12 08:00:00"), 1, True, False),
        None: (ts("2024-01-10 12:00:00"), None, "unknown", 0, 0, None, 0, False, False),
        "6": (ts("2024-01-10 12:00:00"), None, "na", 0, 0, None, 0, False, False),
    }
    assert got == expected


def test_metrics(model):
    got = [tuple(r) for r in source_kpis(model.users).collect()]
    assert got == [
        ("newsletter", 3, 1, 2, 4 / 3, 0.333, 0.667),
        ("unknown", 2, 1, 0, 1.0, 0.5, 0.0),
        ("na", 1, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_category_mix(model):
    got = [tuple(r) for r in category_shares(model).collect()]
    assert got == [
        ("newsletter", "Certified", 1, 3, 0.333),
        ("newsletter", "Education", 2, 3, 0.667),
        ("unknown", "Certified", 1, 1, 1.0),
    ]


def test_same_result_after_repartitioning(spark, model):
    shuffled = ExportModel(edge_export(spark).repartition(5))
    assert sorted(map(tuple, shuffled.users.collect()), key=str) == sorted(map(tuple, model.users.collect()), key=str)
