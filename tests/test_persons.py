"""Reports over contacts that belong to one person, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sourcelens.operators import identity
from sourcelens.operators.model import ExportModel
from tests.compare import assert_same, normalize, spark_rows
from tests.fixtures import RAW_SCHEMA

# Made up for the test: (contact, signup, title, value, event, event time). Contacts 1, 2 and 3 hang together
# by events 101 and 102; 5 and 6 share only a company, written differently; 4 and 7 are alone.
LINES = [
    ("1", "2024-01-10 00:00:00", "utm_source", "News", "101", "2024-01-11 08:00:00"),
    ("2", "2024-01-05 00:00:00", "country", "FR", "101", "2024-01-11 08:00:00"),
    ("2", "2024-01-05 00:00:00", "country", "FR", "102", "2024-01-12 08:00:00"),
    ("3", "2024-01-20 00:00:00", "utm_source", "ads", "102", "2024-01-12 08:00:00"),
    ("4", "2024-01-10 00:00:00", "utm_source", "ads", "401", "2024-01-01 08:00:00"),
    ("5", "2024-01-10 00:00:00", "company", "Acme", "", ""),
    ("6", "2024-01-10 00:00:00", "company", "ACME", "", ""),
    ("6", "2024-01-10 00:00:00", "utm_source", "mail", "", ""),
    ("7", "2024-01-10 00:00:00", "country", "DE", "", ""),
    ("", "2024-01-10 00:00:00", "utm_source", "ads", "401", "2024-01-01 08:00:00"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, contact, signup, signup, title, value, event, "Education" if event else "", at, f"h{event}", 20240107, dt.datetime(2024, 1, 7))
        for i, (contact, signup, title, value, event, at) in enumerate(LINES)
    ]
    return ExportModel(spark.createDataFrame(rows, RAW_SCHEMA))


def test_clusters_join_contacts_by_events_only(model):
    got = spark_rows(identity.contact_identity_clusters(model))
    assert_same(got, normalize([("1", "1", 3), ("2", "1", 3), ("3", "1", 3)]))


def test_kpis_count_persons(model):
    """Contact 3 signed up after its event and contact 1 has one active day; their person is engaged and retained."""
    expected = [
        ("news", 1, 1, 1, 2.0, 1.0, 1.0),
        ("ads", 1, 0, 0, 1.0, 0.0, 0.0),
        ("mail", 1, 0, 0, 0.0, 0.0, 0.0),
        ("unknown", 2, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert_same(spark_rows(identity.resolved_source_kpis(model)), normalize(expected))


def test_unknown_sources_come_from_linked_contacts(model):
    """Contact 2 has a tie between two sources, which the first by name wins; contact 7 has nobody to learn from."""
    got = spark_rows(identity.unknown_source_propagation(model))
    assert_same(got, normalize([("2", "ads", 1, 3), ("5", "mail", 1, 2)]))
