"""Retention curves, comebacks, source scores, costs and attribution gaps on small made-up exports."""

from __future__ import annotations

import datetime as dt

import pytest

from sourcelens.operators import reports as R
from sourcelens.operators.model import ExportModel
from sourcelens.operators.spending import acquisition_cost_report, attribution_gap_audit, attribution_gap_summary
from tests.fixtures import RAW_SCHEMA, edge_export


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def returning(spark):
    """Two users of one source who signed up on Monday 2024-01-01; exported up to Sunday 2024-02-11."""
    days = {"a": ["01-01", "01-03", "02-03", "02-04"], "b": ["01-01", "01-31"], "c": []}
    lines = [
        (contact, "2024-01-01 08:00:00", None, "utm_source", "ads", event and f"{contact}{event}", "Education", event and f"2024-{event} 09:00:00", None)
        for contact, events in days.items()
        for event in (events or [None])
    ]
    lines.append(lines[2])  # a repeated line changes nothing
    made = [(i, *line, 20240211, dt.datetime(2024, 2, 11, 1)) for i, line in enumerate(lines)]
    return ExportModel(spark.createDataFrame(made, RAW_SCHEMA))


def test_retention_curve_has_every_full_week(returning):
    got = R.cohort_retention_rates(returning).orderBy("weeks_since").collect()
    assert [r["weeks_since"] for r in got] == [0, 1, 2, 3, 4, 5]
    assert [r["retention_rate"] for r in got] == [0.667, 0.0, 0.0, 0.0, 0.667, 0.0]
    assert {(r["cohort_week"], r["cohort_size"]) for r in got} == {(dt.date(2024, 1, 1), 3)}


def test_comeback_needs_thirty_whole_days_of_silence(returning):
    # a: 3 January to 3 February are 31 days; b: 1 to 31 January are only 30
    assert rows(R.reactivated_users_by_source(returning)) == [("ads", 2, 1, 1)]


def test_source_score(returning):
    (row,) = R.source_quality_score(returning).collect()
    assert tuple(row)[:7] == (1, "ads", 3, 2, 2, 1, 5 / 9)
    assert 0 < row["score_lower"] < 5 / 9 < row["score_upper"] < 1


def test_source_score_ranks_and_bounds(spark):
    got = R.source_quality_score(ExportModel(edge_export(spark))).collect()
    assert [(r["rank"], r["utm_source"]) for r in got] == [(1, "newsletter"), (2, "unknown"), (3, "na")]
    assert got[2]["score"] == 0 and got[2]["score_lower"] == 0


def test_costs_keep_every_booking_and_user(spark):
    spend = spark.createDataFrame(
        [
            (1, " NewsLetter ", dt.datetime(2024, 1, 31, 23), 900),
            (2, "newsletter", dt.datetime(2024, 1, 1), -300),
            (3, "newsletter", None, 50),
            (4, "None", dt.datetime(2024, 1, 5), None),
            (5, "billboard", dt.datetime(2024, 3, 5), 70),
        ],
        "spend_id long, utm_source string, booked_at timestamp_ntz, amount_cents long",
    )
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert rows(acquisition_cost_report(ExportModel(edge_export(spark)), spend)) == sorted(
        [
            ("newsletter", january, 600, 3, 1, 2, 200.0, 600.0, 300.0),
            ("newsletter", None, 50, 0, 0, 0, None, None, None),
            ("unknown", january, 0, 1, 1, 0, 0.0, 0.0, None),
            ("unknown", None, 0, 1, 0, 0, 0.0, None, None),
            ("billboard", march, 70, 0, 0, 0, None, None, None),
            ("na", january, 0, 1, 0, 0, 0.0, None, None),
        ],
        key=str,
    )


def test_attribution_gaps(spark):
    fields = [("1", "UTM-Source", "Ads"), ("1", "utm source", "mail"), ("2", "utm_source", "Unknown"), ("3", "utm_source", ""), ("4", "country", "FR"), ("5", "utm_source", "ads")]
    made = [(i, c, None, None, title, value, None, None, None, None, 1, dt.datetime(2024, 1, 7)) for i, (c, title, value) in enumerate(fields)]
    audit = attribution_gap_audit(ExportModel(spark.createDataFrame(made, RAW_SCHEMA)))
    assert rows(audit) == [
        ("1", "recoverable", "ads", False, False),
        ("2", "named_unknown", None, False, False),
        ("3", "empty_value", None, False, False),
        ("4", "no_tracking", None, False, False),
    ]
    assert rows(attribution_gap_summary(audit))[0] == ("empty_value", 1, 0, 0)
