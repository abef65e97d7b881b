"""Held-out figures are stored beside the rows they describe; small sources are predicted, too."""

from __future__ import annotations

from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS
from sourcelens.operators.learning import LearnedResult, unknown_source_classifier
from sourcelens.operators.model import ExportModel
from sourcelens.queries import _learned_tables


def test_figures_are_written(spark, tmp_path):
    rows = spark.createDataFrame([("1", 0.5)], "contact_id string, score double")
    got = _learned_tables(LearnedResult(rows, {"heldout_auc": 0.75}), str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("1", 0.5)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/metrics").collect()] == [("heldout_auc", 0.75)]


def test_sources_that_share_a_class_are_told_apart(spark):
    """Made-up users, whose country tells their source."""
    lines, countries = [], {"large": "A", "small": "B", "smaller": "C"}
    for (source, country), users in zip(countries.items(), (60, 30, 20)):
        for i in range(users + 3):  # the last three name no source
            contact = dict.fromkeys(RAW_TEXT_COLUMNS) | {"contact_id": f"{source}-{i}", "contact_created_at": "2024-01-01 00:00:00"}
            lines.append(contact | {"field_title": "country", "field_value": country})
            if i < users:
                lines.append(contact | {"field_title": "utm_source", "field_value": source})
    rows = [(n, *(line[c] for c in RAW_TEXT_COLUMNS)) for n, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "row_order long, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))
    result = unknown_source_classifier(ExportModel(raw), large=1)
    assert result.metrics["heldout_accuracy"] == 1.0
    predicted = result.rows.collect()
    assert len(predicted) == 9 and all(r.contact_id.startswith(f"{r.predicted_source}-") and 0.3 < r.confidence <= 1 for r in predicted)
