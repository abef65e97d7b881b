"""How often the export's lines are read: each pass cleans them anew, which most of the time goes into."""

from __future__ import annotations

import pytest

from sourcelens.operators import reports as R
from sourcelens.operators.identity import unknown_source_propagation
from sourcelens.operators.model import ExportModel
from sourcelens.plans.publish import publish_model


@pytest.fixture
def counted(spark, data_root):
    """The smallest export, and a function for how many times all its lines were read."""
    raw = spark.read.parquet(f"{data_root}/sf0.001/crm_export.parquet")
    seen, lines = spark.sparkContext.accumulator(0), raw.count()

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return raw.mapInArrow(count, raw.schema), lambda: seen.value / lines


def test_publishing_reads_the_export_once_for_each_table_of_it(spark, counted, tmp_path):
    raw, passes = counted
    publish_model(spark, ExportModel(raw), str(tmp_path), "test_passes")
    assert passes() == 3  # contacts, sources and events


@pytest.mark.parametrize(
    "report, most",
    [(R.pre_signup_activity_by_source, 4), (R.source_quality_score, 3), (R.weekly_retention_cohorts, 3), (unknown_source_propagation, 4)],
)
def test_reports_read_the_export_a_few_times(counted, report, most):
    raw, passes = counted
    report(ExportModel(raw)).collect()
    assert passes() <= most
