"""Preparing an export in one step gives what its steps give, and stays cheap to filter."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sourcelens.functions import WHITESPACE
from sourcelens.operators.cleaning import DATE_COLUMNS, RAW_TEXT_COLUMNS, bound_timestamps, clean_text, parse_timestamps, prepare_export
from sourcelens.operators.quality import lines_with_reasons, reasons_from_flags, with_reason_flags

# Made-up values, most of them deliberately broken.
DATES = [
    None, "", " ", "NA", " None ", "nan", "2024-02-29 10:11:12", "2023-02-29 10:11:12", "2024-01-01T00:00:00.123456", "2024-01-01 00:00:00.1234567",
    "0000-01-01 00:00:00", "1999-12-31 23:59:59", "2100-01-01 00:00:00", "2100-01-01 00:00:00.000001", "2024-01-01", "2024-01-01 00:00:00Z",
    "x2024-01-01 00:00:00", "2024-01-01 00:00:00 x", "2024-01-01 25:00:00", "\x002024-01-01 00:00:00", "2024-01-01 00:00:00\x7f", "\u200b2024-01-01 00:00:00",
    "２０２４-01-01 00:00:00", "2024-01-01 00:00:00\r\n", *(f"{ch}2024-01-01 00:00:00{ch}{ch}" for ch in WHITESPACE),
]


def _export(spark):
    columns = ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
    return spark.createDataFrame([(i, *[value] * len(RAW_TEXT_COLUMNS)) for i, value in enumerate(DATES)], f"row_order long, {columns}")


def test_same_as_the_steps(spark):
    raw = _export(spark)
    one, steps = prepare_export(raw), bound_timestamps(parse_timestamps(clean_text(raw)))
    assert one.schema == steps.schema
    assert one.orderBy("row_order").collect() == steps.orderBy("row_order").collect()
    assert one.where("event_created_at IS NOT NULL").count() == len(WHITESPACE) + 4


def _filter_reads(df, column):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return max((len(re.findall(rf"{column}#", line)) for line in plan.splitlines() if "Filter" in line), default=0)


def test_filters_do_not_repeat_the_cleaning(spark):
    raw = _export(spark).repartition(1)
    for column in DATE_COLUMNS:
        assert _filter_reads(prepare_export(raw).where(f"{column} IS NOT NULL"), column) <= 6


def test_filters_do_not_repeat_the_text_passes(spark):
    prepared = prepare_export(_export(spark).repartition(1))
    assert _filter_reads(prepared.where("contact_id IS NOT NULL"), "contact_id") <= 16


def test_reasons_are_not_filtered_below_the_cleaning(spark):
    raw = _export(spark).repartition(1)
    tagged = with_reason_flags(raw).withColumn("reasons", reasons_from_flags(F.lit(False)))
    assert _filter_reads(lines_with_reasons(tagged), "event_created_at") == 0
    expected = tagged.collect()
    assert {r.row_order: r.reasons for r in lines_with_reasons(tagged).collect()} == {r.row_order: r.reasons for r in expected if r.reasons}
