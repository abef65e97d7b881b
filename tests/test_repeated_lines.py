"""Repeated export lines are found by hash first, and told apart by their text."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS
from sourcelens.operators.quality import duplicate_export_rows, first_copy_orders
from tests.fixtures import edge_export


@pytest.mark.parametrize("line_hash", [F.xxhash64, lambda *c: F.pmod(F.xxhash64(*c), F.lit(2)), lambda *c: F.lit(7).cast("long")])
def test_colliding_hashes_change_nothing(spark, line_hash):
    once = edge_export(spark)
    later = once.where("row_order % 3 = 0").withColumns({"row_order": F.col("row_order") + 100, "export_batch": F.col("export_batch") + 7})
    raw = once.unionByName(later).unionByName(later.withColumn("row_order", F.col("row_order") + 100))
    groups = defaultdict(list)
    for r in raw.collect():
        groups[tuple(r[c] for c in RAW_TEXT_COLUMNS)].append((r.row_order, r.export_batch))
    found = {tuple(r) for r in duplicate_export_rows(raw, line_hash).collect()}
    assert found == {(min(g)[0], len(g), len({b for _, b in g})) for g in groups.values() if len(g) > 1} and found
    for rows_per_split in (2, 1000):
        firsts = {r.row_order: r._first_copy for r in first_copy_orders(raw, rows_per_split, line_hash).collect()}
        assert firsts == {order: min(g)[0] for g in groups.values() for order, _ in g}


def test_no_text_is_shuffled_to_find_repeated_lines(spark):
    plan = duplicate_export_rows(edge_export(spark))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", plan, re.MULTILINE)
    assert len(shuffled) >= 2 and not any(c in columns for columns in shuffled for c in RAW_TEXT_COLUMNS)
