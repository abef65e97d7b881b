"""Files delivered day by day, some again: any order, stops and reruns end in the same result."""

from __future__ import annotations

import datetime as dt

import pytest

from sourcelens.operators.kpis import source_kpis
from sourcelens.operators.model import ExportModel
from sourcelens.plans import file_drop
from sourcelens.plans.csv_report import large_csv_acquisition_report
from sourcelens.sources.export import EXPORT_HEADER
from tests.compare import spark_rows

HEADER = ",".join(EXPORT_HEADER)
SCHEMA = "delivery_id long, file_name string, delivered_at timestamp_ntz, body string"


def line(contact, source, event):
    return f"{contact},2024-01-01 00:00:00,,utm_source,{source},{event},Course,2024-01-0{event} 00:00:00,h{event}"


# Made-up deliveries: (id, file, day, body).
DELIVERIES = [
    (1, "a.csv", 1, f"{HEADER}\n{line(1, 'ads', 2)}\n{line(2, 'ads', 3)}\n"),
    (2, "b.csv", 1, f"{HEADER}\n{line(3, 'mail', 2)}\n1,2,3\n{line(3, 'mail', 4)}\n"),
    (3, "a.csv", 3, f"{HEADER}\r\n{line(1, 'mail', 2)}\r\n"),  # replaces 1
    (4, "a.csv", 2, f"{HEADER}\n{line(9, 'late', 2)}\n"),  # older than 3, whenever it is taken in
    (5, "b.csv", 4, HEADER.replace("Contact ID", "Contact") + "\n1,,,,,,,,\n"),
    (6, "c.csv", 1, ""),
    (7, "c.csv", 1, f'{HEADER}\n{line(1, "late", 5)}\n4,,,note,"open\n{line(5, "ads", 2)}\n'),
    (8, "d.csv", 2, f"{HEADER}\n{line(6, 'ads', 2)}\n"),
    (9, "d.csv", 2, f"{HEADER}\n"),  # as late as 8, with a larger id
]
STATUS = {1: "replaced", 2: "loaded", 3: "loaded", 4: "replaced", 5: "rejected", 6: "rejected", 7: "loaded", 8: "replaced", 9: "loaded"}
LINES = [("1", "mail", 2), ("3", "mail", 2), ("3", "mail", 4), ("1", "late", 5)]


def deliveries(spark, ids):
    rows = [(i, name, dt.datetime(2024, 8, day), body) for i, name, day, body in DELIVERIES if i in ids]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def kpis(spark):
    columns = "row_order long, contact_id string, contact_created_at string, contact_updated_at string, field_title string, field_value string, event_id string, event_category string, event_created_at string, event_hash string"
    rows = [(n, c, "2024-01-01 00:00:00", None, "utm_source", s, str(e), "Course", f"2024-01-0{e} 00:00:00", f"h{e}") for n, (c, s, e) in enumerate(LINES)]
    return spark_rows(source_kpis(ExportModel(spark.createDataFrame(rows, columns)).users))


@pytest.mark.parametrize("steps", [[range(10)], [[9, 7, 5], [3], range(10)], [[4], [2, 3], [], [1, 5, 6, 7, 8, 9]]])
def test_any_order_ends_in_the_same_kpis(spark, tmp_path, kpis, steps):
    for ids in steps[:-1]:
        file_drop.take_in(spark, deliveries(spark, ids), str(tmp_path))
    result = file_drop.file_drop_refresh(spark, deliveries(spark, steps[-1]), str(tmp_path), database="file_drop_tests")
    assert spark_rows(result) == kpis
    log = file_drop.delivery_log(spark, str(tmp_path)).collect()
    assert {r.delivery_id: r.status for r in log} == STATUS and len(log) == 9
    held = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted((r.delivery_id, r.record_no or 0) for r in held) == [(2, 2), (5, 0), (6, 0), (7, 2)]
    assert all(r.reason for r in held)


def test_a_stop_before_the_log_is_made_good(spark, tmp_path, kpis, monkeypatch):
    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # the records are written, but not logged
        patch.setattr(file_drop, "export_file_rejects", stop)
        file_drop.take_in(spark, deliveries(spark, range(10)), str(tmp_path))
    assert len(list(tmp_path.glob("records/run=*"))) == 1
    for _ in range(2):
        result = file_drop.file_drop_refresh(spark, deliveries(spark, range(10)), str(tmp_path), publish=False)
        assert spark_rows(result) == kpis
    assert len(list(tmp_path.glob("records/run=*"))) == 2


def test_nothing_accepted_yet(spark, tmp_path):
    assert file_drop.file_drop_refresh(spark, deliveries(spark, [5, 6]), str(tmp_path), publish=False).collect() == []


def test_report_on_one_large_file(spark, tmp_path, kpis):
    body = "\n".join([HEADER, *(line(c, s, e) for c, s, e in LINES), "too,short", '9,,,note,"open', line(9, "ads", 2)])
    (tmp_path / "export.csv").write_text(body)
    result = large_csv_acquisition_report(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"), database="file_drop_tests", split_bytes=100)
    assert spark_rows(result) == kpis
    held = spark.read.parquet(str(tmp_path / "out/quarantine")).orderBy("record_no").collect()
    assert [(r.record_no, r.reason) for r in held] == [(5, "field count differs from header"), (6, "quote never closes")]
