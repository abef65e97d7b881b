"""Delivered CSV files: header mapping, quoting, rejects and schema checks."""

from __future__ import annotations

import csv
import io
import random

import pytest

from sourcelens.operators.csv_checks import export_schema_check
from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS
from sourcelens.sources.export import (
    EXPORT_HEADER,
    export_file_rejects,
    parse_export_bodies,
    read_export_csv_files,
    read_large_export,
)

HEADER = ",".join(EXPORT_HEADER)
# Made-up file bodies for the tests.
GOOD = (
    HEADER + ",Contact Owner\n"
    '1,2024-01-01 00:00:00,,utm_source," Ads, Inc ",e1,Webinar,2024-01-02 00:00:00,h1,own\n'
    '2,2024-01-01 00:00:00,NA,company,"say ""hi""\nthere",,,,,own\n'
    "3,2024-01-01 00:00:00,,country,DE,,,,\n"
    ",N/A,None,country,nan,,,,,own\n"
)
REORDERED = (
    " Events ID , Contact ID,Contact Create date,Contact Update date,Fields Title,Field Value,"
    "Events Category,Events Create date,Events Hash\r\n"
    "e9,9,2024-01-05 00:00:00,,utm_source,x,Course,2024-01-06 00:00:00,h9\r\n"
)
MISSING = "Contact ID,Contact Create date,Contact Update date,Fields Title,Field Value,Events ID,Events Category,Events Create date\n1,a,b,c,d,e,f,g\n"


def files(spark):
    return spark.createDataFrame([("good.csv", GOOD), ("reordered.csv", REORDERED), ("missing.csv", MISSING)], "file_name string, body string")


def test_parse_bodies(spark):
    parsed = {(r.file_name, r.record_no): r for r in parse_export_bodies(files(spark)).collect()}
    g1 = parsed[("good.csv", 1)]
    assert (g1.contact_id, g1.field_value, g1.event_id, g1.reason) == ("1", " Ads, Inc ", "e1", None)
    g2 = parsed[("good.csv", 2)]
    assert g2.field_value == 'say "hi"\nthere' and g2.contact_updated_at is None and g2.reason is None
    assert parsed[("good.csv", 3)].reason == "field_count"
    g4 = parsed[("good.csv", 4)]
    assert (g4.contact_id, g4.contact_created_at, g4.contact_updated_at, g4.field_value) == (None, None, None, None)
    r1 = parsed[("reordered.csv", 1)]
    assert (r1.contact_id, r1.event_id, r1.event_hash, r1.reason) == ("9", "e9", "h9", None)
    assert parsed[("missing.csv", 1)].reason == "missing_columns"


def test_records_do_not_carry_their_file(spark):
    plan = parse_export_bodies(files(spark))._jdf.queryExecution().executedPlan().toString()
    dealt_out = [line.split("posexplode")[1] for line in plan.splitlines() if "Generate posexplode" in line]
    # Named once, as what is dealt out, and not again among the columns kept for each record.
    assert dealt_out and all(line.count("_records#") == 1 for line in dealt_out)


def test_file_rejects(spark):
    rejects = export_file_rejects(files(spark)).collect()
    assert [(r.file_name, r.record_no) for r in rejects] == [("missing.csv", None)]
    assert "Events Hash" in rejects[0].reason


def test_schema_check(spark):
    got = {r.file_name: r for r in export_schema_check(files(spark)).collect()}
    assert got["good.csv"].extra_columns == ["Contact Owner"] and got["good.csv"].malformed_records == 1
    assert got["good.csv"].records == 4 and not got["good.csv"].crlf and got["good.csv"].accepted
    assert got["reordered.csv"].reordered and got["reordered.csv"].padded_header and got["reordered.csv"].crlf
    assert got["missing.csv"].missing_columns == ["Events Hash"] and not got["missing.csv"].accepted


def test_read_csv_files_from_folder(spark, tmp_path):
    for name, body in (("a.csv", GOOD), ("b.csv", REORDERED)):
        (tmp_path / name).write_text(body, newline="")
    parsed = read_export_csv_files(spark, str(tmp_path / "*.csv")).where("reason IS NULL")
    assert sorted(r.contact_id or "-" for r in parsed.collect()) == ["-", "1", "2", "9"]


def test_empty_files_and_stray_quotes(spark):
    """Made-up files: empty ones, a quote inside a value, and one that never closes."""
    lines = ['1,,,size,5" pipe,9,,,h', '2,,,note,"a ""b"",\nc",9,,,h', '3,,,note,"open,9,,,h', "4,,,,,,,,", ""]
    files = [("empty", ""), ("blank", "\n"), ("quotes", "\n".join([HEADER, *lines]))]
    df = spark.createDataFrame(files, "file_name string, body string")
    rows = sorted(parse_export_bodies(df).collect(), key=lambda r: r.record_no)
    assert [(r.contact_id, r.field_value, r.reason) for r in rows] == [("1", '5" pipe', None), ("2", 'a "b",\nc', None), (None, None, "open_quote")]
    assert {r.file_name for r in export_file_rejects(df).collect()} == {"empty", "blank"}


def test_bare_carriage_returns_belong_to_values(spark):
    body = f"{HEADER}\r\n1,,,note,a\rb,9,,,h\r\n2,,,note,c,9,,,h\r\n"
    rows = parse_export_bodies(spark.createDataFrame([("f", body)], "file_name string, body string")).orderBy("record_no").collect()
    assert [(r.contact_id, r.field_value, r.event_hash, r.reason) for r in rows] == [("1", "a\rb", "h", None), ("2", "c", "h", None)]


def made_up_export(rng: random.Random, end: str) -> str:
    """Records with every kind of quoting, line breaks inside values, blank lines and wrong field counts."""
    pieces = ["a", "ü", "中", " ", ",", '"', "\n", "\r\n", "\r", "x" * 30]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end)
    writer.writerow([*EXPORT_HEADER[4:], " Owner ", *EXPORT_HEADER[:4]])
    for i in range(60):
        writer.writerow([*("".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(8 if i % 13 == 5 else 9)), i])
        if rng.random() < 0.2:
            out.write(end)
        if rng.random() < 0.2:
            out.write(f'5" pipe,a"b"",,,,,,,,{end}')
    return out.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("tail", ["", '7,"never closed,\n"",\n8,,,,,,,,,\n'])
def test_large_file_divided_anywhere(spark, tmp_path, end, tail):
    body = made_up_export(random.Random(len(end + tail)), end) + tail
    (tmp_path / "export.csv").write_bytes(body.encode())
    columns = ["record_no", *RAW_TEXT_COLUMNS, "reason"]
    want = parse_export_bodies(spark.createDataFrame([("f", body)], "file_name string, body string")).select(*columns).orderBy("record_no").collect()
    assert {r.reason for r in want} == {None, "field_count", *(["open_quote"] if tail else [])}
    for split_bytes in (1 << 20, 1500, 97):
        found = read_large_export(spark, str(tmp_path / "export.csv"), str(tmp_path / f"by-{split_bytes}"), split_bytes)
        assert found.select(*columns).orderBy("record_no").collect() == want


def test_large_file_without_a_required_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text(MISSING)
    with pytest.raises(ValueError, match="Events Hash"):
        read_large_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "work"))
    assert not (tmp_path / "work").exists()
