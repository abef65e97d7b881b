"""Checks of delivered CSV export files before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.functions import WHITESPACE
from sourcelens.sources.export import EXPORT_HEADER, _fields, parse_export_bodies

_HEADER_RECORD = r'^((?:"(?:[^"]++|"")*+"|[^",\r\n]++|,)*+)(\r?\n|$)'


def export_schema_check(files: DataFrame) -> DataFrame:
    """Per file: missing and extra header names, order, padding, line ending and record shape."""
    header_text = F.regexp_extract("body", _HEADER_RECORD, 1)
    terminator = F.regexp_extract("body", _HEADER_RECORD, 2)
    raw_header = _fields(header_text)
    header = F.transform(raw_header, lambda h: F.btrim(h, F.lit(WHITESPACE)))
    required = F.array(*[F.lit(h) for h in EXPORT_HEADER])
    per_file = files.select(
        "file_name",
        header.alias("_header"),
        raw_header.alias("_raw_header"),
        (terminator == F.lit("\r\n")).alias("crlf"),
    )
    positions = F.transform(required, lambda h: F.array_position("_header", h))
    checked = per_file.select(
        "file_name",
        F.filter(required, lambda h: F.array_position("_header", h) == 0).alias("missing_columns"),
        F.filter("_header", lambda h: ~F.array_contains(required, h)).alias("extra_columns"),
        F.when(
            F.forall(positions, lambda p: p > 0),
            ~F.forall(
                F.sequence(F.lit(1), F.lit(len(EXPORT_HEADER) - 1)),
                lambda i: F.element_at(positions, i) < F.element_at(positions, i + 1),
            ),
        )
        .otherwise(F.lit(False))
        .alias("reordered"),
        F.exists("_raw_header", lambda h: F.btrim(h, F.lit(WHITESPACE)) != h).alias("padded_header"),
        "crlf",
    )
    records = (
        parse_export_bodies(files)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("field_count") != F.col("header_count")).alias("malformed_records"),
        )
    )
    return checked.join(records, "file_name", "left").select(
        "file_name",
        "missing_columns",
        "extra_columns",
        "reordered",
        "padded_header",
        "crlf",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("malformed_records", F.lit(0)).cast("long").alias("malformed_records"),
        (F.size("missing_columns") == 0).alias("accepted"),
    )
