"""Export sources: landed Parquet tables and delivered CSV files.

Delivered CSV files are parsed with Spark SQL string functions, one file per
row, so every file keeps its own header (columns may be reordered, padded or
extra) and each record keeps its 1-based position in the file. A file reaches
this code either as a row of a table of file bodies or through
``spark.read.text(..., wholetext=True)`` over a folder of CSV files. A file too
large for that is read by ``read_large_export``, which never holds it whole.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.functions import READER_NULL_TOKENS, WHITESPACE
from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS
from sourcelens.sources.large_csv import SPLIT_BYTES, first_record, write_records

# Header names of the export, in the order of RAW_TEXT_COLUMNS.
EXPORT_HEADER: tuple[str, ...] = (
    "Contact ID",
    "Contact Create date",
    "Contact Update date",
    "Fields Title",
    "Field Value",
    "Events ID",
    "Events Category",
    "Events Create date",
    "Events Hash",
)

# A CSV value: quoted from its first character ("" is a literal quote and line breaks
# are allowed inside), or plain text, in which a quote means itself, and so does a CR
# without LF. A quote that never closes takes in the rest of the text. Possessive
# quantifiers keep the Java regex engine linear on long values.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED = r'"(?:[^"]++|"")*+'
_VALUE = rf'(?:{_QUOTED}(?:"{_PLAIN}|\z)|(?!"){_PLAIN})'
_VALUES = rf"({_VALUE}(?:,{_VALUE})*+)"
_RECORD = rf"{_VALUES}(?:\r?\n|\z)"
_UNCLOSED = rf'\A(?:(?:{_QUOTED}"{_PLAIN}|(?!"){_PLAIN}),)*+{_QUOTED}\z'
# One field preceded by its comma (the record gets a leading comma), so no
# match is ever empty.
_FIELD = rf",({_VALUE})"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def export_values(fields: Column, positions: dict[str, Column]) -> dict[str, Column]:
    """The nine raw columns out of a record's fields, with reader null tokens as null.

    ``positions`` gives each column's place in the header, from 1, or 0 if the header lacks it.
    """
    values = {}
    for c in RAW_TEXT_COLUMNS:
        v = F.when(positions[c] > 0, F.try_element_at(fields, F.greatest(positions[c], F.lit(1))))
        values[c] = F.when(~v.isin(*READER_NULL_TOKENS), v)
    return values


def parse_export_bodies(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Split each CSV file body into records mapped by header name.

    Returns one row per data record with ``file_name``, ``record_no``, the nine
    raw columns (reader null tokens and empty fields as null), ``field_count``,
    ``header_count``, ``missing_columns`` (required names absent from the
    header) and a ``reason`` that is null for accepted records. A quote that never closes
    makes the rest of the body one record, without fields and with the reason ``open_quote``.
    """
    records = F.filter(F.regexp_extract_all(F.col(body_col), F.lit(_RECORD), 1), lambda r: r != F.lit(""))
    # One row group can hold hundreds of files; dealt out by name, they are parsed by many tasks.
    per_file = files.repartition(name_col).select(F.col(name_col).alias("file_name"), records.alias("_records"))
    header = F.transform(_fields(F.coalesce(F.get("_records", F.lit(0)), F.lit(""))), lambda h: F.btrim(h, F.lit(WHITESPACE)))
    per_file = per_file.withColumn("_header", header)
    positions = {c: F.array_position("_header", F.lit(h)) for c, h in zip(RAW_TEXT_COLUMNS, EXPORT_HEADER)}
    missing = F.filter(
        F.array(*[F.when(positions[c] == 0, F.lit(h)) for c, h in zip(RAW_TEXT_COLUMNS, EXPORT_HEADER)]),
        lambda x: x.isNotNull(),
    )
    per_file = per_file.withColumns(
        {"missing_columns": missing, **{f"_pos_{c}": p.cast("int") for c, p in positions.items()}}
    )
    keep = ["file_name", "_header", "missing_columns", "_n", *[f"_pos_{c}" for c in RAW_TEXT_COLUMNS]]
    # The count is taken before the records are dealt out: read afterwards, every record would carry the whole file.
    exploded = per_file.withColumn("_n", F.size("_records")).select(
        *keep, F.posexplode(F.slice("_records", 2, F.greatest(F.col("_n") - 1, F.lit(0)))).alias("_i", "_record")
    )
    unclosed = (F.col("_i") == F.col("_n") - 2) & F.col("_record").rlike(_UNCLOSED)  # only the last record can be
    with_fields = exploded.withColumn("_open", unclosed).withColumns(
        {
            "record_no": (F.col("_i") + 1).cast("long"),
            "_fields": F.when(F.col("_open"), F.array().cast("array<string>")).otherwise(_fields(F.col("_record"))),
        }
    )
    values = export_values(F.col("_fields"), {c: F.col(f"_pos_{c}") for c in RAW_TEXT_COLUMNS})
    reason = (
        F.when(F.size("missing_columns") > 0, F.lit("missing_columns"))
        .when(F.col("_open"), F.lit("open_quote"))
        .when(F.size("_fields") != F.size("_header"), F.lit("field_count"))
    )
    return with_fields.select(
        "file_name",
        "record_no",
        *[values[c].alias(c) for c in RAW_TEXT_COLUMNS],
        F.size("_fields").alias("field_count"),
        F.size("_header").alias("header_count"),
        "missing_columns",
        reason.alias("reason"),
    )


def export_file_rejects(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Files whose header lacks a required name: file_name, record_no (null), reason."""
    header = F.transform(
        _fields(F.regexp_extract(F.col("body"), rf"\A(?:\r?\n)*+{_VALUES}", 1)),
        lambda h: F.btrim(h, F.lit(WHITESPACE)),
    )
    missing = F.filter(
        F.array(*[F.when(F.array_position(header, F.lit(h)) == 0, F.lit(h)) for h in EXPORT_HEADER]),
        lambda x: x.isNotNull(),
    )
    return (
        files.select(F.col(name_col).alias("file_name"), missing.alias("_missing"))
        .where(F.size("_missing") > 0)
        .select(
            "file_name",
            F.lit(None).cast("long").alias("record_no"),
            F.concat(F.lit("missing columns: "), F.array_join("_missing", ", ")).alias("reason"),
        )
    )


def malformed_records(parsed: DataFrame) -> DataFrame:
    """(file_name, record_no, reason) of the records that accepted files lose."""
    told = F.when(F.col("reason") == "open_quote", F.lit("quote never closes")).otherwise(F.lit("field count differs from header"))
    return parsed.where(F.col("reason").isin("field_count", "open_quote")).select("file_name", "record_no", told.alias("reason"))


def read_large_export(spark: SparkSession, path: str, location: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One CSV export file of any size: (record_no, the nine raw columns, reason).

    Its columns are found by header name; without a required one, a ValueError comes before any other work.
    ``reason`` is null for accepted records, else as in ``parse_export_bodies``. The records
    are kept at ``location``, which must be new.
    """
    header = [name.strip() for name in next(csv.reader([first_record(spark, path)], strict=False), [])]
    if missing := [h for h in EXPORT_HEADER if h not in header]:
        raise ValueError(f"{path} is missing required columns: {', '.join(missing)}")
    records = write_records(spark, path, location, split_bytes).where("record_no > 0")
    fields = records.select("record_no", "unclosed", F.when(~F.col("unclosed"), _fields(F.col("record"))).alias("fields"))
    values = export_values(F.col("fields"), {c: F.lit(header.index(h) + 1) for c, h in zip(RAW_TEXT_COLUMNS, EXPORT_HEADER)})
    reason = F.when(F.col("unclosed"), F.lit("open_quote")).when(F.size("fields") != len(header), F.lit("field_count"))
    return fields.select("record_no", *[v.alias(c) for c, v in values.items()], reason.alias("reason"))


def read_export_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of CSV export files, one file per row, into parsed records."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )
    return parse_export_bodies(files)
