"""Small hand-made exports for rule tests. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "row_order bigint, contact_id string, contact_created_at string, contact_updated_at string, "
    "field_title string, field_value string, event_id string, event_category string, "
    "event_created_at string, event_hash string, export_batch bigint, exported_at timestamp_ntz"
)

# Edge cases, one per line: (contact, created, updated, title, value, event, category, event time, hash).
# Padded values, 'None'/'NA' placeholders, bounds, junk dates, a null contact and repeats are deliberate.
EDGE_LINES = [
    ("1", "2024-01-10 12:00:00", "2024-02-01 00:00:00", "utm_source", " NewsLetter ", "101", "Education", "2024-01-10 12:00:00", "h101"),
    ("1", "2024-01-10 12:00:00", "2024-02-01 00:00:00", "company", 'A "B", C', "101", "Education", "2024-01-10 12:00:00", "h101"),
    ("1", "2023-01-01 00:00:00", "2024-03-01 00:00:00", "utm_source", "ads", "102", "Certified", "2024-01-11 09:00:00", "h102"),
    ("2", "2024-01-10 12:00:00", "2100-01-01 00:00:00", "utm_source", " None ", "201", "Education", "2024-01-01 23:59:59", "h201"),
    ("2", "2024-01-10 12:00:00", "2100-01-01 00:00:00", "utm_source", "newsletter", "202", "Education", "2024-01-02 00:00:00", "h202"),
    ("3", "2024-01-10 12:00:00", "2100-01-01 00:00:01", "utm_source", "newsletter", "", "", "", ""),
    ("4", "1999-12-31 23:59:59", "2000-01-01 00:00:00", "UTM_Source", "ads", "401", "Education", "2024-01-15 08:00:00", "h401"),
    ("4", "2024-01-01 00:00:00", "2024-02-01 00:00:00", "country", "FR", "", "", "", ""),
    ("5", "2024-01-10 12:00:00", "junk", "utm_source", "Unknown", "501", "", "2024-01-12 08:00:00", "h501"),
    ("5", "2024-01-10 12:00:00", "junk", "utm_source", "Unknown", "502", "Education", "junk", "h502"),
    ("", "2024-01-10 12:00:00", "", "utm_source", "ads", "601", "Certified", "2024-01-13 08:00:00", "h601"),
    ("6", "2024-01-10 12:00:00", "", "utm_source", "NA", "", "", "", ""),
    ("6", "2024-01-10 12:00:00", "", "utm_source", " NA ", "", "", "", ""),
]


def edge_export(spark: SparkSession) -> DataFrame:
    import datetime as dt

    rows = [(i, *line, 20240107, dt.datetime(2024, 1, 7)) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, RAW_SCHEMA)
