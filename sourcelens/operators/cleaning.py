"""Cleaning of raw export lines: null tokens, white space, timestamps, bounds.

None of these steps drops or merges a line; each is a projection, so they fuse
into the scan's whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sourcelens.functions import bound_timestamp, clean_text_columns, parse_iso_timestamp, parse_raw_timestamp

# The nine raw text columns of an export line, in export order.
RAW_TEXT_COLUMNS: tuple[str, ...] = (
    "contact_id",
    "contact_created_at",
    "contact_updated_at",
    "field_title",
    "field_value",
    "event_id",
    "event_category",
    "event_created_at",
    "event_hash",
)

# The three date-time columns.
DATE_COLUMNS: tuple[str, ...] = ("contact_created_at", "contact_updated_at", "event_created_at")

# Column that gives the line's position in the export (file order).
ORDER_COLUMN = "row_order"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast, before any Spark job, when required columns are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"export is missing required columns: {', '.join(missing)}")


def clean_text(raw: DataFrame) -> DataFrame:
    """Null out placeholder tokens and strip white space in the nine text columns.

    Other columns (row_order, batch columns) pass through untouched.
    """
    require_columns(raw, (ORDER_COLUMN, *RAW_TEXT_COLUMNS))
    return clean_text_columns(raw, RAW_TEXT_COLUMNS)


def parse_timestamps(cleaned: DataFrame) -> DataFrame:
    """Parse the three date columns as wall-clock ISO timestamps, null on failure."""
    return cleaned.withColumns({c: parse_iso_timestamp(c) for c in DATE_COLUMNS})


def bound_timestamps(parsed: DataFrame, low: str | None = None, high: str | None = None) -> DataFrame:
    """Null out timestamps outside [2000-01-01, 2100-01-01]; keeps every line."""
    kwargs = {k: v for k, v in (("low", low), ("high", high)) if v is not None}
    return parsed.withColumns({c: bound_timestamp(c, **kwargs) for c in DATE_COLUMNS})


def prepare_export(raw: DataFrame) -> DataFrame:
    """What clean_text, parse_timestamps and bound_timestamps give one after the other.

    Dates are parsed from their raw text, as no placeholder looks like one.
    """
    require_columns(raw, (ORDER_COLUMN, *RAW_TEXT_COLUMNS))
    dated = bound_timestamps(raw.withColumns({c: parse_raw_timestamp(c) for c in DATE_COLUMNS}))
    return clean_text_columns(dated, [c for c in RAW_TEXT_COLUMNS if c not in DATE_COLUMNS])
