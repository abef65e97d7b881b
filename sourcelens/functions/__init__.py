"""Column expressions shared by every operator."""

from sourcelens.functions.numeric import half_even_ratio, safe_ratio, wilson_bounds, wilson_interval
from sourcelens.functions.text import (
    CLEANED_NULL_TOKENS,
    READER_NULL_TOKENS,
    WHITESPACE,
    clean_text_columns,
    clean_text_value,
    is_reader_null,
    normalize_source,
    strip_whitespace,
)
from sourcelens.functions.timestamps import (
    LOWER_BOUND,
    UPPER_BOUND,
    bound_timestamp,
    hours_between,
    parse_iso_timestamp,
    parse_raw_timestamp,
)

__all__ = [
    "CLEANED_NULL_TOKENS",
    "LOWER_BOUND",
    "READER_NULL_TOKENS",
    "UPPER_BOUND",
    "WHITESPACE",
    "bound_timestamp",
    "clean_text_columns",
    "clean_text_value",
    "half_even_ratio",
    "hours_between",
    "is_reader_null",
    "normalize_source",
    "parse_iso_timestamp",
    "parse_raw_timestamp",
    "safe_ratio",
    "strip_whitespace",
    "wilson_bounds",
    "wilson_interval",
]
