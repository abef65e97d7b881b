"""Timestamp parsing and plausibility bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sourcelens.functions.text import WHITESPACE

# A whole-text ISO date-time: YYYY-MM-DD, a space or 'T', HH:MM:SS and up to six
# fraction digits. Year 0000 is rejected; the calendar check itself is Spark's cast.
ISO_DATETIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Plausible range of export timestamps; both bounds are valid values.
LOWER_BOUND = "2000-01-01 00:00:00"
UPPER_BOUND = "2100-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(text: str) -> Column:
    """A TIMESTAMP_NTZ literal (folded to a constant by the optimizer)."""
    return F.lit(text).cast("timestamp_ntz")


def parse_iso_timestamp(c: str | Column) -> Column:
    """Wall-clock timestamp for a strict ISO date-time text, else null.

    Other date orders, slashes, date-only text, zone offsets and impossible
    instants (month 13, hour 25, 30 February) give null instead of an error.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


_SPACE = "[" + "".join(f"\\u{ord(ch):04X}" for ch in WHITESPACE) + "]*+"
_PADDED_ISO = rf"\A{_SPACE}({ISO_DATETIME_PATTERN.strip('^$')}){_SPACE}\z"


def parse_raw_timestamp(c: str | Column) -> Column:
    """What ``parse_iso_timestamp`` gives for the cleaned text, straight from the raw text.

    It reads its column once. A filter on the result is moved below it and repeats the whole
    expression for every use; with cleaning in between, that came to over a hundred evaluations a row.
    """
    return F.regexp_extract(_col(c), _PADDED_ISO, 1).try_cast("timestamp_ntz")


def bound_timestamp(c: str | Column, low: str = LOWER_BOUND, high: str = UPPER_BOUND) -> Column:
    """Null out a timestamp outside [low, high]; null stays null."""
    ts = _col(c)
    return F.when(ts.between(ntz_literal(low), ntz_literal(high)), ts)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """end - start in hours, as a double (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3_600_000_000.0)
