"""Text cleaning expressions.

Cleaning a raw export value happens in three passes:

1. a value exactly equal (case-sensitive) to one of the CSV reader's null
   tokens becomes null;
2. surrounding white space is stripped;
3. a stripped value equal to ``''``, ``'nan'`` or ``'None'`` becomes null.

So ``'NA'`` is null while ``' NA '`` survives as ``'NA'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The CSV reader's default null tokens, matched exactly and case-sensitively.
READER_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Stripped values that the second null pass turns into null.
CLEANED_NULL_TOKENS: tuple[str, ...] = ("", "nan", "None")

# Every character that Python's str.isspace accepts (all lie in the BMP):
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space (the full Unicode set, not only blanks).

    Values that start and end with a printable ASCII character -- nearly all of
    them -- skip the character-set trim, which costs several times more.
    """
    col = _col(c)
    first = F.ascii(col)
    last = F.ascii(F.substring(col, -1, 1))
    plain = (first > 32) & (first < 0x85) & (last > 32) & (last < 0x85)
    return F.when(plain, col).otherwise(F.btrim(col, F.lit(WHITESPACE)))


def is_reader_null(c: str | Column) -> Column:
    """True when the raw text is one of the reader's null tokens (null stays null)."""
    return _col(c).isin(*READER_NULL_TOKENS)


def clean_text_value(c: str | Column) -> Column:
    """Apply the three cleaning passes to one raw text column, as a single expression.

    For whole tables prefer ``clean_text_columns``, which evaluates each pass once.
    """
    raw = _col(c)
    stripped = strip_whitespace(raw)
    return F.when(is_reader_null(raw) | stripped.isin(*CLEANED_NULL_TOKENS), F.lit(None)).otherwise(stripped)


def clean_text_columns(df: DataFrame, columns) -> DataFrame:
    """The three cleaning passes as two projections over ``columns``.

    The first strips the raw values, the second takes out both kinds of null token. A filter on a cleaned
    value is moved below both and repeats what it needs of them, so few uses of one pass in
    the next keep it cheap. As one projection, the generated method would be too long to be compiled.
    """
    stripped = {c: f"_stripped_{c}" for c in columns}
    df = df.withColumns({s: strip_whitespace(c) for c, s in stripped.items()})
    kept = {c: F.when(~is_reader_null(c) & ~F.col(s).isin(*CLEANED_NULL_TOKENS), F.col(s)) for c, s in stripped.items()}
    return df.withColumns(kept).drop(*stripped.values())


def normalize_source(c: str | Column) -> Column:
    """Normalize an acquisition source value: stripped and lowercased."""
    return F.lower(strip_whitespace(c))
