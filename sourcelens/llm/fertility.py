"""Quality rules from tokeniser fertility.

A tokeniser with a public vocabulary splits ordinary prose into few, varied
tokens. Three figures show where a text is not prose: characters per token, the
share of characters that fall back to single bytes, and the entropy of the
tokens. Entropy grows with length, so it is taken over stretches of 100 tokens
and averaged. Each script has a band of accepted values; a language can have its own.
``fit_band`` sets the lower limits of a band from documents known to be good.

The figures come from one pass over each text, without a shuffle.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.llm.word_tokens import in_chunks, piece_words

STRETCH = 100
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """What is accepted: characters per token, the largest byte share, the least entropy in bits."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


# Scripts by the first word in the Unicode names of their letters; letters of all others count as "other".
SCRIPTS = {
    "latin": ("LATIN",),
    "greek": ("GREEK",),
    "cyrillic": ("CYRILLIC",),
    "semitic": ("ARABIC", "HEBREW", "SYRIAC"),
    "indic": ("BENGALI", "DEVANAGARI", "GUJARATI", "GURMUKHI", "KANNADA", "MALAYALAM", "ORIYA", "SINHALA", "TAMIL", "TELUGU"),
    "east_asian": ("BOPOMOFO", "CJK", "FULLWIDTH", "HALFWIDTH", "HANGUL", "HIRAGANA", "KATAKANA"),
}
SCRIPT_NAMES = ("none", *SCRIPTS, "other")
# Long words of ordinary prose reach 5 characters a token; entropy over 100 tokens can be at most 6.6 bits.
# The least entropy for latin comes from fit_band over 1,578 good documents in English, French,
# German and Spanish. They have 1.81 characters a token or more; the limit lies lower, for languages
# with shorter tokens such as Turkish (1.9), but above random letters (1.55). The other scripts' bands
# are wide, for want of documents known to be good. Prose has letters, so a text with none, such as a page
# of numbers (0.9 characters a token, 3.4 bits), gets no wider band than latin.
BANDS = {
    "latin": Band(1.6, 9.0, 0.1, 5.38),
    "greek": Band(0.6, 6.0, 0.3, 4.0),
    "cyrillic": Band(1.0, 8.0, 0.2, 4.5),
    "semitic": Band(0.5, 6.0, 0.5, 3.5),
    "indic": Band(0.2, 6.0, 0.9, 3.0),
    "east_asian": Band(0.3, 4.0, 0.8, 3.5),
    "other": Band(0.2, 6.0, 0.9, 3.0),
    "none": Band(1.6, 9.0, 0.1, 5.38),
}
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, chars_per_token double, byte_share double, token_entropy double, script string"


@functools.cache
def _script_numbers() -> np.ndarray:
    """For every code point the place of its script in SCRIPT_NAMES, 0 where it is no letter."""
    numbers = {word: SCRIPT_NAMES.index(name) for name, words in SCRIPTS.items() for word in words}
    other = SCRIPT_NAMES.index("other")
    letters = (unicodedata.name(c, "").split(" ")[0] if c.isalpha() else None for c in map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((0 if x is None else numbers.get(x, other) for x in letters), np.uint8, sys.maxunicode + 1)


def script_of(text: str) -> str:
    """The script with the most letters, or none."""
    points = np.frombuffer(text.encode(), np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = np.bincount(_script_numbers()[points], minlength=len(SCRIPT_NAMES))[1:]
    return SCRIPT_NAMES[letters.argmax() + 1] if letters.any() else "none"


def stretch_entropy(ids: np.ndarray) -> float | None:
    """Mean entropy in bits of the ids' whole stretches; null if there is none."""
    n = len(ids) // STRETCH
    if not n:
        return None
    ordered = np.sort(ids[: n * STRETCH].reshape(n, STRETCH), axis=1)
    first = np.hstack([np.ones((n, 1), bool), ordered[:, 1:] != ordered[:, :-1]])
    counts = np.diff(np.append(np.flatnonzero(first), n * STRETCH))
    return float(np.log2(STRETCH) - (counts * np.log2(counts)).sum() / (n * STRETCH))


def repeated_words(words: np.ndarray, length: int = 3) -> int:
    """Words in runs of ``length`` that the text has twice or more. Words are whole numbers from 0."""
    if len(words) < length:
        return 0
    kinds, runs = int(words.max()) + 1, words[: len(words) - length + 1]
    for i in range(1, length):
        if int(runs.max()) >= (1 << 62) // kinds:  # too large to go on, so they are numbered anew
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * kinds + words[i : i + len(runs)]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    covered = np.zeros(len(words), bool)
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(length):
        covered[twice + i] = True
    return int(covered.sum())


def _measures(model: bytes):
    names = [x.split()[0] for x in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, is_byte = piece_words(model)
        for batch in batches:
            out = []
            for texts in in_chunks(batch):
                for text, rows in zip(texts, table.rows(texts)):
                    ids, letters = table.ids(rows), text.translate(None, b" \t\n\v\f\r").decode()
                    chars = len(letters)
                    lines = [x for x in text.split(b"\n") if x.strip()]
                    out.append((
                        len(rows), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(rows),
                        chars / len(ids) if len(ids) else None, float(is_byte[ids].mean()) if len(ids) else None, stretch_entropy(ids), script_of(letters),
                    ))
            yield pd.DataFrame(out, columns=names)

    return measures


def _judged(docs: DataFrame, model: bytes, text: str, lang: str | None, bands: dict[str, Band], min_words: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its measures ``m`` and the two verdicts."""
    limits = F.create_map(*(F.lit(x) if isinstance(x, str) else F.struct(*(F.lit(float(v)).alias(k) for k, v in vars(x).items())) for pair in bands.items() for x in pair))
    measured = docs.select(F.struct("*").alias("row"), _measures(model)(F.col(text).cast("binary")).alias("m"))
    own = limits[F.col("m.script")]
    band = F.coalesce(limits[F.col(f"row.`{lang}`")], own) if lang else own
    odd = F.expr(
        "m.chars_per_token NOT BETWEEN band.least_chars AND band.most_chars OR m.byte_share > band.most_bytes OR m.token_entropy < band.least_entropy"
    )
    base_failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    judged = measured.withColumn("band", band).withColumn("base_failed", base_failed)
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))


def fit_band(good: DataFrame, band: Band, loss: float = 0.002, sample: int = 10_000) -> Band:
    """``band`` with lower limits that each reject about a share ``loss`` of good documents.

    ``good`` has the measures of documents of one script or language that are known to be
    good and pass the base rules, as ``judge_quality`` returns them. At most ``sample`` of
    them are used, chosen by their measures' hash. Limits are rounded down to hundredths.
    """
    measures = good.select("chars_per_token", "token_entropy")
    chosen = measures.orderBy(F.xxhash64(*measures.columns)).limit(sample)
    limits = chosen.agg(*(F.percentile(c, F.lit(loss)) for c in measures.columns)).first()
    chars, entropy = (old if new is None else math.floor(100 * new) / 100 for new, old in zip(limits, (band.least_chars, band.least_entropy)))
    return replace(band, least_chars=chars, least_entropy=entropy)


def judge_quality(
    docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text", lang: str | None = None, bands: dict[str, Band] = BANDS, min_words: int = 50
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the measures, base_failed and kept.

    ``model`` is a SentencePiece model with byte fallback. A text with fewer than
    ``min_words`` words, or with more than half its words in repeated runs of three,
    fails whatever its tokens are; null and empty texts do. ``bands`` goes by the
    value of column ``lang`` where it has that, else by script. A measure that a text
    is too short for rejects nothing.
    """
    return _judged(docs, model, text, lang, bands, min_words).select(F.col(f"row.`{doc_id}`"), "m.*", "base_failed", "kept")


def keep_good_documents(
    docs: DataFrame, model: bytes, text: str = "text", lang: str | None = None, bands: dict[str, Band] = BANDS, min_words: int = 50
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    return _judged(docs, model, text, lang, bands, min_words).where("kept").select("row.*")
