"""Order MinHash: document fingerprints that are sensitive to edit distance.

A text's runs of three words are numbered by occurrence, so that repeats count, and
hashed. The hashes fall into 64 slots; each slot selects its two smallest, puts them back
into text order and hashes the pair. Two texts agree in a slot if they share the runs and
their order, which moved passages break and a plain MinHash would miss.

Everything is one expression over the words of a row: no shuffle, and memory for one
text at a time. Time grows as n log n with its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
SLOT_BITS = 6
SELECTED = 2
# A 63-bit number holds 33 bits of a hash above 30 bits of a position in the text. No string has more words.
PLACE_BITS = 30
HASH_BITS = 33
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _placed(hashed: Column, place: Column) -> Column:
    top = F.shiftrightunsigned(hashed, 64 - HASH_BITS)
    return F.shiftleft(top, PLACE_BITS).bitwiseOR(place.bitwiseAND((1 << PLACE_BITS) - 1).cast("long"))


def _hash_of(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _place_of(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1).cast("long"))


def _starts(values: Column, key: Callable[[Column], Column]) -> Column:
    """Where a new key starts in ``values``, which are sorted by it; after the last start, the length."""
    inner = F.filter(
        F.sequence(F.lit(0), F.size(values) - 1),
        lambda i: (i == 0) | (key(F.get(values, i)) != key(F.get(values, i - 1))),
    )
    return F.concat(inner, F.array(F.size(values)))


def _runs(words: Column) -> Column:
    """Hash and place of every run of words; fewer words than a run are one run."""
    last = F.greatest(F.size(words) - RUN_WORDS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: _placed(F.xxhash64(*(F.get(words, i + k) for k in range(RUN_WORDS))), i))


def _numbered(runs: Column) -> Column:
    """The runs with their occurrence number hashed in. Sorted, equal runs lie together in text order."""

    def number(starts: Column) -> Column:
        firsts = F.slice(starts, F.lit(1), F.size(starts) - 1)
        return F.flatten(F.transform(firsts, lambda s, k: F.sequence(F.lit(0), F.get(starts, k + 1) - s - 1)))

    return _with(
        _with(_starts(runs, _hash_of), number),
        lambda numbers: F.transform(runs, lambda x, i: _placed(F.xxhash64(_hash_of(x), F.get(numbers, i)), _place_of(x))),
    )


def _slot_values(numbered: Column) -> Column:
    """For each slot in use, its number above 26 bits that stand for its selected runs in text order."""

    def slot(x: Column) -> Column:
        return F.shiftright(x, PLACE_BITS + HASH_BITS - SLOT_BITS)

    def value(starts: Column) -> Column:
        def one(start: Column, k: Column) -> Column:
            smallest = F.slice(numbered, start + 1, F.least(F.lit(SELECTED), F.get(starts, k + 1) - start))
            in_order = F.array_sort(F.transform(smallest, lambda x: F.struct(_place_of(x).alias("place"), _hash_of(x).alias("run"))))
            mixed = F.shiftrightunsigned(F.xxhash64(F.transform(in_order, lambda x: x["run"])), 32 + SLOT_BITS)
            return F.shiftleft(slot(F.get(numbered, start)), 32 - SLOT_BITS).bitwiseOR(mixed)

        return F.transform(F.slice(starts, F.lit(1), F.size(starts) - 1), one)

    return _with(_starts(numbered, slot), value)


def order_minhash(text: Column) -> Column:
    """The signature of a text: an array of up to 64 longs below 2**32, one for each slot in use.

    Equal texts have equal signatures, and so have all texts without a word, null included.
    Words are separated by ASCII white space.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r")), WHITE_SPACE)
    runs = _with(words, lambda w: F.array_sort(_runs(w)))
    return _with(_with(runs, lambda r: F.array_sort(_numbered(r))), _slot_values)


def likeness(a: Column, b: Column) -> Column:
    """The share of slots in which two signatures agree, of those that either uses: 0 to 1."""
    slots = F.array_union(*(F.transform(x, lambda v: F.shiftright(v, 32 - SLOT_BITS)) for x in (a, b)))
    return F.size(F.array_intersect(a, b)) / F.size(slots)


def as_text(signature: Column) -> Column:
    """The signature as a string of eight hex digits for each slot in use."""
    return F.lower(F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 8, "0")), ""))
