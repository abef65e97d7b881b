"""SimHash near-duplicate detection by exact comparison in tiles.

A text's 64-bit fingerprint takes the majority of each bit over the hashes of
its word shingles. Texts are linked if their fingerprints differ in few bits.

Every distinct fingerprint goes to the tile named by the population counts of
its four 16-bit quarters. Two fingerprints differ in at least as many bits as
these counts do in sum, so only tiles whose counts are within the radius are
compared; about one pair of tiles in twenty is left. Inside a pair of tiles
every fingerprint meets every other, as one numpy exclusive-or with bit counts.
Tiles are stored in blocks of bounded size, and a comparison that finds a dense
group returns links to one member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.operators.components import connected_components

HASH_SEED = 42
BLOCK_ROWS = 4096


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text: A-Z lower-cased, shingles counted as often as they occur.

    A text with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    ones = np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit column ``name``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(F.col(text).cast("binary")))


def _grouped(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix ``near`` connects, one for each member of a group."""
    ends, roots = [], []
    todo = near.any(axis=1)
    while todo.any():
        start = int(todo.argmax())
        rows, cols = np.zeros(len(left), bool), np.zeros(len(right), bool)
        fresh = np.array([start])
        while len(fresh):
            rows[fresh] = True
            new_cols = near[fresh].any(axis=0) & ~cols
            cols |= new_cols
            fresh = np.flatnonzero(near[:, new_cols].any(axis=1) & ~rows)
        todo &= ~rows
        members = np.concatenate([left[rows], right[cols]])
        ends.append(members)
        roots.append(np.full(len(members), left[start]))
    return np.concatenate(ends), np.concatenate(roots)


def linked(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks of fingerprints that differ in at most ``max_bits`` bits."""
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    near = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :]) <= max_bits
    i, j = np.nonzero(near)
    a, b = (left[i], right[j]) if len(i) <= len(left) + len(right) else _grouped(near, left, right)
    return a[a != b], b[a != b]


def _compare(max_bits: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [linked(a, b, max_bits) for a, b in zip(batch["own"], batch["other"])]
            if found:
                yield pd.DataFrame({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([y for _, y in found])})

    return compare


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprints`` (one long column) within ``max_bits`` bits.

    Fingerprints further apart never share a link unless others connect them.
    """
    prints = fingerprints.toDF("print")
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    tiled = prints.select("print", F.array(*quarters).alias("tile"))
    blocks = tiled.groupBy("tile").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = tiled.join(blocks, "tile").withColumn("block", F.pmod(F.xxhash64("print"), "blocks"))
    tiles = dealt.groupBy("tile", "block").agg(F.collect_list("print").alias("prints")).checkpoint()
    # Each pair of tiles is met once: from the tile whose counts come first.
    steps = [s for s in product(range(-max_bits, max_bits + 1), repeat=4) if sum(map(abs, s)) <= max_bits and s >= (0,) * 4]
    offsets = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    visits = tiles.select(F.col("prints").alias("own"), F.col("block").alias("own_block"), "tile", F.explode(offsets).alias("step"))
    visits = visits.select(
        "own", "own_block", F.zip_with("tile", "step", lambda a, b: a + b).alias("tile"), (F.array_max(F.transform("step", F.abs)) == 0).alias("same")
    )
    pairs = visits.join(tiles.select("tile", "block", F.col("prints").alias("other")), "tile")
    pairs = pairs.where("NOT same OR own_block <= block").select("own", "other")
    return pairs.mapInPandas(_compare(max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row (``doc_id``, text_hash, simhash, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own included. Null and empty texts have
    fingerprint zero and link like any other. ``component_id`` is null only where
    all ids of a group are. Repeated rows give repeated results.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    prints = with_fingerprints(own, "text", shingle_words).select("id", "text_hash", "simhash").checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("first_id")).checkpoint()
    components = connected_components(fingerprint_links(distinct.select("simhash"), max_bits))
    rooted = distinct.join(components, F.col("simhash") == F.col("node"), "left")
    rooted = rooted.select("simhash", "first_id", F.coalesce("component", "simhash").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("simhash", "root", "component_id").checkpoint()
    return prints.join(named, "simhash").select(F.col("id").alias(doc_id), "text_hash", "simhash", "root", "component_id")


def keep_one_of_each(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come after all others. Of different texts under the
    smallest id, one stays; of rows alike in id and text, any one.
    """
    found = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), "text_hash")
    first = found.groupBy("root").agg(F.min(order).alias("first")).select("first.id", "first.text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    kept = rows.join(first.withColumnsRenamed({"id": "kept_id", "text_hash": "kept_hash"}), F.expr("id <=> kept_id AND text_hash = kept_hash"), "left_semi")
    return kept.dropDuplicates(["id", "text_hash"]).select("row.*")
