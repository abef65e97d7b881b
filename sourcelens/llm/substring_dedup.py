"""Substring deduplication: remove passages that an earlier document already has.

A window is a run of consecutive words. A word goes if a window over it also
starts in a document with a smaller id. Nearly all windows are unique, so a
count-min sketch first tells which can repeat at all:

1. Each partition of documents counts its windows in a sketch, and the sketches
   are added up. Overlapping windows share a name, the smallest hash among the
   shorter runs of words inside them, so about one name in a dozen windows is
   counted. Equal windows have equal names: a count is never below the number of
   documents that hold the window, and no repeat is lost.
2. The second pass groups exactly those windows whose estimate is two or more,
   by a 128-bit hash. Each task first settles what it can see alone and sends on
   only the windows of its first document, so a passage found everywhere
   reaches the shuffle once for each task.
3. The words to remove go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEPTH = 2
SLICE_BITS = 16
# Odd multipliers of the two rolling hashes, the sketch's rows and the mixing steps.
ROLL = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
ROWS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
MIX = np.uint64(0xFF51AFD7ED558CCD)
NO_ID = np.iinfo(np.int64).max


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class RunHashes:
    """Hashes of word runs by a rolling polynomial modulo 2**64, for texts of any length."""

    def __init__(self, max_known: int = 1_000_000):
        self.known: dict[bytes, int] = {}
        self.max_known = max_known
        self.powers = np.ones((2, 1), np.uint64)
        self.inverses = np.ones((2, 1), np.uint64)
        self.back = np.array([pow(int(b), -1, 1 << 64) for b in ROLL], np.uint64)

    def words(self, text: bytes) -> np.ndarray:
        if len(self.known) > self.max_known:
            self.known.clear()
        known, words = self.known, text.split()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh3_64_intdigest(w)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def runs(self, words: np.ndarray, length: int, which: int) -> np.ndarray:
        """Hash number ``which`` (0 or 1) of every run of ``length`` words."""
        n = len(words)
        if n < length:
            return np.zeros(0, np.uint64)
        if self.powers.shape[1] < n:
            size = 2 * n
            self.powers, self.inverses = (
                np.multiply.accumulate(np.hstack([np.ones((2, 1), np.uint64), np.repeat(b[:, None], size, 1)]), axis=1)
                for b in (ROLL, self.back)
            )
        values = _mixed(words + ROWS[which]) if which else words
        sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values * self.powers[which, :n])])
        return _mixed((sums[length:] - sums[:-length]) * self.inverses[which, : n - length + 1])

    def names(self, words: np.ndarray, window: int) -> np.ndarray:
        """The name of every window: the smallest hash among the runs of half its length in it."""
        half = max(1, window // 2)
        low = self.runs(words, half, 0)
        spread, have = window - half + 1, 1
        if len(words) < window:
            return low[:0]
        while have < spread:
            step = min(have, spread - have)
            low = np.minimum(low[:-step], low[step:])
            have += step
        return low


def _cells(names: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(names * ROWS[row]) >> np.uint64(64 - bits) for row in range(DEPTH)]


def _sketch(window: int, bits: int, flush: int = 4_000_000):
    """Per partition: the counts of its window names, as slices of cells that are not zero."""

    def slices(names: list[np.ndarray]) -> pd.DataFrame:
        out = []
        for row, cells in enumerate(_cells(np.concatenate(names), bits)):
            cells, counts = np.unique(cells, return_counts=True)
            part, starts = np.unique(cells >> np.uint64(SLICE_BITS), return_index=True)
            low = (cells & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint16)
            once = np.split(np.minimum(counts, 2).astype(np.uint8), starts[1:])
            out += [(row, int(p), a.tobytes(), b.tobytes()) for p, a, b in zip(part, np.split(low, starts[1:]), once)]
        return pd.DataFrame(out, columns=["row", "slice", "cells", "counts"])

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, names, held = RunHashes(), [], 0
        for batch in batches:
            for text in batch["text"]:
                own = hashes.names(hashes.words(text), window)
                if len(own):
                    names.append(np.unique(own[np.concatenate([[True], own[1:] != own[:-1]])]))
                    held += len(names[-1])
                if held >= flush:
                    yield slices(names)
                    names, held = [], 0
        if names:
            yield slices(names)

    return sketch


def _add_slices(parts: pd.DataFrame) -> pd.DataFrame:
    """One slice of the merged sketch, reduced to a bit per cell: counted twice or more."""
    total = np.zeros(1 << SLICE_BITS, np.int64)
    for cells, counts in zip(parts["cells"], parts["counts"]):
        total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint8)
    return pd.DataFrame({"row": parts["row"][:1], "slice": parts["slice"][:1], "repeated": [np.packbits(total >= 2, bitorder="little").tobytes()]})


def repeated_cells(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch of ``texts``: for each row a bit set over 2**bits cells, set where a count is two or more."""
    parts = texts.mapInPandas(_sketch(window, bits), "row int, slice long, cells binary, counts binary")
    merged = parts.groupBy("row", "slice").applyInPandas(_add_slices, "row int, slice long, repeated binary")
    out = np.zeros((DEPTH, 1 << (bits - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for r in merged.collect():  # as many rows as the sketch has slices
        out[r["row"], r["slice"]] = np.frombuffer(r["repeated"], np.uint8)
    return out.reshape(DEPTH, -1)


def _settle(id_: np.ndarray, tag: np.ndarray, at: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> Iterator[pd.DataFrame]:
    """Windows of many documents: those that a smaller id here has too are known to go; the rest is sent on."""
    order = np.lexsort((id_, h2, h1))
    id_, tag, at, h1, h2 = (x[order] for x in (id_, tag, at, h1, h2))
    new = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
    first = id_[np.flatnonzero(new)][np.cumsum(new) - 1]
    gone = id_ > first
    yield pd.DataFrame({"h1": h1[~gone].view(np.int64), "h2": h2[~gone].view(np.int64), "id": id_[~gone], "tag": tag[~gone], "at": at[~gone], "windows": 0})
    if gone.any():  # runs of windows of one document become one row
        order = np.lexsort((at[gone], tag[gone], id_[gone]))
        id_, tag, at = (x[gone][order] for x in (id_, tag, at))
        start = np.flatnonzero(np.concatenate([[True], (id_[1:] != id_[:-1]) | (tag[1:] != tag[:-1]) | (at[1:] != at[:-1] + 1)]))
        windows = np.diff(np.append(start, len(at)))
        yield pd.DataFrame({"h1": _mixed(id_[start].view(np.uint64)).view(np.int64), "h2": at[start], "id": id_[start], "tag": tag[start], "at": at[start], "windows": windows})


def _candidates(window: int, bits: int, sketch, flush: int = 2_000_000):
    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, repeated, found, held = RunHashes(), sketch.value, [], 0
        for batch in batches:
            for id_, tag, text in zip(batch["id"], batch["tag"], batch["text"]):
                words = hashes.words(text)
                names = hashes.names(words, window)
                likely = np.ones(len(names), bool)
                for row, cells in enumerate(_cells(names, bits)):
                    likely &= (repeated[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at = np.flatnonzero(likely)
                if len(at):
                    found.append((np.full(len(at), id_), np.full(len(at), tag), at, *(hashes.runs(words, window, i)[at] for i in (0, 1))))
                    held += len(at)
                if held >= flush:
                    yield from _settle(*map(np.concatenate, zip(*found)))
                    found, held = [], 0
        if found:
            yield from _settle(*map(np.concatenate, zip(*found)))

    return candidates


def _cut(window: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text or b"").split()
                edge = np.zeros(len(words) + 1, np.int64)
                if spans is not None:
                    at, windows = (np.array([s[k] for s in spans], np.int64) for k in ("at", "windows"))
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + np.maximum(windows, 1) - 1 + window, -1)
                gone = np.cumsum(edge[:-1]) > 0
                texts.append(None if text is None else b" ".join(w for w, g in zip(words, gone.tolist()) if not g))
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
            yield pd.DataFrame({"id": batch["id"], "text": texts, "n_words": n_words, "n_removed": n_removed})

    return cut


def sketch_bits(texts: DataFrame, largest: int = 32) -> int:
    """Cells for the windows of ``texts``, as a power of two: about ten for each name that is counted."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max(SLICE_BITS + 1, int(size // 8).bit_length()), largest)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """(``doc_id``, ``text``, n_words, n_removed) for each row of ``docs``: the words that stay, joined by one space.

    Windows are judged on the texts as given, not on what is left of them. Rows
    with one id never take words from each other. A row without an id counts as
    the last of all. A null text has no words and stays null; an empty text stays
    empty. ``doc_id`` must be an integer column.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    keyed = rows.select(F.coalesce("id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("tag"), F.col("text").cast("binary").alias("text"))
    long_enough = keyed.where(F.octet_length("text") >= 2 * window - 1)
    bits = sketch_bits(long_enough)
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_cells(long_enough.select("text"), window, bits))
    windows = long_enough.mapInPandas(_candidates(window, bits, repeated), "h1 long, h2 long, id long, tag long, at long, windows long")
    firsts = F.min("id").over(Window.partitionBy("h1", "h2"))
    gone = windows.withColumn("first", firsts).where("windows > 0 OR id > first")
    spans = gone.groupBy("id", "tag").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))
    marked = keyed.join(spans, ["id", "tag"], "left").select("id", "text", "spans")
    out = marked.mapInPandas(_cut(window), "id long, text binary, n_words long, n_removed long")
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(doc_id), F.col("text").cast("string").alias(text), "n_words", "n_removed")
