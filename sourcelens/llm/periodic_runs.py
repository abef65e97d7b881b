"""Runs of words that repeat with a period, such as looping machine output.

A run is a stretch of words in which every word equals the one a period later, and that
no neighbour extends. All runs of a text are found in linear time:

* Ukkonen's suffix tree of the text answers how far two places read alike forwards, the
  tree of the reversed text how far backwards. Both questions ask for the depth of a
  lowest common ancestor, which is a minimum over the Euler tour.
* Every run holds a Lyndon word of its period's length, for the order of words or for the
  opposite one, which is the longest Lyndon word at its place. So each place gives two
  candidates, and extending them in both directions gives every run.

Each word of a run occurs in it as often as the period does. Words that are too rare
where they stand can't lie in a run, so the trees hold the rest of the text, with a mark
of its own wherever words were left out.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.llm.word_tokens import in_chunks

# How often rare words are looked for again among what is left. Fewer leave more to the trees.
RARE_PASSES = 12


class SuffixTree:
    """The suffix tree of a sequence of whole numbers from 1, built by Ukkonen's algorithm."""

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]  # 0 ends the text and sorts first
        self.size = len(text)
        self._build(text, max(text) + 1)

    def _build(self, text: list[int], width: int) -> None:
        end = self.size
        child: dict[int, int] = {}  # by node and first symbol
        start, stop, link = [0], [0], [0]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            inner = 0  # the last inner node made for this symbol, whose link is still open
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(at), stop.append(end), link.append(0)
                    if inner:
                        link[inner], inner = node, 0
                else:
                    first = start[below]
                    span = stop[below] - first
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    fork = len(start)
                    start.append(first), stop.append(first + length), link.append(0)
                    start.append(at), stop.append(end), link.append(0)
                    start[below] = first + length
                    child[key] = fork
                    child[fork * width + symbol] = fork + 1
                    child[fork * width + text[first + length]] = below
                    if inner:
                        link[inner] = fork
                    inner = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        self._children = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        self._ends_here = (keys[order] % width == 0).tolist()
        self._from = np.searchsorted(keys[order], np.arange(len(start) + 1) * width).tolist()
        self._spans = (np.array(stop) - np.array(start)).tolist()

    def leaves(self, reverse: bool = False) -> np.ndarray:
        """The suffixes' places in the order of words, or in the opposite one; in both, an end comes first."""
        found, todo = [], [(0, 0)]
        children, begins, spans, ends_here = self._children, self._from, self._spans, self._ends_here
        while todo:
            node, depth = todo.pop()
            depth += spans[node]
            first, last = begins[node], begins[node + 1]
            if first == last:
                found.append(self.size - depth)
                continue
            below = children[first:last]
            if reverse:
                below = below[:1] + below[:0:-1] if ends_here[first] else below[::-1]
            todo += [(x, depth) for x in reversed(below)]
        return np.array(found)

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``left`` and ``right`` have in common, for each pair."""
        tour, place = [], [0] * self.size
        todo, children, begins, spans = [(0, 0)], self._children, self._from, self._spans
        while todo:
            node, depth = todo.pop()
            if node < 0:  # back from a child
                tour.append(depth)
                continue
            depth += spans[node]
            first, last = begins[node], begins[node + 1]
            if first == last:
                place[self.size - depth] = len(tour)
            tour.append(depth)
            for below in children[first:last]:
                todo.append((-1, depth))
                todo.append((below, depth))
        places = np.array(place)
        low, high = np.minimum(places[left], places[right]), np.maximum(places[left], places[right])
        # Minima over ranges of 1, 2, 4, ... visits; each pair is answered by two of the longest that fit.
        level = np.frexp(high - low + 1)[1] - 1
        least, found = np.array(tour), np.zeros(len(left), np.int64)
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                least = np.minimum(least[: -(1 << (k - 1))], least[1 << (k - 1) :])
            asked = level == k
            found[asked] = np.minimum(least[low[asked]], least[high[asked] - (1 << k) + 1])
        return found


def _lyndon_ends(leaves: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word at each place ends: at the next smaller suffix."""
    rank = np.empty(len(leaves), np.int64)
    rank[leaves] = np.arange(len(leaves))
    ranks, after = rank.tolist(), [0] * len(leaves)
    for i in range(len(leaves) - 2, -1, -1):
        j = i + 1
        while ranks[j] > ranks[i]:
            j = after[j]
        after[i] = j
    return np.array(after[:-1])


def periodic_runs(symbols: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    A run has at least ``min_words`` symbols and ``min_repeats`` (2 or more) times its smallest period.
    """
    n = len(symbols)
    if n < max(min_words, min_repeats):
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(symbols)
    ends = np.concatenate([_lyndon_ends(tree.leaves()), _lyndon_ends(tree.leaves(reverse=True))])
    starts = np.tile(np.arange(n), 2)
    periods = ends - starts
    ahead = tree.common_lengths(starts, ends)
    del tree
    # Place i of the text is place n - i of the reversed one, read backwards from there.
    behind = SuffixTree(symbols[::-1]).common_lengths(n - starts, n - ends)
    lengths = ends + ahead - starts + behind
    long_enough = lengths >= np.maximum(min_words, min_repeats * periods)
    found = np.stack([starts - behind, periods, lengths], axis=1)[long_enough]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def _frequent_enough(words: np.ndarray, stretch: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Places of the words that can lie in a run; words of different ``stretch`` never share one."""
    left = np.arange(len(words))
    for _ in range(RARE_PASSES):
        pairs = stretch[left] * (int(words.max(initial=0)) + 1) + words[left]
        _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        kept = left[counts[which] >= min_repeats]
        # What is left falls apart where a word went.
        new = np.append(True, (np.diff(kept) > 1) | (np.diff(stretch[kept]) != 0))[: len(kept)]
        number = np.cumsum(new) - 1
        kept = kept[np.bincount(number)[number] >= min_words] if len(kept) else kept
        if len(kept) == len(left):
            break
        parts = np.cumsum(np.append(True, (np.diff(kept) > 1) | (np.diff(stretch[kept]) != 0))[: len(kept)])
        stretch = stretch.copy()
        stretch[kept] = parts
        left = kept
    return left


def _runs_of_texts(words: np.ndarray, sizes: np.ndarray, min_words: int, min_repeats: int) -> list[np.ndarray]:
    """The runs of each text, given all texts' words in a row and their number in each."""
    begins = np.cumsum(sizes) - sizes
    left = _frequent_enough(words, np.repeat(np.arange(len(sizes)), sizes), min_words, min_repeats)
    found = []
    for places, begin in zip(np.split(left, np.searchsorted(left, begins[1:])), begins):
        gaps = np.flatnonzero(np.diff(places) > 1) + 1
        _, symbols = np.unique(words[places], return_inverse=True)
        marks = len(places) + 1 + np.arange(len(gaps))  # each once, so no run holds one
        runs = periodic_runs(np.insert(symbols + 1, gaps, marks), min_words, min_repeats)
        runs[:, 0] = np.insert(places, gaps, 0)[runs[:, 0]] - begin
        found.append(runs)
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run has after its first period."""
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]) if len(runs) else b" ".join(words)


def with_periodic_runs(docs: DataFrame, text: str = "text", min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with the runs of every text and the text without their repeats.

    Words are separated by ASCII white space. ``runs`` lists (start, length, period) in words, by start
    and period: stretches of at least ``min_words`` words and ``min_repeats`` times the smallest
    period. ``collapsed`` keeps the first period of each run and all other words, joined by one
    space. Both replace columns of these names. A null text has no runs and stays null. Every row is
    judged alone, so repeated rows and ids don't matter.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        all_runs, collapsed = [np.zeros((0, 3), np.int64)], []
        for chunk in in_chunks(texts.to_pylist()):
            words = [t.split() for t in chunk]
            numbers = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy()
            runs = _runs_of_texts(numbers.astype(np.int64), np.array([len(w) for w in words]), min_words, min_repeats)
            all_runs += runs
            collapsed += map(_without_repeats, words, runs)
        offsets = np.cumsum([len(r) for r in all_runs], dtype=np.int32)
        columns = np.concatenate(all_runs).T
        items = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        kept = pa.array(collapsed, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), items), kept], ["runs", "collapsed"])

    found = docs.select(F.struct("*").alias("row"), find(F.col(text).cast("binary")).alias("found"))
    added = {"runs": F.col("found.runs"), "collapsed": F.when(F.col(f"row.`{text}`").isNotNull(), F.col("found.collapsed"))}
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in added]
    return found.select(*own, *(c.alias(name) for name, c in added.items()))
