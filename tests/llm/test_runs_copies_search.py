"""Periodic runs, exact copies and ranked search against plain loops over the same texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from sourcelens.llm.exact_dedup import find_exact_copies
from sourcelens.llm.lexical_search import search
from sourcelens.llm.periodic_runs import periodic_runs, with_periodic_runs


def plain_runs(words, min_words, min_repeats):
    """Every period's longest stretches, unless a smaller period explains them."""
    found = set()
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                own = words[start : start + length]
                smaller = any(own[q:] == own[: length - q] for q in range(1, period))
                if length >= max(min_words, min_repeats * period) and not smaller:
                    found.add((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    rng = random.Random(5)
    for _ in range(1500):
        kinds = rng.choice([1, 2, 3, 6])
        symbols = [rng.randrange(kinds) + 1 for _ in range(rng.randrange(45))]
        if symbols and rng.random() < 0.5:  # a periodic end
            start, period = rng.randrange(len(symbols)), rng.randrange(1, 7)
            symbols = [symbols[i if i < start else start + (i - start) % period] for i in range(len(symbols))]
        for limits in ((6, 4), (2, 2), (5, 3)):
            found = periodic_runs(np.array(symbols, np.int64), *limits)
            assert list(map(tuple, found.tolist())) == plain_runs(symbols, *limits)


def test_texts_without_their_repeats(table, odd_texts):
    texts = [*odd_texts, "go " + "a b\n" * 9 + "a end", "x " * 5, "x " * 6, "a b c " * 3 + "a b", "p q " * 4 + "r s " * 4, "中文 β " * 5]
    texts.append(" ".join([*map(str, range(30_000)), *(str(i % 7000) for i in range(30_000))]))  # one long run
    docs = table(texts, ids=[i // 2 or None for i in range(len(texts))]).withColumnRenamed("tag", "runs")
    found = with_periodic_runs(docs).collect()
    assert len(found) == len(texts)
    by_text = defaultdict(list)
    for row in found:
        by_text[row.text].append(row)
        assert (row.row, row.id) == ("own", 7)
    for text in texts[:-1]:
        words = (text or "").encode().split()
        runs = plain_runs(words, 6, 4) if len(words) < 5000 else None
        for row in by_text[text]:
            if runs is not None:
                assert [tuple(r) for r in row.runs] == runs
            gone = {i for r in row.runs for i in range(r.start + r.period, r.start + r.length)}
            kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
            assert row.collapsed == (None if text is None else kept)
    (long,) = by_text[texts[-1]]
    assert [tuple(r) for r in long.runs] == [(30_000, 30_000, 7000)]
    assert with_periodic_runs(table([])).collect() == []


def plain_copies(texts, ids):
    groups = defaultdict(list)
    for id_, text in zip(ids, texts):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(id_)
    rows = []
    for text, members in groups.items():
        members.sort(key=lambda i: (i is None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows += [(id_, members[0], len(members), n == 0, digest) for n, id_ in enumerate(members)]
    return sorted(rows, key=str)


def test_exact_copies(table, odd_texts):
    texts = [*odd_texts, odd_texts[9] + "\n", odd_texts[9] + "!", " one", "one ", "\tone", "one", "ONE", *["a  b\r\nc"] * 30, "a b c"]
    ids = [7 * i % 41 if i % 5 else None for i in range(len(texts))]
    want = plain_copies(texts, ids)
    found = find_exact_copies(table(texts, ids))
    assert sorted(map(tuple, found.collect()), key=str) == want
    # Pieces of 100 bytes, so that most texts have several.
    assert sorted(map(tuple, find_exact_copies(table(texts, ids), piece_bytes=100).collect()), key=str) == want
    assert find_exact_copies(table([])).collect() == []


def test_texts_with_equal_fingerprints_are_told_apart(table):
    texts = [f"{a}{b} word" for a in "abcd" for b in "abcd"] * 2
    ids = list(range(len(texts)))
    found = find_exact_copies(table(texts, ids), bases=(2, 2), prime=3, piece_bytes=3)
    assert sorted(map(tuple, found.collect()), key=str) == plain_copies(texts, ids)


TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_search(texts, ids, queries, k):
    def terms(text):
        return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, counted)), sum(c.total() for c in counted)
    holding = Counter(t for c in counted for t in c)
    rows = []
    for query_id, query in queries:
        scored = []
        for id_, counts in zip(ids, counted):
            m = 50 + 50 * counts.total() * n_docs // n_terms
            score = 0
            for term in set(terms(query)) & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scored.append((-score, id_ is None, id_ or 0, id_))
        rows += [(query_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def test_ranked_search(spark, table, odd_texts):
    rng = random.Random(8)
    words = ["Able", "been", "cat", "dès", "Éve", "fog", "go,", "hat.", "don't", "中文", "x9", *(f"w{i}" for i in range(60))]
    texts = [*odd_texts, *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(400))]
    texts += texts[-40:]  # ties
    ids = [(i * 17) % 1009 if i % 50 else None for i in range(len(texts))]
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(25)]
    queries += [(None, "cat CAT cat"), (3, "been x9"), (90, None), (91, " .,"), (92, "nowhere"), (93, "éve Éve")]
    asked = spark.createDataFrame([(*q, "own") for q in queries], "item_id long, text string, rank string")
    want = plain_search(texts, ids, queries, 7)
    assert sorted(map(tuple, search(table(texts, ids), asked, k=7).collect()), key=str) == want
    # Blocks of a few queries, and sketches so short that most terms share a coordinate.
    found = search(table(texts, ids), asked, k=7, sketch_width=4, block_bytes=200)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert search(table([]), asked).collect() == []
    assert search(table(texts), asked.limit(0)).collect() == []
