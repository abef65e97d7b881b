"""Lines, passages and near-duplicates against plain loops over the same texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash

from sourcelens.llm import simhash
from sourcelens.llm.line_dedup import drop_frequent_lines
from sourcelens.llm.substring_dedup import remove_repeated_passages


def test_frequent_lines(table, odd_texts):
    texts = [*odd_texts, "École\nx", "école\nX ", "\tx\nÉCOLE", "x"]
    docs = table(texts)
    found = {r.doc_id: r for r in drop_frequent_lines(docs, min_documents=3).collect()}
    assert sorted(map(str, found.values())) == sorted(map(str, drop_frequent_lines(docs, min_documents=3, documents_per_task=1).collect()))

    def key(line):
        return line.encode().strip().lower()

    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    assert counts[b"x"] == 4
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < 3]
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert found[i].text == (None if text is None else "\n".join(kept))
        assert (found[i].row, found[i].size) == ("own", -1)


def test_frequent_lines_in_repeated_rows(table):
    docs = table(["a\nb"] * 4 + ["b"], ids=[1, 1, 1, None, None])
    assert sorted(r.text for r in drop_frequent_lines(docs, min_documents=5).collect()) == ["", *["a"] * 4]
    assert drop_frequent_lines(table([])).collect() == []


def plain_passages(texts, ids, window):
    first, out = {}, []
    for i in sorted(range(len(texts)), key=lambda i: (ids[i] is None, ids[i] or 0)):
        words = (texts[i] or "").encode().split()
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), ids[i])
    for text, id_ in zip(texts, ids):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] != id_:
                gone[at : at + window] = [True] * window
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((id_, None if text is None else kept, len(words), sum(gone)))
    return sorted(out, key=str)


def test_repeated_passages(table, odd_texts):
    ids = [5 * (i * 7 % len(odd_texts)) for i in range(len(odd_texts))]
    for window in (50, 7, 1):
        found = remove_repeated_passages(table(odd_texts, ids), window=window)
        assert sorted(map(tuple, found.collect()), key=str) == plain_passages(odd_texts, ids, window)


def test_passages_of_rows_that_share_an_id_or_have_none(table):
    passage = " ".join(map(str, range(60)))
    texts, ids = [passage, passage, passage + " more", "x " + passage], [4, 4, None, 4]
    found = remove_repeated_passages(table(texts, ids))
    assert sorted(map(tuple, found.collect()), key=str) == plain_passages(texts, ids, 50)
    assert remove_repeated_passages(table([])).collect() == []


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(table, odd_texts):
    ids = [100 - i for i in range(len(odd_texts))]
    found = {r.doc_id: r for r in simhash.near_duplicates(table(odd_texts, ids)).collect()}
    prints = {i: plain_simhash(t) for i, t in zip(ids, odd_texts)}
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            group[a] = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 3)
    for i in ids:
        assert found[i].simhash & (1 << 64) - 1 == prints[i]
        assert found[i].component_id == group[i]
    kept = simhash.keep_one_of_each(table(odd_texts, ids)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values())) and kept[0].row == "own"


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 12)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 62, k)) for c in centres for k in (0, 1, 1, 2, 2, 3, 4, 5, 6) for _ in range(6)])
    links = simhash.fingerprint_links(spark.createDataFrame([(int(p),) for p in prints], "p long"), block_rows=16).collect()

    def groups(pairs):
        root = {int(p): int(p) for p in prints}
        for _ in range(40):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    close = [(int(a), int(b)) for a in prints for b in prints if a < b and (int(a) ^ int(b)).bit_count() <= 3]
    assert groups([tuple(r) for r in links]) == groups(close)


def test_dense_blocks_give_few_links():
    block = np.array([1 << i for i in range(40)] + [0], np.int64)
    a, b = simhash.linked(block, block, 3)
    assert len(a) <= 2 * len(block) and set(a) | set(b) == set(block)


def test_one_row_stays_of_repeated_and_null_ids(table):
    docs = table(["a b c d"] * 3 + [None, ""], ids=[1, 1, None, None, None])
    assert sorted((r.doc_id is None, r.text or "") for r in simhash.keep_one_of_each(docs).collect()) == [(False, "a b c d"), (True, "")]
    assert simhash.keep_one_of_each(table([])).collect() == []
