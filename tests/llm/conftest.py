"""Small tables of documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, size long, tag string"


def rows_of(texts, ids=None, sources=None):
    """Rows with extra columns whose names an operator might use itself."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["a"] * len(texts) if sources is None else sources
    return [(i, t, None, s, None if t is None else len(t), "own", 7, -1, None) for i, t, s in zip(ids, texts, sources)]


@pytest.fixture(scope="session")
def table(spark):
    def make(texts, ids=None, sources=None):
        return spark.createDataFrame(rows_of(texts, ids, sources), SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, blank, one word, other scripts, repeats, copies and one very long text."""
    rng = random.Random(3)
    words = ["able", "been", "Cat", "dès", "Éve", "fog", "go,", "hat.", "ink", "jam", "Σας", "中文", "x" * 40]

    def prose(n):
        return " ".join(rng.choice(words) + (rng.choice("\n\t ") if rng.random() < 0.1 else "") for _ in range(n))

    shared = prose(70)
    texts = [None, "", " \n\t ", "one", "one", "menu\n MENU \nmenu\x0b", shared, shared, f"{prose(30)} {shared} {prose(20)}", prose(30_000), "é\u001c\u00a0ß"]
    return texts + [prose(rng.randrange(1, 120)) for _ in range(12)] + [shared + " end", "same " * 200]
