"""The chain of stages from raw documents to packed sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sourcelens.llm.word_tokens import tokenizer_file

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def finished(spark, sf001, tmp_path_factory):
    """Good documents, and made-up ones among them: copies, a menu line that all share, junk, null and empty texts.

    The first run stops in its fourth stage; the second goes on from there.
    """
    folder, location = str(tmp_path_factory.mktemp("documents")), str(tmp_path_factory.mktemp("run") / "corpus")
    good = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").orderBy("doc_id").limit(40).collect()]
    texts = [f"Home | About us\n{t}" for t in good] + [f"Home | About us\n{good[0]}"] * 3 + [None, "", "one", "$$$ ### " * 100]
    rows = [(i, t, None, random.Random(i).choice(["a", "b", None]), None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    calls = Counter()

    def counted(name, stage):
        def call(*args):
            calls[name] += 1
            if name == names[3] and calls[name] == 1:
                raise RuntimeError("stopped")
            return stage(*args)

        return call

    names = [name for name, _ in corpus_pipeline.STAGES]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", [(n, counted(n, s)) for n, s in corpus_pipeline.STAGES])
        with pytest.raises(RuntimeError, match="stopped"):
            corpus_pipeline.run(spark, folder, location)
        packed = corpus_pipeline.run(spark, folder, location)
        assert calls == {**dict.fromkeys(names, 1), names[3]: 2}
        stages = [spark.read.parquet(path) for _, path in sorted(corpus_pipeline._finished(spark, location).items())]
        return texts, stages, packed.collect()


def test_stages_take_effect(finished):
    texts, stages, _ = finished
    assert all(s.columns == COLUMNS for s in stages[:4])
    good, lines, distinct, mixed = (s.collect() for s in stages[:4])
    assert len(good) > 30 and max(r.doc_id for r in good) < 43
    assert all("Home | About us" not in r.text and r.n_chars == len(r.text) for r in lines)
    assert {r.doc_id for r in distinct} == {r.doc_id for r in lines} - {40, 41, 42}
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in distinct}


def test_sequences_hold_the_ids_of_all_copies(spark, finished):
    _, stages, packed = finished
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    expected = Counter((r.doc_id, *tokenizer.encode(r.text, add_special_tokens=False).ids, 1) for r in stages[3].collect())
    copies, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.copy_id, r.piece)):
        copies[r.doc_id, r.copy_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length, len(r.ids)))
    assert Counter((doc, *ids) for (doc, _), ids in copies.items()) == expected
    for pieces in sequences.values():
        end = 0
        for offset, length, n_ids in sorted(pieces):
            assert offset == end and length == n_ids
            end += length
        assert end <= 4096
