"""Operators on tokens: word-wise encoding, files, packing, counts and quality measures."""

from __future__ import annotations

import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sourcelens.llm import fertility, packing, token_files, unigram_tokens, word_tokens
from sourcelens.llm.word_tokens import bpe_words, tokenizer_file


PROSE = "The river had risen in the night and the lower fields lay under brown water, so the men walked along the old wall to reach the farm. Nobody spoke of the bridge until they saw that its middle arch was gone. Then one of them laughed, put down his bag and asked who could still swim as well as he once did when school let out early."


@pytest.fixture(scope="module")
def whole_text_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encode_like_whole_texts(whole_text_ids):
    """Made-up strings of what could combine across a cut: accents, apostrophes, digits, special tokens."""
    parts = ["a", "B", "H", "I", "S", "1", "9", ".", ",", "'", "'s", "'T", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "=", "-", " ", "\n", "\x00", "\u001c"]
    parts += ["\u0331", "\u0308", "\u0307", "\u05b0", "\u0338", "\u00a0", "é", "É", "İ", "Σ", "ß", "中", "²", "½", "٣", "😀"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    table = bpe_words(tokenizer_file("word_bpe_49k.json"), 1)
    assert table.fold
    for text, rows in zip(texts, table.rows([t.encode() for t in texts]), strict=True):
        assert [*table.ids(rows), 1] == whole_text_ids(text)


def test_a_full_word_table_keeps_the_words_met_most(monkeypatch, whole_text_ids):
    monkeypatch.setattr(word_tokens, "TABLE_BYTES", 40_000)
    table = word_tokens._bpe_words(tokenizer_file("word_bpe_49k.json"), 1)
    encoded, encode = [], table.encode
    table.encode = lambda words: encoded.extend(words) or encode(words)
    for i in range(60):
        texts = [f"river bridge {'x' * i} " + " ".join(f"w{chr(97 + i % 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}q" for k in range(60)), "old wall " * 9]
        for text, rows in zip(texts, table.rows([t.encode() for t in texts]), strict=True):
            assert [*table.ids(rows), *table.ids(np.zeros(1, int))] == whole_text_ids(text)
        assert table.memory.sum() < 60_000
    assert encoded.count("river") == encoded.count("wall") == 1
    assert len(encoded) > len(table.known) + 1000


def test_token_files_round_trip(spark, table, odd_texts, whole_text_ids, tmp_path):
    ids = [3 * (i * 11 % len(odd_texts)) for i in range(len(odd_texts))]
    token_files.write_token_files(table(odd_texts, ids), f"{tmp_path}/t", tokenizer_file("word_bpe_49k.json"))
    read = token_files.read_token_files(spark, f"{tmp_path}/t")
    rows = read.withColumn("crc", token_files.ids_crc32("ids")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(zip(ids, odd_texts)), strict=True):
        expected = whole_text_ids(text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(expected), expected)
        assert row.crc == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_token_files_where_a_task_writes_several(spark, table, odd_texts, whole_text_ids, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        token_files.write_token_files(table(odd_texts), f"{tmp_path}/t", tokenizer_file("word_bpe_49k.json"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    sizes = [len(whole_text_ids(t)) for t in odd_texts]
    starts = [r.start for r in token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect()]
    assert starts == [sum(sizes[:i]) for i in range(len(sizes))]


def test_repeated_runs_among_millions_of_words():
    words = np.arange(4_500_000)
    assert fertility.repeated_words(words) == 0
    words[-5:] = words[:5]
    assert fertility.repeated_words(words) == 10
    assert fertility.repeated_words(np.array([1, 2, 3, 1, 2, 3, 4])) == 6


def test_token_files_of_no_documents(spark, table, tmp_path):
    token_files.write_token_files(table([]), f"{tmp_path}/t", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{tmp_path}/t").collect() == []


def check_sequences(rows, capacity):
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset, r.length)), key=lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= capacity


def test_packed_pieces_cover_every_text(table, odd_texts, whole_text_ids):
    pieces = packing.cut_into_pieces(table(odd_texts + odd_texts[:3]), tokenizer_file("word_bpe_49k.json"), capacity=256)
    rows = packing.pack(pieces, capacity=256).collect()
    check_sequences(rows, 256)
    for i, text in enumerate(odd_texts):
        ids, own = whole_text_ids(text), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(256, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 256))]
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + 256], "<u4").tobytes()) for r in own)


@pytest.mark.parametrize("lengths", [[1] * 3000, [51] * 40, [100, 100, 1, 99, 50, 50], list(np.random.default_rng(1).integers(1, 101, 4000))])
def test_packing_needs_few_sequences(spark, lengths):
    rows = packing.pack(spark.createDataFrame([(int(x),) for x in lengths], "length long"), capacity=100).collect()
    assert len(rows) == len(lengths)
    check_sequences(rows, 100)
    least = max(-(-sum(lengths) // 100), sum(x > 50 for x in lengths))
    assert len({r.sequence_id for r in rows}) <= 1.03 * least + 1


def test_packing_odd_lengths(spark):
    rows = packing.pack(spark.createDataFrame([(None,), (0,), (5,), (101,)], "length long"), capacity=100).collect()
    assert {r.length: r.sequence_id is None for r in rows} == {None: False, 0: False, 5: False, 101: True}
    assert packing.pack(spark.createDataFrame([], "length long")).collect() == []


def test_unigram_counts_equal_plain_dynamic_programming():
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "aba": -3.9, "bb": -3.0, "c": -4.0, "abc": -5.0}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abcé", repeat=n)][:3000]
    unknown = min(scores.values()) - unigram_tokens.UNKNOWN_PENALTY

    def best(word):
        splits = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(splits[end - 1][0] + unknown, end - 1, splits[end - 1][1] + size)]
            options += [(splits[i][0] + scores[word[i:end]], -i, splits[i][1] + 1) for i in range(end) if word[i:end] in scores]
            top = max(o[0] for o in options)
            splits.append(next((s, n) for s, _, n in sorted(options, key=lambda o: -o[1]) if s == top))
        return splits[-1]

    def score_with(word, count):
        """The best score of any split into exactly ``count`` tokens."""
        table = {(0, 0): 0.0}
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            steps = [(end - 1, size, unknown)] + [(i, 1, scores[word[i:end]]) for i in range(end) if word[i:end] in scores]
            for i, n, s in steps:
                for (at, had), value in list(table.items()):
                    if at == i:
                        table[end, had + n] = max(table.get((end, had + n), -1e9), value + s)
        return table.get((len(word), count))

    for word, count in zip(words, unigram_tokens.token_counts(words, scores, 3)):
        assert score_with(word, count) == pytest.approx(best(word)[0])


def unigram_model(scores):
    """A SentencePiece model file with these pieces and scores, which spells unknown letters in bytes."""

    def field(number, value):
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        if isinstance(value, float):
            return varint(number << 3 | 5) + struct.pack("<f", value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    unknown, control, byte, unigram = 2, 3, 6, 1
    pieces = [("<unk>", 0.0, unknown), ("<s>", 0.0, control), ("</s>", 0.0, control), *((f"<0x{b:02X}>", 0.0, byte) for b in range(256))]
    pieces += [(p, s, 1) for p, s in scores.items()]
    body = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    return body + field(2, field(3, unigram) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 1) + field(5, 1))


def test_unigram_counts_follow_the_models_own_scores(table):
    rng = random.Random(12)
    pieces = ["▁", *"abc", *("".join(rng.choices("abc", k=rng.randrange(2, 5))) for _ in range(40)), "▁ab", "▁abc"]
    model = unigram_model({p: -9 * rng.random() - 1 for p in pieces})
    texts = [" ".join("".join(rng.choices("abcé中", [9, 9, 9, 1, 1], k=rng.randrange(1, 12))) for _ in range(30)) for _ in range(40)]
    library = SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r.n_tokens for r in unigram_tokens.count_tokens(table(texts), model).collect()}
    assert found == {i: len(library.encode(t)) for i, t in enumerate(texts)}


def test_unigram_counts_of_documents(table, odd_texts):
    rows = unigram_tokens.count_tokens(table(odd_texts), tokenizer_file("piece_bpe_32k.model")).collect()
    assert [r.n_words for r in sorted(rows)] == [len((t or "").encode().split()) for t in odd_texts]
    assert all((r.n_tokens >= r.n_words) and (r.n_tokens == 0) == (r.n_words == 0) for r in rows)


def test_quality_measures(table, odd_texts):
    texts = [*odd_texts, PROSE * 2, PROSE + " zu viel", " ".join(w.upper() + "!!" for w in PROSE.split()), "buy now " * 60, "|".join(PROSE)]
    rows = {r.doc_id: r for r in fertility.judge_quality(table(texts), tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)} if len(runs) < 2000 else None
        lines = [x for x in (text or "").split("\n") if x.encode().strip()]
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert rows[i].n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
        if repeated is not None:
            assert rows[i].n_repeat_words == len(repeated)
            assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    n = len(odd_texts)
    assert [rows[i].kept for i in range(n, n + 5)] == [False, True, False, False, False]
    kept = fertility.keep_good_documents(table(texts), tokenizer_file("piece_bpe_32k.model")).collect()
    assert {r.doc_id for r in kept} == {i for i, r in rows.items() if r.kept}


def test_bands_by_language(table):
    strict = fertility.BANDS | {"xx": fertility.Band(0, 0.1, 1, 0)}
    docs = table([PROSE, PROSE]).selectExpr("doc_id", "text", "if(doc_id = 0, 'xx', 'yy') AS lang")
    model = tokenizer_file("piece_bpe_32k.model")
    assert {r.doc_id for r in fertility.keep_good_documents(docs, model, lang="lang", bands=strict).collect()} == {1}


def test_junk_near_prose_is_rejected(table):
    """Made-up junk: prose with symbols stuck to its words, and random letters."""
    rng = random.Random(7)
    words = PROSE.split()
    stuck = " ".join(w + rng.choice(["$$$", "%%%", "&&&", "###", "***"]) * (rng.random() < 0.5) for w in words)
    letters = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 10))) for _ in range(200))
    rows = fertility.judge_quality(table([PROSE, stuck, letters]), tokenizer_file("piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert rows[1].token_entropy > 5.1 and rows[2].chars_per_token > 1.3
    assert [(r.base_failed, r.kept) for r in rows] == [(False, True), (False, False), (False, False)]


def test_every_script_has_a_band(table):
    """Made-up pages of numbers, symbols and emoji are rejected; Armenian and Georgian prose stays, with a Latin letter or without."""
    rng = random.Random(2)
    armenian = "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ ու իրավունքներով։ Նրանք ունեն բանականություն ու խիղճ և միմյանց պետք է եղբայրաբար վերաբերվեն։"
    georgian = "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი და ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით."
    numbers = " ".join(str(rng.randrange(10**6)) for _ in range(200))
    symbols = " ".join("".join(rng.choices("!#$%&()*+,-./:;<=>?@[]^_{|}~", k=rng.randrange(2, 7))) for _ in range(200))
    faces = " ".join("".join(chr(rng.randrange(0x1F600, 0x1F640)) for _ in range(3)) for _ in range(100))
    texts = [numbers, symbols, faces, f"{numbers} a", armenian, f"{armenian} A", georgian, "·" * 400]
    rows = fertility.judge_quality(table(texts), tokenizer_file("piece_bpe_32k.model"), min_words=1).orderBy("doc_id").collect()
    assert [r.script for r in rows] == ["none", "none", "none", "latin", "other", "other", "other", "none"]
    assert [r.kept for r in rows] == [False] * 4 + [True] * 3 + [False]


def test_band_fitted_to_good_documents(spark):
    good = spark.createDataFrame([(2 + i / 1000, 5 + i / 1000 if i else None) for i in range(1001)], "chars_per_token double, token_entropy double")
    old = fertility.Band(1, 9, 0.1, 4)
    assert fertility.fit_band(good, old, loss=0.1) == fertility.Band(2.1, 9, 0.1, 5.1)
    assert fertility.fit_band(good.limit(0), old) == old
