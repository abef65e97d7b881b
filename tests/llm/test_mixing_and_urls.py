"""Source mixing, Order MinHash and url filtering."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sourcelens.llm import mixing, url_filter
from sourcelens.llm.order_minhash import as_text, likeness, order_minhash


def test_sainte_lague_deals_to_the_highest_quotient():
    rng = random.Random(4)
    for _ in range(60):
        votes = [rng.choice([0, rng.random(), 50 * rng.random()]) for _ in range(rng.randrange(1, 9))]
        seats = rng.randrange(0, 90)
        plain = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * plain[i] + 1), -i))
            plain[best] += 1
        assert mixing.sainte_lague(votes, seats) == plain


def test_targets_stop_at_the_cap():
    assert mixing.capped_targets([100, 100, 10], [1, 2, 3], 3).tolist() == [60.0, 120.0, 30.0]
    assert mixing.capped_targets([10, 0], [1, 2], 3).tolist() == [10.0, 0.0]


def test_mix_comes_near_its_targets(table, odd_texts):
    rng = random.Random(6)
    texts = odd_texts + [" ".join("w" * rng.randrange(1, 5) for _ in range(rng.randrange(1, 900))) for _ in range(120)]
    sources = [rng.choice(["b", "a", "Z", None, "é"]) for _ in texts]
    docs = mixing.with_word_counts(table(texts, sources=sources))
    rows = mixing.plan_mix(docs).collect()
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(5)).collect())
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"] and r["size"] == len((texts[r.doc_id] or "").encode().split())
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    order = ["Z", "a", "b", "é", None]
    expected = mixing.capped_targets([size[s] for s in order], [1, 2, 3, 1, 2], 3)
    assert [target[s] for s in order] == expected.tolist()
    assert all(abs(taken[s] - target[s]) <= 4 * mixing.BLOCK_WORDS for s in order)

    mixed = mixing.mix_documents(table(texts, sources=sources))
    assert mixed.columns == table(texts).columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.encode().split())
    assert {r.doc_id: r.taken for r in rows if r.taken} == dict(words)


def test_small_source_reaches_its_target(table):
    docs = mixing.with_word_counts(table(["w " * 100, "w " * 5000], sources=["a", "b"]))
    small = mixing.plan_mix(docs, weights=(1, 1)).where("source = 'a'").first()
    assert small.target == 300 and abs(small.taken - 300) <= mixing.BLOCK_WORDS


def test_mix_in_many_shards(table, monkeypatch):
    """Small bounds give hundreds of shards, in groups of three; rows without words get shards too."""
    for name, value in {"SHARD_WORDS": 100, "SHARD_ROWS": 2, "GROUP_SHARDS": 3, "BROADCAST_SOURCES": 1}.items():
        monkeypatch.setattr(mixing, name, value)
    rng = random.Random(9)
    texts = ["w " * rng.randrange(200) for _ in range(150)] + [None] * 20
    docs = mixing.with_word_counts(table(texts, sources=[*rng.choices("ab", k=150), *["none"] * 20]))
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4 * mixing.BLOCK_WORDS


def test_mix_of_nothing(table):
    assert mixing.plan_mix(mixing.with_word_counts(table([]))).collect() == []
    assert mixing.mix_documents(table([None, ""])).collect() == []


def test_order_minhash(spark):
    rng = random.Random(8)
    words = [str(rng.randrange(5000)) for _ in range(600)]
    edited, moved = [*words[:400], *(str(i) for i in range(9000, 9200))], words[::-1]
    texts = {"own": " ".join(words), "spaced": "  ".join(words) + "\n", "edited": " ".join(edited), "moved": " ".join(moved), "none": None, "blank": " \n", "one": "1", "long": "a b " * 40_000}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", order_minhash(F.col("text")).alias("s"))
    own = rows.where("name = 'own'").select(F.col("s").alias("own"))
    near = {r.name: r for r in rows.join(own).select("name", "s", as_text(F.col("s")).alias("t"), likeness(F.col("own"), F.col("s")).alias("x")).collect()}
    assert near["spaced"].x == near["own"].x == 1.0 and 0.1 < near["edited"].x < 0.7
    assert near["moved"].x == near["none"].x == near["one"].x == 0.0
    assert near["none"].t == near["blank"].t != near["one"].t
    assert len(near["own"].t) == 8 * len(near["own"].s) <= 512 and len(near["long"].s) > 50


def test_order_minhash_selects_by_the_definition(spark):
    """Slots, numbering and order from the same hashes, written as plain loops."""
    text = " ".join(random.Random(9).choices("abcdef", k=90))
    words = text.split()
    frame = spark.createDataFrame([(i, *words[i : i + 3]) for i in range(88)], "i int, a string, b string, c string")
    runs = {r.i: (r.h % (1 << 64)) >> 31 for r in frame.select("i", F.xxhash64("a", "b", "c").alias("h")).collect()}
    seen, numbered = defaultdict(int), []
    for i in range(88):
        numbered.append((i, runs[i], seen[runs[i]]))
        seen[runs[i]] += 1
    frame = spark.createDataFrame(numbered, "i int, run long, n int").select("i", F.xxhash64("run", "n").alias("h"))
    slots = defaultdict(list)
    for r in frame.collect():
        value = (r.h % (1 << 64)) >> 31
        slots[value >> 27].append((value, r.i))
    chosen = [(slot, [v for _, v in sorted((i, v) for v, i in sorted(own)[:2])]) for slot, own in slots.items()]
    frame = spark.createDataFrame(chosen, "slot long, runs array<long>").select("slot", F.xxhash64("runs").alias("h"))
    expected = sorted(r.slot << 26 | (r.h % (1 << 64)) >> 38 for r in frame.collect())
    found = spark.createDataFrame([(text,)], "text string").select(order_minhash(F.col("text"))).first()[0]
    assert sorted(found) == expected


def test_urls(spark):
    """Made-up hosts; the word lists come from the pages' own text."""
    names = ["river", "garden", "music", "travel", "kitchen", "school"]
    good = [f"https://{a}{b}.example.com/en/{a}.html" for a in names for b in names]
    bad = [f"http://{a}{b}.example.com/win/now" for a in ("casino", "poker", "pills") for b in ("cheap", "bonus", "free")] * 2
    held_out = {"http://cheapbonus.example.com/win": "block", "http://rivermusic.example.org/fr/": "allow", "http://schoolgarden.example.com/": "allow"}
    odd = [None, "no scheme", "://", "HTTP://WWW.X.NET/a?b://c", "http://net", "http://a.example.net/en/x", "http://example.com/de", "http://b.org/fr/#x", "x://y://z/q"]
    urls = [*good, *bad, *held_out, *odd]
    html = " ".join([*names, "cheap", "bonus", "free", "win", "now"] * 9)
    pages = spark.createDataFrame([(i, u, html if i % 2 else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert all(found[i].verdict == ("allow" if u in good else "block") for i, u in enumerate(urls[: len(good) + len(bad)]))
    assert {u: found[urls.index(u)].verdict for u in held_out} == held_out
    assert [(r.host, r.path, r.rule) for r in (found[i] for i in range(len(urls) - len(odd), len(urls)))] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.x.net", "/a", "net/"), ("net", "", None),
        ("a.example.net", "/en/x", "example.net/en/"), ("example.com", "/de", None), ("b.org", "/fr/", "org/fr/"), ("y:", "//z/q", None),
    ]
    assert url_filter.judge_urls(pages.limit(0), [], []).collect() == []


def test_urls_with_unwanted_words_in_the_path_only(spark):
    """Made-up urls on ordinary hosts."""
    names = ["river", "garden", "music", "travel", "kitchen", "school"]
    good = [f"http://{a}.example.org/{b}/notes" for a in names for b in names]
    bad = [f"http://{a}.example.org/casino/poker/bonus" for a in names]
    urls = [*good, *bad, "http://river.example.org/bonus/bonus"]
    html = " ".join([*names, "notes", "casino", "poker", "bonus"] * 9)
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], []).collect()}
    assert [found[i] for i in range(len(urls))] == ["allow"] * len(good) + ["block"] * (len(bad) + 1)


def test_rare_words_split_hosts(spark):
    """Made-up pages where 110,000 words are more frequent than zebra and lion."""
    common = " ".join(f"{i:06}" for i in range(110_000)).translate(str.maketrans("0123456789", "qjxzvkwyfb"))
    urls = ["http://zebralion.org/", *["http://zebrapoker.org/"] * 12, *(f"http://{w}.org/" for w in ("river", "garden", "music", "travel", "kitchen", "school"))]
    pages = spark.createDataFrame([(i, u, common if i > 12 else "" if i else "zebra lion") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], []).collect()}
    assert [found[i] for i in range(len(urls))] == ["block"] * 13 + ["allow"] * 6


def test_segmentation_finds_the_likeliest_words():
    split = url_filter.Segmenter({"free": 50, "dom": 5, "freedom": 60, "bets": 20, "now": 40, "a": 90}).split
    assert (split("freebetsnow"), split("freedom"), split("")) == (("free", "bets", "now"), ("freedom",), ())


def test_long_names_and_long_words(spark):
    """Made-up pages: a word of 25 letters inside a host, and a host of 100,000 letters."""
    long_word = "donaudampfschifffahrtsweg"
    pages = spark.createDataFrame(
        [(1, f"http://casino{long_word}.com/", f"{long_word} casino " * 50), (2, "http://" + "ab" * 50_000 + ".com/", None)], "page_id long, url string, html string"
    )
    counts = dict(url_filter.word_counts(pages.select("html")).collect())
    assert counts == {long_word: 50, "casino": 50}
    assert url_filter.Segmenter(counts).split("casino" + long_word) == ("casino", long_word)
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, (), ()).collect()}
    assert found == {1: "block", 2: "allow"}
