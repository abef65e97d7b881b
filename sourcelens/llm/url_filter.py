"""URL filtering by host and path words.

Rules come first: the longest rule that fits a url decides. All other urls are scored by the
words in them. Hosts run words together, so each name is split into the words that are
likeliest under the word frequencies of the pages themselves (a unigram model, solved by
Viterbi). A multinomial naive Bayes model then weighs the words of host and path.

The model learns from the urls at hand: those with a word from a short list of unwanted
words are its examples of what to block, the others of what to allow. It so finds
further words that keep company with the listed ones.

Word counts and weights are tables without a bound on their size. Urls are judged in
batches, and a task gets only the entries that occur in its batch.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcelens.session import checkpoint_root

# Words that mark advertising, gambling, adult and spam sites.
UNWANTED = (
    "ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loans", "lottery", "payday",
    "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "tracking", "viagra", "warez", "xxx",
)
BATCH_URLS = 1000
# No longer run of letters counts as a word; a longer name is split into several.
LONGEST_WORD = 40
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first :// up to /, ? or #, with A-Z lower-cased; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.com/de/``) for the host or a parent of it and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class Segmenter:
    """Splits letters that run together into the likeliest words."""

    def __init__(self, counts: dict[str, int], total: int | None = None):
        """``total`` is that of all words, where ``counts`` has only those that can occur."""
        total = total or sum(counts.values()) or 1
        self.scores = {w: math.log(n / total) for w, n in counts.items() if n}
        # A string that is no word gets less likely tenfold with each letter.
        self.unknown = [math.log(10 / total) - n * math.log(10) for n in range(LONGEST_WORD + 1)]
        self.split = functools.lru_cache(maxsize=200_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = ((best[i] + self.scores.get(name[i:end], self.unknown[end - i]), i) for i in range(max(0, end - LONGEST_WORD), end))
            score, start = max(options)
            best.append(score)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return tuple(reversed(words))

    def words(self, names: Sequence[str]) -> list[str]:
        """The words of all names; those of a name marked with / are marked as well."""
        return [name[: name.startswith("/")] + w for name in names for w in self.split(name.removeprefix("/"))]


def names_of(host: Column, path: Column) -> Column:
    """The runs of letters in host and path, in lower case; those of the path are marked with /."""
    own, below = (F.regexp_extract_all(F.lower(part), F.lit("([a-z]+)")) for part in (host, path))
    return F.concat(own, F.transform(below, lambda name: F.concat(F.lit("/"), name)))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) for all words of up to 40 letters A-Z in the only column of ``texts``."""
    words = texts.toDF("text").select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"(?<![a-z])[a-z]{{1,{LONGEST_WORD}}}+(?![a-z])"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def learn_weights(examples: DataFrame) -> tuple[float, DataFrame]:
    """Naive Bayes log odds for blocking: the prior, and (word, weight) for every word.

    ``examples`` has an array ``words`` and a boolean ``block``. With examples of one
    kind only, that kind always wins.
    """
    kinds = {r["block"]: r["count"] for r in examples.groupBy("block").count().collect()}
    prior = math.log((kinds.get(True, 0) + 1e-9) / (kinds.get(False, 0) + 1e-9))
    per_word = examples.select("block", F.explode("words").alias("word")).groupBy("word")
    counts = per_word.agg(F.count_if("block").alias("block"), F.count_if(~F.col("block")).alias("allow"))
    total = counts.agg(*(F.coalesce(F.sum(k), F.lit(0)) + F.count("*") for k in ("block", "allow"))).first()
    block, allow = (F.log((F.col(k) + 1) / F.lit(float(n or 1))) for k, n in zip(("block", "allow"), total))
    return prior, counts.select("word", (block - allow).alias("weight"))


def _substrings(names: str) -> Column:
    """All runs of letters in ``names`` that can be a word."""
    # Taken from overlapping parts, as a place far into a long name takes long to find.
    step = 100
    parts = f"flatten(transform(array_distinct(transform({names}, y -> ltrim('/', y))), x -> regexp_extract_all(x, '(?=([a-z]{{1,{step + LONGEST_WORD}}}))[a-z]{{1,{step}}}', 1)))"
    pieces = f"transform(sequence(1, least({step}, length(x))), i -> transform(sequence(1, least({LONGEST_WORD}, length(x) - i + 1)), n -> substr(x, i, n)))"
    return F.expr(f"array_distinct(flatten(transform({parts}, x -> flatten({pieces}))))")


def _with_entries(urls: DataFrame, needed: Column, table: DataFrame, name: str, kind: T.DataType, compute) -> DataFrame:
    """``urls`` with a column ``name``: ``compute`` of their column before it and the entries of ``table`` that their batch needs.

    ``needed`` gives the words to look up for each url, ``table`` has a word and its value.
    """
    entries = urls.select(F.col("batch").alias("needed_in"), F.explode(needed).alias("word")).distinct().join(table, "word")
    source, value = urls.columns[-1], table.columns[1]

    def batch(rows: pa.Table, known: pa.Table) -> pa.Table:
        found = dict(zip(known.column("word").to_pylist(), known.column(value).to_pylist()))
        values = pa.array(compute(rows.column(source).to_pylist(), found), pa.float64() if kind == T.DoubleType() else pa.list_(pa.string()))
        return rows.append_column(name, values)

    return urls.groupBy("batch").cogroup(entries.groupBy("needed_in")).applyInArrow(batch, T.StructType([*urls.schema, T.StructField(name, kind)]))


def judge_urls(
    pages: DataFrame,
    block: Sequence[str],
    allow: Sequence[str],
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    unwanted: Sequence[str] = UNWANTED,
) -> DataFrame:
    """(``page_id``, host, path, rule, verdict, block_score) for each row of ``pages``.

    A url that is null or has no :// has neither host nor path; without words, it is allowed.
    ``block_score`` is the model's log odds, also where a rule decides.
    """
    checkpoint_root(pages.sparkSession)
    counts = word_counts(pages.select(html)).checkpoint()
    all_words = counts.agg(F.sum("n")).first()[0] or 0
    least = max(1, all_words // 100_000)
    batches = -(-pages.count() // BATCH_URLS) or 1
    urls = pages.select(
        F.pmod(F.xxhash64(page_id, url), F.lit(batches)).alias("batch"), F.col(page_id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    ).withColumn("names", names_of(F.col("host"), F.col("path")))

    def split(names: list[list[str]], known: dict[str, int]) -> list[list[str]]:
        # Listed words count as known even where no page has them.
        segmenter = Segmenter(known | {w: max(least, known.get(w, 0)) for w in unwanted}, all_words + least * len(unwanted))
        return [segmenter.words(x) for x in names]

    read = _with_entries(urls, _substrings("names"), counts, "words", T.ArrayType(T.StringType()), split).drop("names").checkpoint()
    listed_words = F.array(*(F.lit(mark + w) for w in unwanted for mark in ("", "/")))
    prior, weights = learn_weights(read.select("words", F.arrays_overlap("words", listed_words).alias("block")))

    def score(words: list[list[str]], known: dict[str, float]) -> list[float | None]:
        return [prior + sum(known[w] for w in x) if x else None for x in words]

    scored = _with_entries(read, F.col("words"), weights, "block_score", T.DoubleType(), score)
    judged = scored.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*block, *allow]))
    ruled = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    verdict = F.coalesce(ruled, F.when(F.col("block_score") > 0, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(page_id), "host", "path", "rule", verdict.alias("verdict"), "block_score")
