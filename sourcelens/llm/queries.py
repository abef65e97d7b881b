"""The operators applied to the tables of a data folder, each with its production settings.

Every function takes the session and the folder and returns one row per document, page
or piece: what was decided, with digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.llm import (
    exact_dedup,
    fertility,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    simhash,
    substring_dedup,
    token_files,
    unigram_tokens,
    url_filter,
)
from sourcelens.llm.word_tokens import tokenizer_file
from sourcelens.session import work_location

END_ID = 1


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def _text_sha256(text: str = "text") -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by repetition and tokeniser fertility, with the measures behind it."""
    return fertility.judge_quality(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has."""
    cut = substring_dedup.remove_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", _text_sha256().alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by its SimHash."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def frequent_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten documents or more share."""
    cut = line_dedup.drop_frequent_lines(_documents(spark, folder))
    return cut.select("doc_id", "n_lines", "n_dropped", _text_sha256().alias("kept_sha256"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    location = work_location(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), location, tokenizer_file("word_bpe_49k.json"), END_ID)
    tokens = token_files.read_token_files(spark, location)
    return tokens.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 4096 tokens."""
    return packing.pack(packing.cut_into_pieces(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), END_ID))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 by source takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    plan = mixing.plan_mix(mixing.with_word_counts(docs).drop("text"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of words and unigram tokens in every document."""
    return unigram_tokens.count_tokens(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model")).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its url: by rule where one fits, else by its words."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return url_filter.judge_urls(pages, block=("net/", "example.com/de/"), allow=("example.net/en/", "org/fr/"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal up to white space, and which one of each group stays."""
    return exact_dedup.find_exact_copies(_documents(spark, folder))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return lexical_search.search(_documents(spark, folder), items)
