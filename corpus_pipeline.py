"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, as a table of documents (doc_id, text, lang,
source, n_chars), and is written before the next one reads it, so a lost executor
never sets back more than one stage, and a run that stopped goes on after its last finished
stage. The last stage returns one row for each piece of a sequence: its token ids, where they
lie in which sequence, and the document they come from. A document that the mix takes more
than once, or in part, is packed as often; ``copy_id`` tells these copies apart.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.llm import fertility, line_dedup, mixing, packing, simhash
from sourcelens.llm.queries import END_ID
from sourcelens.llm.word_tokens import tokenizer_file
from sourcelens.session import work_location


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents and those whose tokens are not those of prose."""
    return fertility.keep_good_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that ten documents or more share."""
    return _recounted(line_dedup.drop_frequent_lines(docs).select(*docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group within 3 bits of SimHash over 3-word shingles."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight, some of them more than once."""
    return _recounted(mixing.mix_documents(docs))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 4096 tokens, which are the ids of their pieces in order of ``offset``."""
    copies = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("copy_id")).alias("key"), "text")
    pieces = packing.cut_into_pieces(copies, tokenizer_file("word_bpe_49k.json"), END_ID, doc_id="key", keep_ids=True)
    return packing.pack(pieces.select("key.*", *pieces.drop("key").columns))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("SimHash near-dedup", near_duplicates),
    ("mixing sources to target weights", source_mix),
    ("best-fit packing", sequence_packing),
]


def _finished(spark: SparkSession, location: str) -> dict[int, str]:
    """The folder of every finished stage, by number."""
    try:
        rows = spark.read.schema("number int, path string").parquet(f"{location}/finished").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.number: r.path for r in rows}


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """All stages over the folder's documents.

    Results go to ``location``, by default a new folder in the session's shared one. Given the location of
    a run that stopped, over the same documents, the stages that it finished are taken from there.
    """
    location = location or work_location(spark, "corpus")
    finished = _finished(spark, location)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        if number not in finished:
            finished[number] = f"{location}/{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(finished[number])
            log = spark.createDataFrame([(number, finished[number])], "number int, path string")
            log.coalesce(1).write.mode("append").parquet(f"{location}/finished")
        docs = spark.read.parquet(finished[number])
    return docs
