"""Token ids in Parquet files that can be read selectively.

Documents are written in id order, one row each, with their ids as a list
column. The lists are dictionary-encoded, ids and counts that only grow are
delta-encoded (Parquet's second page format), row groups and pages have a set size,
and every page carries its bounds. A reader of a few documents therefore reads
a few pages, and a reader of the counts never touches the ids.

Rows go to ranges of ids, one range a task. A file states where each document starts among
those of its task; a small table beside the files states what to add for each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sourcelens.llm.word_tokens import bpe_words, in_chunks

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10


def _encode(model: bytes, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start, part = bpe_words(model, end_id), 0, None
        for batch in batches:
            at = 0
            for texts in in_chunks(batch.column("text").to_pylist()):
                rows = [np.append(r, 0) for r in table.rows(texts)]
                ids = [table.ids(r) for r in rows]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.record_batch([batch.column("doc_id")[at : at + len(texts)], pa.array(start + ends - sizes), pa.array(sizes), lists], ["doc_id", "start_in_file", "n_tokens", "ids"])
                at, start = at + len(texts), start + int(ends[-1])

    return encode


def write_token_files(docs: DataFrame, location: str, model: bytes, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, with ``end_id`` after each, to ``location``/tokens and /files.

    ``location`` must be new. A null text has only the end id. Rows that share an id
    lie next to each other; rows without an id come first.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(_encode(model, end_id), f"doc_id {id_type}, start_in_file long, n_tokens long, ids array<int>")
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#start_in_file": "false",
    }
    encoded.write.options(**options).parquet(f"{location}/tokens")
    written = docs.sparkSession.read.parquet(f"{location}/tokens").select("doc_id", "start_in_file", "n_tokens", F.col("_metadata.file_name").alias("file"))
    files = written.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.min("start_in_file").alias("first_start"), F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy(F.col("first_id").asc_nulls_first(), "first_start", "file").rowsBetween(Window.unboundedPreceding, -1))
    # A task's later files go on counting where the one before ended.
    files.withColumn("start", F.coalesce(before, F.lit(0)) - F.col("first_start")).coalesce(1).write.parquet(f"{location}/files")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it."""
    tokens = spark.read.parquet(f"{location}/tokens").withColumn("file", F.col("_metadata.file_name"))
    files = spark.read.parquet(f"{location}/files").select("file", F.col("start").alias("file_start"))
    return tokens.join(files, "file").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids, as little-endian unsigned 32-bit integers."""
    values, offsets = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), ids.offsets.to_numpy() * 4
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())
