"""Best-fit packing of documents into sequences of a fixed length.

Packing runs in supersteps. Documents and the gaps of open sequences are sorted
by size over all tasks and dealt out in turn, so that every task gets a fair
sample of both. Each task sweeps its share upwards: a gap takes the largest
document that fits and goes on with what is left of it. Where several documents
want one gap, the larger goes first. The gaps are updated, and the next superstep
deals again with what is left. New sequences open only when a superstep
places next to nothing. Five or six supersteps place everything, in few more
sequences than the tokens alone would fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.llm.word_tokens import bpe_words, in_chunks
from sourcelens.session import checkpoint_root

ROWS_PER_TASK = 20_000
LEAST_PROGRESS = 0.01
ROW_IN_TASK = (1 << 33) - 1


def _pieces(model: bytes, end_id: int, capacity: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bpe_words(model, end_id)
        for batch in batches:
            at = 0
            for texts in in_chunks(batch.column("text").to_pylist()):
                doc, piece, start, length, crc, kept = [], [], [], [], [], []
                for rows in table.rows(texts):
                    ids = table.ids(np.append(rows, 0)).astype("<u4")
                    for k, first in enumerate(range(0, len(ids), capacity)):
                        own = ids[first : first + capacity]
                        for column, value in zip((doc, piece, start, length, crc), (at, k, first, len(own), zlib.crc32(own))):
                            column.append(value)
                        if keep_ids:
                            kept.append(own)
                    at += 1
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array(crc),
                }
                if keep_ids:
                    ends = np.append(0, np.cumsum(length))
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(kept).astype(np.int32)))
                yield pa.record_batch(columns)

    return pieces


def cut_into_pieces(docs: DataFrame, model: bytes, end_id: int = 1, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """The token ids of every text, with ``end_id`` after them, in pieces of at most ``capacity``.

    Only a longer text is cut, and only its last piece is shorter. Returns
    (``doc_id``, piece, start, length, ids_crc32) and, with ``keep_ids``, the ids themselves; a null text
    is the end id alone.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long{', ids array<int>' if keep_ids else ''}"
    cut = rows.mapInArrow(_pieces(model, end_id, capacity, keep_ids), columns)
    return cut.withColumnRenamed("doc_id", doc_id)


def _sweep(capacity: int):
    def sweep(share: pd.DataFrame) -> pd.DataFrame:
        """One task's documents and gaps; documents come back with their place, gaps with what is left of them."""
        share = share.sort_values(["size", "is_gap", "id"], ignore_index=True)
        size, sequence, offset = share["size"].tolist(), [None] * len(share), [None] * len(share)
        waiting = []
        for i, (is_gap, id_) in enumerate(zip(share["is_gap"], share["id"])):
            if not is_gap:
                waiting.append(i)
                continue
            while waiting and size[waiting[-1]] <= size[i]:
                taken = waiting.pop()
                sequence[taken], offset[taken] = id_, capacity - size[i]
                size[i] -= size[taken]
        columns = {"sequence_id": pd.array(sequence, "Int64"), "offset": pd.array(offset, "Int64")}
        return share[["is_gap", "id"]].assign(size=size, **columns)

    return sweep


def pack(pieces: DataFrame, length: str = "length", capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset (both long, replacing columns of these names).

    The pieces of a sequence lie without gaps from offset 0. A null length counts as
    0; a piece longer than ``capacity`` gets no sequence. Equal rows are packed
    each on its own.
    """
    checkpoint_root(pieces.sparkSession)
    spark = pieces.sparkSession
    # Numbered after the checkpoint, so that a lost task numbers its rows alike.
    rows = pieces.select(F.struct("*").alias("row")).checkpoint().withColumn("id", F.monotonically_increasing_id())
    sizes = rows.select(F.lit(False).alias("is_gap"), "id", F.coalesce(F.col(f"row.`{length}`"), F.lit(0)).cast("long").alias("size"))
    left, gaps = sizes.where(F.col("size") <= capacity), None
    placed, opened, before = [], 0, None
    totals = [F.count("*").alias("n"), F.sum("size").alias("size"), F.count_if(F.col("size") > capacity // 2).alias("large"), F.min("size").alias("least")]
    while (now := left.agg(*totals).first())["n"]:
        if before is None or before - now["size"] <= LEAST_PROGRESS * before:
            more = max(1, -(-now["size"] // capacity), now["large"])
            fresh = spark.range(opened, opened + more).select(F.lit(True).alias("is_gap"), "id", F.lit(capacity).cast("long").alias("size"))
            gaps, opened = fresh if gaps is None else gaps.union(fresh), opened + more
        before = now["size"]
        tasks = -(-now["n"] // ROWS_PER_TASK)
        pool = left.union(gaps.where(F.col("size") >= now["least"])).repartitionByRange("size", "is_gap", "id").sortWithinPartitions("size", "is_gap", "id")
        dealt = pool.withColumn("task", F.pmod(F.monotonically_increasing_id().bitwiseAND(ROW_IN_TASK), F.lit(tasks)))
        swept = dealt.groupBy("task").applyInPandas(_sweep(capacity), "is_gap boolean, id long, size long, sequence_id long, offset long").checkpoint()
        placed.append(swept.where("sequence_id IS NOT NULL").select("id", "sequence_id", "offset"))
        left = swept.where("NOT is_gap AND sequence_id IS NULL").select("is_gap", "id", "size")
        gaps = swept.where("is_gap AND size > 0").select("is_gap", "id", "size")
    places = spark.createDataFrame([], "id long, sequence_id long, offset long")
    for step in placed:
        places = places.union(step)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return rows.join(places, "id", "left").select(*(F.col(f"row.`{c}`") for c in own), "sequence_id", "offset")
