"""Exact deduplication by polynomial fingerprints that are put together from pieces.

A text is equal to another if both are the same after every run of ASCII white space has
become one space. Its fingerprint is its bytes read as the digits of a number in a large base,
modulo a prime, for two bases. The pieces of a text can be hashed apart: each
piece's hash is shifted by the bytes after it, and the sum of all is the
text's fingerprint. So one huge text is hashed by many tasks, and Spark's
ordinary sum puts it together.

Fingerprints only name candidates. Texts that share one are compared with the first of
them piece by piece, as the joined pieces stream by, and those that differ form a class of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcelens.session import work_location

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
PIECE_BYTES = 1 << 20
# So many copies are compared with one copy of their first text; larger groups get several.
COPIES_PER_TASK = 1000


def normalised(text: Column) -> Column:
    """The text with one space for each run of ASCII white space; null counts as empty."""
    # A single space is already right and is no match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def powers(base: int, n: int, prime: int = PRIME) -> np.ndarray:
    """``base`` to the power of n-1, ..., 1, 0, modulo ``prime``."""
    found = np.ones(1, np.int64)
    while len(found) < n:
        found = np.concatenate([found * pow(base, len(found), prime) % prime, found])
    return found[len(found) - n :]


def _shifted_hashes(bases: tuple[int, int], prime: int, piece_bytes: int):
    @F.arrow_udf("a long, b long")
    def hashes(pieces: pa.Array, bytes_after: pa.Array) -> pa.Array:
        """Each piece's hash for both bases, shifted by the number of bytes after it in its text."""
        pieces = pieces.cast(pa.large_binary())
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int64)[pieces.offset : pieces.offset + len(pieces) + 1].tolist()
        data = np.frombuffer(data or b"", np.uint8)
        after, columns = bytes_after.to_pylist(), []
        for base in bases:
            table = powers(base, piece_bytes, prime)
            # Below 2^8 * 2^31 * 2^20, so the sum fits.
            sums = [int(np.dot(data[i:j], table[piece_bytes - j + i :])) for i, j in zip(offsets, offsets[1:])]
            columns.append(pa.array([s * pow(base, n, prime) % prime if n else s % prime for s, n in zip(sums, after)], pa.int64()))
        return pa.StructArray.from_arrays(columns, ["a", "b"])

    return hashes


def _pieces(docs: DataFrame, doc_id: str, text: str, piece_bytes: int, hashes) -> DataFrame:
    """(row, id, text_sha256, size, at, content, a, b): every text in pieces with their shifted hashes."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), normalised(F.col(text)).alias("text"))
    rows = rows.select("row", "id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("content"))
    rows = rows.withColumn("size", F.octet_length("content").cast("long"))
    columns = ["row", "id", "text_sha256", "size", "at", "content"]
    whole = rows.where(F.col("size") <= piece_bytes).withColumn("at", F.lit(0)).select((2 * F.col("row")).alias("row"), *columns[1:])
    # The pieces of long texts are dealt to all tasks.
    cut = rows.where(F.col("size") > piece_bytes).withColumn("at", F.explode(F.expr(f"sequence(0, CAST((size - 1) div {piece_bytes} AS INT))")))
    cut = cut.withColumn("content", F.expr(f"substring(content, at * {piece_bytes} + 1, {piece_bytes})"))
    cut = cut.select((2 * F.col("row") + 1).alias("row"), *columns[1:]).repartition("row", "at")
    both = whole.unionByName(cut)
    after = F.greatest(F.lit(0), F.col("size") - (F.col("at") + 1) * F.lit(piece_bytes)).cast("long")
    return both.withColumn("hash", hashes("content", after)).select(*columns, "hash.a", "hash.b")


def _stored(table: DataFrame, location: str) -> DataFrame:
    table.write.option("compression", "zstd").parquet(location)
    return table.sparkSession.read.parquet(location)


def _unequal(pieces: DataFrame, prints: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows whose text differs from the first of those with the same fingerprint, found piece by piece."""
    shared = groups.where("copies > 1").withColumn("deals", F.ceil(F.col("copies") / COPIES_PER_TASK).cast("int"))
    others = prints.join(shared, ["a", "b", "size", "turn"]).where("row != first.row")
    others = others.select("row", F.col("first.row").alias("first_row"), F.pmod(F.xxhash64("row"), "deals").cast("int").alias("deal"))
    firsts = shared.select(F.col("first.row").alias("row"), F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("deal"))
    content = pieces.select("row", "at", "content")
    theirs = content.join(firsts, "row").withColumnsRenamed({"row": "first_row", "content": "first_content"})
    compared = content.join(others, "row").join(theirs, ["first_row", "deal", "at"])
    return compared.where("content != first_content").select("row").distinct()


def find_exact_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    bases: tuple[int, int] = BASES,
    prime: int = PRIME,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """One row (``doc_id``, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    Of rows with equal texts, the one with the smallest id stays; rows without an id come
    last, and of rows alike in id any one stays. ``keep_id`` is the id of the row that stays,
    ``group_size`` counts all rows of the group, and ``text_sha256`` is the digest of the
    normalised text. Null texts equal empty ones. Other columns are left out. A small ``prime`` gives
    more candidates and the same result.
    """
    location = work_location(docs.sparkSession, "exact-copies")
    pieces = _stored(_pieces(docs, doc_id, text, piece_bytes, _shifted_hashes(bases, prime, piece_bytes)), f"{location}/pieces")
    prints = pieces.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("text_sha256").alias("text_sha256"),
        F.first("size").alias("size"),
        *((F.sum(c) % F.lit(prime)).alias(c) for c in ("a", "b")),
    )
    # Rows found unequal to the first of their group meet again in the next turn, without it.
    prints = _stored(prints.withColumn("turn", F.lit(0)), f"{location}/prints-0")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    for turn in range(1, 1 << 31):
        groups = prints.groupBy("a", "b", "size", "turn").agg(F.count("*").alias("copies"), F.min(order).alias("first"))
        groups = _stored(groups, f"{location}/groups-{turn}")
        unequal = _stored(_unequal(pieces, prints, groups.where(F.col("turn") == turn - 1)), f"{location}/unequal-{turn}")
        if unequal.isEmpty():
            break
        later = unequal.withColumn("later", F.lit(turn))
        prints = prints.join(later, "row", "left").withColumn("turn", F.coalesce("later", "turn")).drop("later")
        prints = _stored(prints, f"{location}/prints-{turn}")
    return prints.join(groups, ["a", "b", "size", "turn"]).select(
        F.col("id").alias(doc_id),
        F.col("first.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
