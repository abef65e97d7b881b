"""Line deduplication: drop lines that many documents share, such as menus and footers.

Lines are compared by their key: ASCII white space stripped at both ends, A-Z
lower-cased. Every document contributes each of its keys once, hashed to 96
bits; the counts combine before the shuffle, so a line found in a third of
all documents costs no task more than any other. Only the frequent keys go back
to the documents that hold them, and texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcelens.session import checkpoint_root

ASCII_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line's bytes, stripped and lower-cased, read as Latin-1.

    ``lower`` alone would also change letters beyond A-Z. Read as Latin-1, the
    bytes of such letters only shift their lead byte, alike for equal letters
    and unlike for different ones (the continuation bytes never change), so two
    keys are equal exactly if the lines are equal up to the case of A-Z.
    """
    return F.lower(F.decode(F.btrim(line, F.lit(ASCII_SPACE)).cast("binary"), "ISO-8859-1"))


def _hashed(line: Column) -> Column:
    key = line_key(line)
    return F.when(key != "", F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


def drop_frequent_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_documents: int = 10, documents_per_task: int = 200_000
) -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_documents`` rows or more.

    Each row counts as a document of its own, also where rows repeat. All
    columns stay, with ``text`` rewritten, and two longs are added, replacing
    columns of these names: ``n_lines`` (before dropping) and ``n_dropped``. Lines
    that are blank never go. A null or empty text has one blank line; null stays
    null. An empty table gives an empty table.

    A line that more than ``documents_per_task`` documents hold meets them in several tasks.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.split(F.coalesce(F.col(text), F.lit("")), "\n").alias("lines"))
    # A row is known by its id and text: rows alike in both lose the same lines, and copies spread over all tasks.
    known = [F.col(f"row.`{doc_id}`"), F.col(f"row.`{text}`")]
    rows = rows.select("row", "lines", F.xxhash64(*known).alias("t1"), F.hash(*known).alias("t2"))
    keys = F.transform("lines", _hashed)
    own = docs.select(F.explode(F.array_distinct(F.transform(F.split(F.col(text), "\n"), _hashed))).alias("key"))
    counts = own.where("key IS NOT NULL").groupBy("key.a", "key.b").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    frequent = counts.select("a", "b", F.ceil(F.col("n") / documents_per_task).alias("deals")).checkpoint()
    # Each hot key stands for at least documents_per_task lines, so their table is smaller than the data by that factor.
    hot = F.broadcast(frequent.where("deals > 1"))
    placed = rows.select("t1", "t2", F.posexplode(keys).alias("at", "key")).where("key IS NOT NULL").select("t1", "t2", "at", "key.a", "key.b")
    placed = placed.join(hot, ["a", "b"], "left").withColumn("deal", F.pmod("t2", F.coalesce("deals", F.lit(1)))).drop("deals")
    frequent = frequent.select("a", "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal"))
    dropped = placed.join(frequent, ["a", "b", "deal"]).groupBy("t1", "t2").agg(F.collect_set("at").alias("dropped"))
    last = F.size("lines") - 1
    kept = F.array_except(F.sequence(F.lit(0), last), "dropped")
    out = (
        rows.join(dropped, ["t1", "t2"], "left")
        .withColumn("kept", F.when(F.col("dropped").isNotNull(), kept))
        .withColumn("shorter", F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    )
    result = {
        text: F.when(F.col("dropped").isNull(), F.col(f"row.`{text}`")).otherwise(F.col("shorter")),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    own_columns = [F.col(f"row.`{c}`") for c in docs.columns if c not in result]
    return out.select(*own_columns, *(c.alias(name) for name, c in result.items())).select(
        *docs.columns, *(c for c in result if c not in docs.columns)
    )
