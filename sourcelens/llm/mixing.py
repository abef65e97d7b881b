"""Mixing sources to target weights in blocks of equal size.

Every source has a share of the mix by weight, but no source repeats more often than
allowed; what it cannot fill goes to the others. Sources are split into shards of
bounded size. Blocks of equally many words are then allotted by highest quotients
(Sainte-Laguë), which gives whole quotas that add up exactly: first to groups of a thousand shards,
then, in tasks of their own, to the shards of each group. A shard lays
out its documents in a seeded order, repeats them as often as the quota covers all of its
words, and takes the rest as one run of words from a seeded start; so at most two
documents of a shard are cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from sourcelens.session import checkpoint_root

BLOCK_WORDS = 32
SHARD_WORDS = 1_000_000
SHARD_ROWS = 200_000
GROUP_SHARDS = 1_000
BROADCAST_SOURCES = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> np.ndarray:
    """Targets by weight that sum to all sizes, none above ``max_repeats`` times its own size."""
    caps, weights = max_repeats * np.array(sizes, float), np.array(weights, float)
    targets, free, rest = np.zeros(len(caps)), caps > 0, float(sum(sizes))
    while free.any():
        share = rest * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        rest -= caps[over].sum()
        free &= ~over
    return targets


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """``seats`` dealt one by one to the highest ``vote / (2 * seats so far + 1)``; ties go to the first.

    A common divisor finds nearly all seats at once, so the cost is independent of their number.
    """
    votes = np.array(votes, float)
    if not seats or not votes.sum():
        return [0] * len(votes)
    dealt = np.maximum(np.floor(votes * (seats - len(votes)) / votes.sum() - 0.5), 0).astype(np.int64)
    queue = [(-v / (2 * int(n) + 1), i) for i, (v, n) in enumerate(zip(votes, dealt)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(dealt.sum())):
        _, i = queue[0]
        dealt[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * int(dealt[i]) + 1), i))
    return dealt.tolist()


def _deal_to_shards(max_repeats: int, seed: int):
    def deal(shards: pd.DataFrame) -> pd.DataFrame:
        """The quotas of one group's shards: whole repeats, and a run of words from a seeded block."""
        shards = shards.sort_values("shard")
        plan = []
        for source, shard, words, quota in zip(shards["source_no"], shards["shard"], shards["words"], sainte_lague(shards["words"], int(shards["quota"].iloc[0]))):
            repeats, run = divmod(min(quota * BLOCK_WORDS, max_repeats * words), words)
            first = int(np.random.default_rng([seed, source, shard]).integers(-(-words // BLOCK_WORDS)))
            plan.append((source, shard, repeats, first * BLOCK_WORDS, run, words))
        return pd.DataFrame(plan, columns=["source_no", "shard", "whole", "run_start", "run_words", "words"])

    return deal


def with_word_counts(docs: DataFrame, text: str = "text", name: str = "size") -> DataFrame:
    """``docs`` with the number of words of ``text``, 0 for null."""
    return docs.withColumn(name, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))


def plan_mix(
    sized: DataFrame,
    size: str = "size",
    source: str = "source",
    doc_id: str = "doc_id",
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 1,
) -> DataFrame:
    """``sized`` with source_size, target, repeats, part_start, part_words and taken.

    ``weights`` go to the sources in code point order, null last, over and over. A
    document is taken ``repeats`` times whole, and once more ``part_words`` words from word
    ``part_start`` on (counted from 0, going on at its first word after its last);
    ``taken`` is the sum. Columns of these names are replaced. One row per source and one
    per thousand shards pass through the driver. Equal rows may be taken differently.
    """
    spark = sized.sparkSession
    checkpoint_root(spark)
    rows = sized.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(size).alias("size"), F.xxhash64(F.col(doc_id), F.lit(seed)).alias("order"))
    totals = {r["source"]: r for r in rows.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("words"), F.count("*").alias("rows")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s]["words"] for s in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], max_repeats)
    kind = rows.schema["source"].dataType
    shard_count = [(s, i, max(-(-n // SHARD_WORDS), -(-totals[s]["rows"] // SHARD_ROWS)), n, float(t)) for i, (s, n, t) in enumerate(zip(names, sizes, targets))]
    fields = [T.StructField("source_name", kind), *(T.StructField(c, T.LongType()) for c in ("source_no", "shards", "source_size")), T.StructField("target", T.DoubleType())]
    sources = spark.createDataFrame(shard_count, T.StructType(fields))
    sources = F.broadcast(sources) if len(names) <= BROADCAST_SOURCES else sources
    dealt = rows.join(sources, F.col("source").eqNullSafe(F.col("source_name"))).withColumn("shard", F.pmod("order", "shards"))
    shards = dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).where("words > 0").checkpoint()
    shards = shards.withColumn("shard_group", F.floor(F.col("shard") / GROUP_SHARDS))
    groups = shards.groupBy("source_no", "shard_group").agg(F.sum("words").alias("words")).orderBy("source_no", "shard_group").collect()
    votes = [targets[g["source_no"]] * g["words"] / sizes[g["source_no"]] for g in groups]
    dealt_blocks = zip(groups, sainte_lague(votes, round(sum(targets) / BLOCK_WORDS)))
    group_table = spark.createDataFrame([(g["source_no"], g["shard_group"], quota) for g, quota in dealt_blocks], "source_no long, shard_group long, quota long")
    planned = shards.join(group_table, ["source_no", "shard_group"]).groupBy("source_no", "shard_group")
    quota_table = planned.applyInPandas(_deal_to_shards(max_repeats, seed), "source_no long, shard long, whole long, run_start long, run_words long, words long")
    up_to = F.sum("size").over(Window.partitionBy("source_no", "shard").orderBy("order", F.col(f"row.`{doc_id}`"), "size").rowsBetween(Window.unboundedPreceding, 0))
    laid_out = dealt.withColumn("start", up_to - F.col("size")).join(quota_table, ["source_no", "shard"], "left")
    # The run of words, seen from the document's first word, ahead of it or wrapped around the end of the shard.
    ahead = F.greatest(F.lit(0), F.col("run_start") - F.col("start"))
    before_end = F.greatest(F.lit(0), F.least(F.col("start") + F.col("size"), F.col("run_start") + F.col("run_words")) - F.greatest("start", "run_start"))
    wrapped = F.greatest(F.lit(0), F.least(F.col("start") + F.col("size"), F.col("run_start") + F.col("run_words") - F.col("words")) - F.col("start"))
    result = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "repeats": F.coalesce("whole", F.lit(0)),
        "part_start": F.when(before_end > 0, ahead).otherwise(F.lit(0)).cast("long"),
        "part_words": F.coalesce(before_end + wrapped, F.lit(0)).cast("long"),
    }
    out = laid_out.select(*(F.col(f"row.`{c}`") for c in sized.columns if c not in (*result, "taken")), *(c.alias(n) for n, c in result.items()), F.col("size").alias("_words"))
    return out.withColumn("taken", F.col("repeats") * F.col("_words") + F.col("part_words")).drop("_words")


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **settings) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time a document is taken, ``text`` cut where only a part is.

    ``settings`` are those of ``plan_mix``. Documents without a word are not taken.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    plan = plan_mix(with_word_counts(rows), source="source", doc_id="id", **settings)
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    to_end = F.slice(words, F.col("part_start").cast("int") + 1, F.greatest(F.col("part_words").cast("int"), F.lit(0)))
    from_start = F.slice(words, F.lit(1), F.greatest((F.col("part_start") + F.col("part_words") - F.col("size")).cast("int"), F.lit(0)))
    runs = (F.when(F.size(run) > 0, F.array_join(run, "")) for run in (to_end, from_start))
    part = F.when(F.col("part_words") == F.col("size"), F.col("text")).otherwise(F.concat_ws("\n", *runs))
    whole = F.array_repeat("text", F.col("repeats").cast("int"))
    taken = plan.where("taken > 0").select("row", F.explode(F.when(F.col("part_words") > 0, F.concat(whole, F.array(part))).otherwise(whole)).alias("text"))
    return taken.select(*(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
