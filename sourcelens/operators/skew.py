"""Hot-key detection and salted joins.

A single contact (a monitoring account, or the null-ID contact) can own a large
share of all export lines. A sort-merge join on contact_id would send all of
those lines to one task. The helpers here find such hot keys with one
map-side-combined aggregate, then spread each hot key's left-side rows over
several salt buckets while the right side (one row per key) is replicated once
per bucket. Only hot keys are replicated, one row for each ``rows_per_split`` rows
on the left. Results are identical to the plain join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"


@dataclass(frozen=True)
class HotKeys:
    """Keys that need splitting, with the number of salt buckets for each."""

    splits: dict[str, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.splits)

    def with_buckets(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` with ``_buckets``: the number of salt buckets of each row's key (1 for ordinary keys).

        The hot keys are joined in. Each holds ``rows_per_split`` rows or more, so
        their table is smaller than the data by that factor and can be broadcast.
        """
        if not self.splits:
            return df.withColumn(BUCKETS, F.lit(1).cast("long"))
        kind = df.schema[key].dataType.simpleString()
        table = df.sparkSession.createDataFrame(list(self.splits.items()), f"_hot_key {kind}, _splits long")
        joined = df.join(F.broadcast(table), F.col(key) == F.col("_hot_key"), "left")
        return joined.withColumn(BUCKETS, F.coalesce("_splits", F.lit(1))).drop("_hot_key", "_splits")

    def salted(self, df: DataFrame, key: str, salt_from: Column) -> DataFrame:
        """``df`` with a salt by the hash of ``salt_from``, stable when a task is retried."""
        return self.with_buckets(df, key).withColumn(SALT, F.pmod(F.xxhash64(salt_from), F.col(BUCKETS))).drop(BUCKETS)

    def repeated(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` with each row once for every salt of its key."""
        return self.with_buckets(df, key).withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.col(BUCKETS) - 1))).drop(BUCKETS)


def find_hot_keys(
    df: DataFrame,
    key: str | Column,
    *,
    rows_per_split: int = 2_000_000,
) -> HotKeys:
    """Find keys holding more rows than one task should process.

    A key is hot when it has at least ``rows_per_split`` rows. All such keys come
    back to the driver, at most one for so many rows of the table. Each gets
    ceil(rows / rows_per_split) buckets, however many that are.
    The key column must be non-null (use a surrogate for null).
    """
    key_col = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(key_col.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    rows = counts.where(F.col("_rows") >= rows_per_split).collect()
    return HotKeys({r["_key"]: max(2, math.ceil(r["_rows"] / rows_per_split)) for r in rows})


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: HotKeys,
    salt_from: Column,
) -> DataFrame:
    """Left join on ``key`` where ``right`` is unique per key.

    Rows of hot keys on the left get a salt in [0, splits) from a deterministic
    hash of ``salt_from`` (stable when a task is retried); the right side is
    exploded to every salt of its key. Ordinary keys use salt 0 on both sides.
    """
    if not hot:
        return left.join(right, key, "left")
    return hot.salted(left, key, salt_from).join(hot.repeated(right, key), [key, SALT], "left").drop(SALT)
