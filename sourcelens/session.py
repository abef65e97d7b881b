"""Session helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sourcelens-"))
    return sc.getCheckpointDir()


def work_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "stored", by: str | None = None) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    Unlike a reliable checkpoint, which computes its last stage twice, once to count and once to
    write, this runs it once, and later steps read only the columns they need. With ``by``, a
    filter on that column reads only the files of its values.
    """
    path = work_location(df.sparkSession, name)
    (df.hint("rebalance", by).write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
