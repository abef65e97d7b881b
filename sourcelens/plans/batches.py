"""Batch jobs over weekly export batches: merges, backfills, refreshes and snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import ORDER_COLUMN, RAW_TEXT_COLUMNS, prepare_export
from sourcelens.operators.model import EVENT_COLUMNS, contact_key, event_lines
from sourcelens.operators.skew import find_hot_keys
from sourcelens.operators.snapshots import kpi_snapshots, user_changes
from sourcelens.plans.store import ModelStore
from sourcelens.session import stored


def incremental_acquisition_refresh(
    spark: SparkSession, raw: DataFrame, batch_ids: list[int], location: str
) -> DataFrame:
    """Merge the export one batch at a time (in batch_id order) and return the final KPIs.

    Batches already in the store's commit log are skipped, so a rerun after a
    stop resumes after the last committed batch. The store keeps the KPIs after each
    batch (``ModelStore.source_kpis``). The lines of all other batches are cleaned once and
    stored by batch, so that a commit reads its own lines and not the whole export.
    """
    lines = prepare_export(raw)
    # keys hot in the whole export bound the hot keys of every prefix of it
    hot = find_hot_keys(event_lines(lines), contact_key())
    store = ModelStore(spark, location, hot=hot)
    committed = {r[0] for r in store.commits().select("commit_id").collect()}
    due = [batch for batch in sorted(batch_ids) if str(batch) not in committed]
    if due:
        own = lines.where(F.col("export_batch").isin(*due)).select(ORDER_COLUMN, *RAW_TEXT_COLUMNS, "export_batch")
        lines = stored(own, "batch-lines", "export_batch")
    for batch in due:
        store.merge(lines.where(F.col("export_batch") == F.lit(batch)), batch)
    return store.source_kpis()


def merge_contacts_batch(spark: SparkSession, raw: DataFrame, batch_id: int, location: str) -> DataFrame:
    """Contacts after upserting batch ``batch_id`` into the contacts built from earlier batches.

    The earlier batches form the stored table (commit 0); the batch is merged
    as its own commit, and merging it again is a no-op.
    """
    store = ModelStore(spark, location)
    lines = prepare_export(raw)
    store.merge(lines.where(F.col("export_batch") < F.lit(batch_id)), 0)
    store.merge(lines.where(F.col("export_batch") == F.lit(batch_id)), batch_id)
    store.merge(lines.where(F.col("export_batch") == F.lit(batch_id)), batch_id)
    return store.contacts()


def reprocess_batches(spark: SparkSession, raw: DataFrame, first: int, last: int, location: str) -> DataFrame:
    """Rebuild the stored events of batches first..last, replacing only those partitions.

    The stored table is partitioned by export_batch; it is loaded whole the
    first time. Returns per rebuilt batch: event rows and distinct event IDs.
    """
    path = f"{location.rstrip('/')}/events"
    events = event_lines(prepare_export(raw)).select(*EVENT_COLUMNS, ORDER_COLUMN, "export_batch")
    in_range = F.col("export_batch").between(F.lit(first), F.lit(last))
    batch = F.col("export_batch").cast("long")
    try:
        held = {r[0] for r in spark.read.parquet(path).where(in_range).select(batch).distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        held = set()
        events.write.partitionBy("export_batch").parquet(path)
    emptied = held - {r[0] for r in events.where(in_range).select(batch).distinct().collect()}
    for gone in emptied:  # a dynamic overwrite leaves partitions alone that get no rows
        events.where(F.lit(False)).drop("export_batch").write.mode("overwrite").parquet(f"{path}/export_batch={gone}")
    (
        events.where(in_range)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_batch")
        .parquet(path)
    )
    stored = spark.read.parquet(path).where(in_range)
    counts = stored.groupBy(F.col("export_batch").cast("long").alias("export_batch")).agg(
        F.count(F.lit(1)).alias("event_rows"), F.count_distinct("event_id").alias("distinct_events")
    )
    # a batch whose lines carry no event still gets a row, with zeros
    with_lines = raw.where(in_range).select(F.col("export_batch").cast("long").alias("export_batch")).distinct()
    return with_lines.join(counts, "export_batch", "left").select(
        "export_batch",
        F.coalesce("event_rows", F.lit(0)).cast("long").alias("event_rows"),
        F.coalesce("distinct_events", F.lit(0)).cast("long").alias("distinct_events"),
    )


def _delivered_cutoffs(batches: DataFrame) -> list[tuple[int, object]]:
    """(batch_id, cutoff_at) of every delivered batch: one small row a week."""
    delivered = batches.where(F.col("status") == "delivered").select("batch_id", "cutoff_at").collect()
    return [(r["batch_id"], r["cutoff_at"]) for r in delivered]


def weekly_kpi_snapshots(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """KPI counts as of each delivered batch's cutoff (see operators.snapshots)."""
    snapshots = kpi_snapshots(prepare_export(raw), _delivered_cutoffs(batches))
    return snapshots.select(
        F.col("snapshot_id").cast("long").alias("batch_id"),
        "utm_source",
        "acquisition_volume",
        "engaged_users",
        "retention_users",
    )


def user_change_feed(raw: DataFrame, batches: DataFrame, location: str) -> DataFrame:
    """Write the users that each delivered batch added or changed, one folder ``batch_id=...`` per batch.

    Other tools can take in one folder at a time. Returns all changes read back.
    """
    changes = user_changes(prepare_export(raw), _delivered_cutoffs(batches))
    changes.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(location)
    return raw.sparkSession.read.schema(changes.schema).parquet(location).select(*changes.columns)
