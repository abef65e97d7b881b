"""The feed of changed users keeps a reader in step with the user table."""

from __future__ import annotations

from pyspark.sql import functions as F

from sourcelens import queries as Q
from sourcelens.operators.model import ExportModel

STATE = ("contact_id", "utm_source", "engaged", "retained")


def test_latest_change_is_the_users_state(spark, sf001):
    feed = Q.user_change_feed(spark, sf001).collect()
    assert len({(r["batch_id"], r["contact_id"]) for r in feed}) == len(feed)
    delivered = spark.read.parquet(f"{sf001}/export_batches.parquet").where("status = 'delivered'")
    batches = [tuple(r) for r in delivered.orderBy("cutoff_at", "batch_id").select("batch_id", "cutoff_at").collect()]
    order = {batch: i for i, (batch, _) in enumerate(batches)}
    for upto in (len(batches) // 2, len(batches) - 1):
        latest = {}
        for r in sorted(feed, key=lambda r: order[r["batch_id"]]):
            if order[r["batch_id"]] > upto:
                break
            state = tuple(r[c] for c in STATE)
            assert (r["change"] == "new") == (r["contact_id"] not in latest)
            assert latest.get(r["contact_id"]) != state
            latest[r["contact_id"]] = state
        raw = Q.export(spark, sf001).where(F.col("exported_at") <= F.lit(str(batches[upto][1])).cast("timestamp_ntz"))
        users = ExportModel(raw).known_users.select(*STATE).collect()
        assert {tuple(u) for u in users} == set(latest.values())
