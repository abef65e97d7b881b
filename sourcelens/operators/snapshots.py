"""Source KPI counts as of many export cutoffs, in one pass.

For cutoffs T_0 < T_1 < ... each line arrives at snapshot k, the first cutoff
at or after its exported_at. A contact's state as of T_j depends only on its
lines with k <= j, and reduces to running values over its arrival groups:

* signup and source: the value of the smallest row_order seen so far;
* engaged: the latest event time seen so far is at or after that signup;
* retained: the earliest and latest active days seen so far differ.

Lines collapse to one row per (contact, arrival group) -- at most one per
cutoff -- then running windows per contact carry the state forward and each
state row is repeated for the cutoffs until the contact's next arrival. Work
grows with contacts times cutoffs, never with lines times cutoffs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import ORDER_COLUMN
from sourcelens.operators.model import SOURCE_FIELD, UNKNOWN_SOURCE


def arrival_index(exported_at: str, cutoffs: list) -> F.Column:
    """0-based index of the first cutoff at or after ``exported_at`` (len(cutoffs) if none)."""
    index = F.lit(len(cutoffs))
    for j in reversed(range(len(cutoffs))):
        index = F.when(F.col(exported_at) <= F.lit(str(cutoffs[j])).cast("timestamp_ntz"), F.lit(j)).otherwise(index)
    return index


def contact_states(lines: DataFrame, cutoffs: list) -> DataFrame:
    """Each contact's source and funnel flags after every cutoff that brought it new lines.

    ``_k`` is the cutoff's index in the sorted list, ``_next`` that of the contact's
    next new lines; the state holds until then.
    """
    n = len(cutoffs)
    arrived = lines.withColumn("_k", arrival_index("exported_at", cutoffs)).where(F.col("_k") < n)
    is_source = (
        (F.col("field_title") == F.lit(SOURCE_FIELD)) & F.col("contact_id").isNotNull() & F.col("field_value").isNotNull()
    )
    has_time = F.col("event_id").isNotNull() & F.col("event_created_at").isNotNull()
    groups = arrived.groupBy("contact_id", "_k").agg(
        F.min(ORDER_COLUMN).alias("_first"),
        F.min_by("contact_created_at", ORDER_COLUMN).alias("_created"),
        F.min_by(F.lower("field_value"), F.when(is_source, F.col(ORDER_COLUMN))).alias("_src"),
        F.min(F.when(is_source, F.col(ORDER_COLUMN))).alias("_src_first"),
        F.max(F.when(has_time, F.col("event_created_at"))).alias("_last_event"),
        F.min(F.when(has_time, F.to_date("event_created_at"))).alias("_min_day"),
        F.max(F.when(has_time, F.to_date("event_created_at"))).alias("_max_day"),
    )
    # at most one row per contact and cutoff, so each window partition is small
    running = Window.partitionBy("contact_id").orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = groups.select(
        "contact_id",
        "_k",
        F.lead("_k", 1, n).over(Window.partitionBy("contact_id").orderBy("_k")).alias("_next"),
        F.min_by("_created", "_first").over(running).alias("signup"),
        F.min_by("_src", "_src_first").over(running).alias("source"),
        F.max("_last_event").over(running).alias("last_event"),
        F.min("_min_day").over(running).alias("min_day"),
        F.max("_max_day").over(running).alias("max_day"),
    )
    known = F.col("contact_id").isNotNull()
    return state.select(
        "contact_id",
        "_k",
        "_next",
        F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("utm_source"),
        (known & F.coalesce(F.col("last_event") >= F.col("signup"), F.lit(False))).alias("engaged"),
        (known & F.coalesce(F.col("min_day") < F.col("max_day"), F.lit(False))).alias("retained"),
    )


def _in_order(cutoffs: list[tuple[int, object]]) -> tuple[F.Column, list]:
    """The ids, as an array column, and times of (id, cutoff timestamp) pairs, earliest first."""
    ordered = sorted(cutoffs, key=lambda c: (c[1], c[0]))
    return F.array(*[F.lit(c[0]) for c in ordered]), [c[1] for c in ordered]


def kpi_snapshots(lines: DataFrame, cutoffs: list[tuple[int, object]]) -> DataFrame:
    """(snapshot_id, utm_source, acquisition_volume, engaged_users, retention_users) per cutoff.

    ``lines`` are prepared export lines with exported_at; ``cutoffs`` are
    (snapshot_id, cutoff timestamp) pairs. Each snapshot equals source_kpis over
    the lines exported up to its cutoff.
    """
    ids, times = _in_order(cutoffs)
    per_cutoff = contact_states(lines, times).withColumn("_j", F.explode(F.sequence("_k", F.col("_next") - 1)))
    counts = per_cutoff.groupBy("_j", "utm_source").agg(
        F.count("contact_id").alias("acquisition_volume"),
        F.count_if("engaged").alias("engaged_users"),
        F.count_if("retained").alias("retention_users"),
    )
    return counts.select(
        F.element_at(ids, F.col("_j") + 1).alias("snapshot_id"),
        "utm_source",
        "acquisition_volume",
        "engaged_users",
        "retention_users",
    )


def user_changes(lines: DataFrame, cutoffs: list[tuple[int, object]]) -> DataFrame:
    """Per cutoff, the contacts that are new or whose source or flags differ from the cutoff before.

    Takes what kpi_snapshots takes. A contact's latest row up to any cutoff is its
    state after it, so a reader who applies the rows in order stays in step.
    """
    ids, times = _in_order(cutoffs)
    state = F.struct("utm_source", "engaged", "retained")
    earlier = F.lag(state).over(Window.partitionBy("contact_id").orderBy("_k"))
    states = contact_states(lines.where(F.col("contact_id").isNotNull()), times).withColumn("_earlier", earlier)
    return states.where(F.col("_earlier").isNull() | (F.col("_earlier") != state)).select(
        F.element_at(ids, F.col("_k") + 1).cast("long").alias("batch_id"),
        "contact_id",
        F.when(F.col("_earlier").isNull(), "new").otherwise("changed").alias("change"),
        "utm_source",
        "engaged",
        "retained",
    )
