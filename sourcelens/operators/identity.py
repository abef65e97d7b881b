"""Identity resolution: connected components of contacts that share events or companies.

Contacts that share a link (an event ID or a company) are one person. Every link
ties its contacts to the smallest of them, so a company shared by a million
contacts costs a million rows, not a trillion; ``components`` then joins what
hangs together, in a few rounds for any length of chain. Tables joined back by
link or component are stored first: adaptive execution can then split
the rows of a very common one over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import ORDER_COLUMN
from sourcelens.operators.components import connected_components
from sourcelens.operators.kpis import KPI_COLUMNS, source_kpis
from sourcelens.operators.model import (
    UNKNOWN_SOURCE,
    ExportModel,
    activity_per_contact,
    field_lines,
)
from sourcelens.operators.skew import find_hot_keys, salted_left_join
from sourcelens.session import stored


def contact_groups(pairs: DataFrame) -> DataFrame:
    """(node, label) for every node that shares a link; label = smallest node of its component.

    ``pairs`` has columns node and link and may repeat.
    """
    ends = pairs.groupBy("link").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    shared = stored(ends.where("first < last").select("link", "first"))
    return connected_components(pairs.join(shared, "link").select("node", "first")).toDF("node", "label")


def _event_pairs(model: ExportModel) -> DataFrame:
    return model.activity.select(F.col("contact_id").alias("node"), F.concat(F.lit("e:"), "event_id").alias("link"))


def _with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    hot = find_hot_keys(labels, "label")
    return salted_left_join(labels, sizes, "label", hot, F.col("node"))


def contact_identity_clusters(model: ExportModel) -> DataFrame:
    """Contacts in clusters of two or more that share an event ID, with cluster ID and size."""
    labels = contact_groups(_event_pairs(model))
    return _with_sizes(labels).select(
        F.col("node").alias("contact_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def resolved_source_kpis(model: ExportModel) -> DataFrame:
    """source_kpis over persons: event-sharing clusters merged, other contacts alone."""
    labels = contact_groups(_event_pairs(model))
    contacts = model.contacts.where(F.col("contact_id").isNotNull())
    person_of = contacts.join(labels.withColumnRenamed("node", "contact_id"), "contact_id", "left").select(
        "contact_id", F.coalesce("label", "contact_id").alias("person_id"), "contact_created_at"
    )
    signups = person_of.groupBy("person_id").agg(F.min("contact_created_at").alias("contact_created_at"))
    kept_sources = (
        field_lines(model.lines, "utm_source")
        .groupBy("contact_id")
        .agg(F.min_by(F.lower("field_value"), ORDER_COLUMN).alias("src"), F.min(ORDER_COLUMN).alias("src_order"))
    )
    person_source = (
        kept_sources.join(person_of.select("contact_id", "person_id"), "contact_id")
        .groupBy("person_id")
        .agg(F.min_by("src", "src_order").alias("utm_source"))
    )
    events = salted_left_join(
        model.event_rows.where(F.col("contact_id").isNotNull()),
        person_of.select("contact_id", "person_id"),
        "contact_id",
        model.hot_contacts,
        F.col(ORDER_COLUMN),
    )
    person_events = events.drop("contact_id").withColumnRenamed("person_id", "contact_id")
    person_contacts = signups.withColumnRenamed("person_id", "contact_id")
    hot = find_hot_keys(person_events, "contact_id", rows_per_split=model.rows_per_split)
    activity = activity_per_contact(person_events, person_contacts, hot)
    persons = (
        person_contacts.join(person_source.withColumnRenamed("person_id", "contact_id"), "contact_id", "left")
        .join(activity, "contact_id", "left")
        .select(
            "contact_id",
            F.coalesce("utm_source", F.lit(UNKNOWN_SOURCE)).alias("utm_source"),
            F.coalesce("total_events", F.lit(0)).alias("total_events"),
            (F.coalesce("events_after_acq", F.lit(0)) >= 1).alias("engaged"),
            (F.coalesce("distinct_event_days", F.lit(0)) >= 2).alias("retained"),
        )
    )
    return source_kpis(persons).select(*KPI_COLUMNS)


def unknown_source_propagation(model: ExportModel) -> DataFrame:
    """Infer a source for 'unknown' users from components linked by shared events or companies."""
    companies = field_lines(model.lines, "company").select(
        F.col("contact_id").alias("node"), F.concat(F.lit("c:"), F.lower("field_value")).alias("link")
    )
    labels = contact_groups(_event_pairs(model).unionByName(stored(companies)))
    users = stored(model.user_sources().join(labels.withColumnRenamed("node", "contact_id"), "contact_id"))
    sizes = users.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    per_source = (
        users.where(F.col("utm_source") != UNKNOWN_SOURCE)
        .groupBy("label", "utm_source")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_source.groupBy("label").agg(
        F.min_by(F.struct("utm_source", "n"), F.struct(-F.col("n"), F.col("utm_source"))).alias("_best")
    )
    facts = stored(sizes.join(best, "label"))
    unknown = users.where(F.col("utm_source") == UNKNOWN_SOURCE)
    return (
        unknown.join(facts, "label")
        .select(
            "contact_id",
            F.col("_best.utm_source").alias("inferred_source"),
            F.col("_best.n").alias("support"),
            "component_size",
        )
    )
