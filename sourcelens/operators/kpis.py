"""Per-source KPIs, the post-signup category mix and dashboard series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcelens.functions import half_even_ratio
from sourcelens.operators.model import UNKNOWN_SOURCE, ExportModel, signup_flagged_counts

KPI_COLUMNS = (
    "utm_source",
    "acquisition_volume",
    "engaged_users",
    "retention_users",
    "avg_events_per_user",
    "engagement_rate",
    "retention_rate",
)


def kpi_aggregates():
    """Aggregates of source_kpis over user rows (one row per contact)."""
    return [
        # users hold one row per contact, so counting non-null IDs counts distinct contacts
        F.count("contact_id").alias("acquisition_volume"),
        F.count_if("engaged").alias("engaged_users"),
        F.count_if("retained").alias("retention_users"),
        F.avg("total_events").alias("avg_events_per_user"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "engagement_rate": half_even_ratio("engaged_users", "acquisition_volume"),
            "retention_rate": half_even_ratio("retention_users", "acquisition_volume"),
        }
    )


def source_kpis(users: DataFrame) -> DataFrame:
    """Acquisition volume, engaged and retained users, mean events and rates per source.

    The null-ID user counts in the mean and the flag counts but not in volume.
    Sorted by volume descending, ties by source.
    """
    per_source = users.groupBy("utm_source").agg(*kpi_aggregates())
    return with_rates(per_source).select(*KPI_COLUMNS).orderBy(F.desc("acquisition_volume"), "utm_source")


def post_signup_category_counts(model: ExportModel, extra: tuple[str, ...] = ()) -> DataFrame:
    """Post-signup event rows with a category, counted per (utm_source, event_category, *extra).

    ``extra`` may name columns derived from event_created_at ('event_month').
    Events collapse per (contact, category, time) before the signup join, then
    per (contact, category, extra) before the source join, so each shuffle
    carries at most a few rows per contact and category.
    """
    flagged = signup_flagged_counts(
        model.event_rows, model.contacts, ("event_category", "event_created_at"), model.hot_contacts
    )
    derived = {"event_month": F.trunc(F.to_date("event_created_at"), "month")}
    kept = flagged.where(F.col("is_after_acq") & F.col("event_category").isNotNull())
    kept = kept.withColumns({c: derived[c] for c in extra})
    per_contact = kept.groupBy("contact_id", "event_category", *extra).agg(F.sum("rows").alias("events"))
    sourced = per_contact.join(model.utm, "contact_id", "left").withColumn(
        "utm_source", F.coalesce("utm_source", F.lit(UNKNOWN_SOURCE))
    )
    return sourced.groupBy("utm_source", "event_category", *extra).agg(F.sum("events").cast("long").alias("events"))


def _shares(counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    # counts is already one row per (source, category[, month]): the window runs on that small table
    total = F.sum("events").over(Window.partitionBy(*by))
    return counts.withColumn("total_events", total.cast("long")).withColumn(
        "share", half_even_ratio("events", "total_events")
    )


def category_shares(model: ExportModel) -> DataFrame:
    """Share of each event category among a source's post-signup event rows."""
    counts = post_signup_category_counts(model)
    return (
        _shares(counts, ("utm_source",))
        .select("utm_source", "event_category", "events", "total_events", "share")
        .orderBy("utm_source", "event_category")
    )


def category_mix_by_month(model: ExportModel) -> DataFrame:
    counts = post_signup_category_counts(model, ("event_month",))
    return _shares(counts, ("utm_source", "event_month")).select(
        "utm_source", "event_month", "event_category", "events", "total_events", "share"
    )


def category_share_rollup(model: ExportModel) -> DataFrame:
    """Post-signup counts per (source, category), per source and overall."""
    counts = post_signup_category_counts(model)
    rolled = counts.rollup("utm_source", "event_category").agg(
        F.sum("events").cast("long").alias("events"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "source_category").when(F.col("_gid") == 1, "source").otherwise("all")
    return rolled.select(level.alias("level"), "utm_source", "event_category", "events")


# Main event categories of the wide report, matched exactly.
MAIN_CATEGORIES = ("Webinar", "Course", "Download", "Certification", "Community")


def source_category_pivot(model: ExportModel, categories: tuple[str, ...] = MAIN_CATEGORIES) -> DataFrame:
    """One row per source, one count column per main category plus the rest."""
    counts = post_signup_category_counts(model)
    aggs = [
        F.sum(F.when(F.col("event_category") == F.lit(c), F.col("events")).otherwise(0)).cast("long").alias(c.lower())
        for c in categories
    ]
    other = F.sum(F.when(~F.col("event_category").isin(*categories), F.col("events")).otherwise(0))
    return counts.groupBy("utm_source").agg(
        *aggs, other.cast("long").alias("other_events"), F.sum("events").cast("long").alias("all_events")
    )


KPI_SERIES_METRICS = ("acquisition_volume", "engagement_rate", "retention_rate")


def kpi_series(kpis: DataFrame) -> DataFrame:
    """Long-format chart series: (metric, position, utm_source, value).

    ``kpis`` is the small per-source table, so ranking it with one global
    window is cheap. All series share the volume order.
    """
    ranked = kpis.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("acquisition_volume"), F.asc("utm_source")))
    )
    as_double = ranked.select(
        "position", "utm_source", *[F.col(m).cast("double").alias(m) for m in KPI_SERIES_METRICS]
    )
    return as_double.unpivot(["position", "utm_source"], list(KPI_SERIES_METRICS), "metric", "value").select(
        "metric", F.col("position").cast("int").alias("position"), "utm_source", "value"
    )


def top_sources(kpis: DataFrame, k: int = 5) -> DataFrame:
    """First k sources by volume (ties by name) with position and rates."""
    top = kpis.orderBy(F.desc("acquisition_volume"), "utm_source").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("acquisition_volume"), "utm_source")).cast("int").alias("position"),
        "utm_source",
        "acquisition_volume",
        "engagement_rate",
        "retention_rate",
    )
