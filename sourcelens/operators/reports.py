"""Reports over the user model: funnels, cohorts, activity shapes and breakdowns.

Users are ``user_activity`` rows with a non-null contact_id and their
'unknown'-fallback source. Reports that look at event rows first collapse them
to one row per contact and bounded key (a day, an hour slot, a category)
before attaching the user's source, so no shuffle carries a hot contact's raw
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcelens.functions import half_even_ratio, hours_between, safe_ratio, wilson_bounds, wilson_interval
from sourcelens.operators.kpis import KPI_COLUMNS, kpi_aggregates, source_kpis, with_rates
from sourcelens.operators.model import (
    CONTACT_COLUMNS,
    MIN_EVENTS_AFTER_SIGNUP,
    UNKNOWN_SOURCE,
    ExportModel,
    first_field_values,
    field_lines,
    signup_flagged_counts,
)
from sourcelens.session import stored


def _known_events(model: ExportModel) -> DataFrame:
    return model.event_rows.where(F.col("contact_id").isNotNull())


def _with_source(per_contact: DataFrame, model: ExportModel) -> DataFrame:
    """Attach each non-null contact's source (inner join: every such contact is a user)."""
    return per_contact.join(model.user_sources(), "contact_id")


def funnel_matrix_by_source(model: ExportModel) -> DataFrame:
    return model.known_users.groupBy("utm_source", "engaged", "retained").agg(F.count(F.lit(1)).alias("users"))


def source_kpis_by_signup_month(model: ExportModel) -> DataFrame:
    month = F.trunc(F.to_date("contact_created_at"), "month").alias("signup_month")
    grouped = model.users.groupBy("utm_source", month).agg(*kpi_aggregates())
    return with_rates(grouped).select("utm_source", "signup_month", *KPI_COLUMNS[1:])


def _active_days(events: DataFrame) -> DataFrame:
    """Distinct (contact_id, activity_day) pairs of these events."""
    return (
        events.where(F.col("event_created_at").isNotNull())
        .select("contact_id", F.to_date("event_created_at").alias("activity_day"))
        .distinct()
    )


def _cohort_counts(model: ExportModel) -> DataFrame:
    """Per source and ISO signup week: its users (``_g`` 1) and those active in each later week (``_g`` 0).

    Users join their active days once; grouping sets then count both in the same pass.
    """
    users = model.sourced_contacts.where(F.col("contact_created_at").isNotNull()).select(
        "contact_id", "utm_source", F.to_date(F.date_trunc("week", "contact_created_at")).alias("cohort_week")
    )
    weeks = (
        users.join(_active_days(_known_events(model)), "contact_id", "left")
        .withColumn("_w", F.floor(F.datediff("activity_day", "cohort_week") / 7).cast("int"))
        .select("contact_id", "utm_source", "cohort_week", F.when(F.col("_w") >= 0, F.col("_w")).alias("weeks_since"))
    )
    return weeks.groupingSets(
        [["utm_source", "cohort_week"], ["utm_source", "cohort_week", "weeks_since"]],
        "utm_source",
        "cohort_week",
        "weeks_since",
    ).agg(F.count_distinct("contact_id").alias("n"), F.grouping_id().alias("_g"))


def weekly_retention_cohorts(model: ExportModel) -> DataFrame:
    """Per source and ISO signup week: cohort size and contacts active each later week."""
    counted = _cohort_counts(model)
    # counted holds one row per cohort and week, so this window is over a small table
    cohort = Window.partitionBy("utm_source", "cohort_week")
    sized = counted.withColumn("cohort_size", F.max(F.when(F.col("_g") == 1, F.col("n"))).over(cohort))
    return sized.where((F.col("_g") == 0) & F.col("weeks_since").isNotNull()).select(
        "utm_source", "cohort_week", "weeks_since", "cohort_size", F.col("n").alias("active_contacts")
    )


def cohort_retention_rates(model: ExportModel) -> DataFrame:
    """Per cohort and each week that the export covers in full: the share of the cohort active in it.

    A week without activity has rate 0. Weeks that end after the day of the latest
    export are left out, as their rate would still rise.
    """
    active = (F.col("_g") == 0) & F.col("weeks_since").isNotNull()
    cohorts = _cohort_counts(model).groupBy("utm_source", "cohort_week").agg(
        F.max(F.when(F.col("_g") == 1, F.col("n"))).alias("cohort_size"),
        # one entry per week, and weeks are bounded by the 2000-2100 timestamp range
        F.map_from_entries(F.collect_list(F.when(active, F.struct("weeks_since", "n")))).alias("_active"),
    )
    last_day = model.raw.agg(F.max(F.to_date("exported_at"))).scalar()
    full_weeks = F.floor((F.datediff(last_day, "cohort_week") + 1) / 7).cast("int")
    weeks = cohorts.withColumn("_full", full_weeks).where(F.col("_full") > 0)
    weeks = weeks.withColumn("weeks_since", F.explode(F.sequence(F.lit(0), F.col("_full") - 1)))
    count = F.coalesce(F.try_element_at("_active", F.col("weeks_since")), F.lit(0))
    rate = F.rint(F.lit(1000.0) * count / F.col("cohort_size")) / F.lit(1000.0)
    return weeks.select("utm_source", "cohort_week", "weeks_since", "cohort_size", rate.alias("retention_rate"))


def daily_active_contacts_by_source(model: ExportModel) -> DataFrame:
    per_contact_day = (
        _known_events(model)
        .where(F.col("event_created_at").isNotNull())
        .groupBy("contact_id", F.to_date("event_created_at").alias("activity_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events"))
    )
    return (
        _with_source(per_contact_day, model)
        .groupBy("utm_source", "activity_day")
        .agg(
            F.count(F.lit(1)).alias("active_contacts"),
            F.sum("rows").cast("long").alias("event_lines"),
            F.sum("events").cast("long").alias("distinct_events"),
        )
    )


def _first_post_signup(model: ExportModel) -> DataFrame:
    """Per non-null contact: time and category of its first post-signup event row.

    Ties on time go to the smallest row_order. Rows collapse per (contact,
    time, category) with their smallest row_order before the signup join.
    """
    per_time = (
        _known_events(model)
        .groupBy("contact_id", "event_created_at", "event_category")
        .agg(F.min("row_order").alias("first_row"))
    )
    flagged = signup_flagged_counts(
        per_time.withColumnRenamed("first_row", "row_order"),
        model.contacts,
        ("event_created_at", "event_category", "row_order"),
        model.hot_contacts,
    )
    after = flagged.where(F.col("is_after_acq"))
    order = F.struct("event_created_at", "row_order")
    return after.groupBy("contact_id").agg(
        F.min("event_created_at").alias("first_after_at"),
        F.min_by("event_category", order).alias("first_category"),
        F.first("contact_created_at").alias("signup_at"),
    )


def engagement_hours(model: ExportModel) -> DataFrame:
    """Per engaged user: utm_source and hours from signup to its first post-signup event.

    A user's event rows after signup are counted in the same pass that finds the first of them.
    """
    flagged = signup_flagged_counts(model.activity, model.contacts, ("event_created_at",), model.hot_activity)
    firsts = (
        flagged.where(F.col("is_after_acq"))
        .groupBy("contact_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("event_created_at").alias("first_after_at"),
            F.first("contact_created_at").alias("contact_created_at"),
        )
        .where(F.col("rows") >= MIN_EVENTS_AFTER_SIGNUP)
    )
    return firsts.join(model.utm, "contact_id", "left").select(
        "contact_id",
        F.coalesce("utm_source", F.lit(UNKNOWN_SOURCE)).alias("utm_source"),
        hours_between("contact_created_at", "first_after_at").alias("hours"),
    )


def time_to_first_engagement(model: ExportModel) -> DataFrame:
    """Per source: engaged users and mean, median (ceil(n/2)-th value) and max hours.

    The hours, one row per engaged user, are written once; mean and median both read them.
    """
    hours = stored(engagement_hours(model).select("utm_source", "hours"))
    stats = hours.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("engaged_users"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours")
    )
    median = order_statistic(hours, "utm_source", "hours", F.ceil(F.col("_n") / 2))
    return stats.join(median.withColumnRenamed("hours", "median_hours"), "utm_source").select(
        "utm_source", "engaged_users", "mean_hours", "median_hours", "max_hours"
    )


# Buckets per doubling of the value in order_statistic's first pass.
RANK_BUCKETS_PER_OCTAVE = 64


def _log_bucket(value: Column) -> Column:
    """A monotone bucket of a double: about 64 per doubling, sign kept, so a group has few buckets."""
    magnitude = F.floor(F.log2(F.lit(1.0) + F.abs(value)) * RANK_BUCKETS_PER_OCTAVE)
    return F.when(value < 0, -magnitude - 1).otherwise(magnitude).cast("long")


def order_statistic(df: DataFrame, group: str, value: str, rank: Column) -> DataFrame:
    """The value of the given 1-based rank (ascending) within each group, exactly.

    ``rank`` may use ``_n``, the group's row count. First pass: counts per
    (group, log-scale bucket), at most about a thousand buckets per group,
    locate the bucket holding the rank. Second pass: only that bucket's
    distinct values are ranked. No group's values are gathered in one task.
    """
    values = df.select(group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    buckets = values.groupBy(group, _log_bucket(F.col("_v")).alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(group).orderBy("_b")
    located = (
        buckets.withColumns(
            {
                "_upto": F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                "_n": F.sum("_c").over(Window.partitionBy(group)),
            }
        )
        .withColumn("_rank", rank.cast("long"))
        .where((F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_c") < F.col("_rank")))
        .select(group, "_b", (F.col("_rank") - (F.col("_upto") - F.col("_c"))).alias("_within"))
    )
    in_bucket = (
        values.withColumn("_b", _log_bucket(F.col("_v")))
        .join(located, [group, "_b"])
        .groupBy(group, "_within", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    within = Window.partitionBy(group).orderBy("_v")
    running = in_bucket.withColumn(
        "_upto", F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    hit = (F.col("_upto") >= F.col("_within")) & (F.col("_upto") - F.col("_c") < F.col("_within"))
    return running.where(hit).select(group, F.col("_v").alias(value))


def _day_stats(events: DataFrame) -> DataFrame:
    """Per contact with dated events: first, second and last active day."""
    days = _active_days(events)
    return days.groupBy("contact_id").agg(
        F.min("activity_day").alias("first_day"),
        F.max("activity_day").alias("last_day"),
        # active days are bounded by the 2000-2100 timestamp range, so the set is small
        F.array_sort(F.collect_set("activity_day")).alias("_days"),
    )


def _return_gaps(events: DataFrame) -> DataFrame:
    """Per contact with two active days or more: the days between its first two."""
    stats = _day_stats(events).where(F.size("_days") >= 2)
    return stats.select("contact_id", F.datediff(F.col("_days")[1], F.col("_days")[0]).alias("gap_days"))


def return_gap_by_source(model: ExportModel) -> DataFrame:
    return (
        _with_source(_return_gaps(_known_events(model)), model)
        .groupBy("utm_source")
        .agg(
            F.count(F.lit(1)).alias("returning_users"),
            F.avg("gap_days").alias("mean_gap_days"),
            F.max("gap_days").cast("long").alias("max_gap_days"),
        )
    )


def source_quality_score(model: ExportModel, quick_days: int = 7) -> DataFrame:
    """Sources ranked by how good their users are, for budget decisions.

    The score is the mean of three shares: engaged users, retained users, and users
    back within ``quick_days`` of their first active day. Sources rank by the lower
    end of its 95% interval, so that one with few users cannot lead by chance.
    """
    users = model.known_users.join(_return_gaps(model.activity), "contact_id", "left")
    counts = users.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("acquisition_volume"),
        F.count_if("engaged").alias("engaged_users"),
        F.count_if("retained").alias("retention_users"),
        F.count_if(F.col("gap_days") <= quick_days).alias("quick_returns"),
    )
    good = F.col("engaged_users") + F.col("retention_users") + F.col("quick_returns")
    scored = counts.withColumn("score", safe_ratio(good, F.col("acquisition_volume") * 3))
    lower, upper = wilson_bounds("score", "acquisition_volume")
    scored = scored.withColumns({
        "score_lower": F.when(F.col("score") == 0, F.lit(0.0)).otherwise(lower),
        "score_upper": F.when(F.col("score") == 1, F.lit(1.0)).otherwise(upper),
    })
    # one row per source, so a global window over it is a tiny single task
    best_first = Window.orderBy(F.desc("score_lower"), F.desc("acquisition_volume"), "utm_source")
    return scored.select(F.row_number().over(best_first).cast("int").alias("rank"), *scored.columns)


def reactivated_users_by_source(model: ExportModel, dormant_days: int = 30) -> DataFrame:
    """Per source: users with activity, and those who came back after ``dormant_days`` whole days without any."""
    came_back = F.filter(
        "_days", lambda day, i: F.datediff(day, F.get("_days", i - 1)) > dormant_days
    )
    comebacks = _day_stats(_known_events(model)).select("contact_id", F.size(came_back).alias("_comebacks"))
    return (
        model.sourced_contacts.join(comebacks, "contact_id", "left")
        .groupBy("utm_source")
        .agg(
            F.count("_comebacks").alias("active_users"),
            F.count_if(F.col("_comebacks") > 0).alias("reactivated_users"),
            F.coalesce(F.sum("_comebacks"), F.lit(0)).cast("long").alias("comebacks"),
        )
    )


def contact_lifetime_by_source(model: ExportModel) -> DataFrame:
    days = _active_days(_known_events(model)).groupBy("contact_id").agg(
        F.datediff(F.max("activity_day"), F.min("activity_day")).alias("span_days")
    )
    return (
        _with_source(days, model)
        .groupBy("utm_source")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.avg("span_days").alias("mean_span_days"),
            F.max("span_days").cast("long").alias("max_span_days"),
        )
    )


def pre_signup_activity_by_source(model: ExportModel) -> DataFrame:
    flagged = signup_flagged_counts(model.activity, model.contacts, ("event_created_at",), model.hot_activity)
    pre = (
        flagged.where(F.col("event_created_at") < F.col("contact_created_at"))
        .groupBy("contact_id")
        .agg(F.sum("rows").alias("pre_rows"))
    )
    users = model.known_users.join(pre, "contact_id", "left")
    return users.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("pre_rows") > 0).alias("pre_signup_users"),
        F.coalesce(F.sum("pre_rows"), F.lit(0)).cast("long").alias("pre_signup_rows"),
        F.count_if(F.col("retained") & ~F.col("engaged")).alias("retained_not_engaged"),
    )


def dormant_contacts_by_source(model: ExportModel) -> DataFrame:
    grouped = model.known_users.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("total_events") == 0).alias("dormant_users")
    )
    return grouped.withColumn("dormant_share", safe_ratio("dormant_users", "users"))


def hourly_activity_profile(model: ExportModel) -> DataFrame:
    flagged = signup_flagged_counts(model.activity, model.contacts, ("event_created_at",), model.hot_activity)
    slots = (
        flagged.where(F.col("is_after_acq"))
        .groupBy(
            "contact_id",
            (F.weekday(F.to_date("event_created_at")) + 1).cast("int").alias("weekday"),
            F.hour("event_created_at").cast("int").alias("hour"),
        )
        .agg(F.sum("rows").alias("rows"))
    )
    return (
        _with_source(slots, model)
        .groupBy("utm_source", "weekday", "hour")
        .agg(F.sum("rows").cast("long").alias("event_rows"), F.count(F.lit(1)).alias("contacts"))
    )


def top_contacts_by_activity(model: ExportModel, k: int = 100) -> DataFrame:
    """The k users with most distinct events (ties by contact_id); a distributed top-k."""
    order = [F.desc("total_events"), F.asc("contact_id")]
    top = model.known_users.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "contact_id",
        "utm_source",
        "total_events",
        "distinct_event_days",
    )


def engagement_rate_intervals(kpis: DataFrame) -> DataFrame:
    e_rate, e_low, e_high = wilson_interval("engaged_users", "acquisition_volume")
    r_rate, r_low, r_high = wilson_interval("retention_users", "acquisition_volume")
    return kpis.select(
        "utm_source",
        e_rate.alias("engagement_rate"),
        e_low.alias("engagement_lower"),
        e_high.alias("engagement_upper"),
        r_rate.alias("retention_rate"),
        r_low.alias("retention_lower"),
        r_high.alias("retention_upper"),
    )


def source_lift_vs_overall(kpis: DataFrame) -> DataFrame:
    # kpis holds one row per source, so a global window over it is a tiny single task
    everything = Window.partitionBy()
    overall_e = safe_ratio(F.sum("engaged_users").over(everything), F.sum("acquisition_volume").over(everything))
    overall_r = safe_ratio(F.sum("retention_users").over(everything), F.sum("acquisition_volume").over(everything))
    return kpis.select(
        "utm_source",
        F.try_divide(safe_ratio("engaged_users", "acquisition_volume"), overall_e).alias("engagement_lift"),
        F.try_divide(safe_ratio("retention_users", "acquisition_volume"), overall_r).alias("retention_lift"),
    )


def _counts_by(users: DataFrame, *keys: str) -> DataFrame:
    return users.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("acquisition_volume"),
        F.count_if("engaged").alias("engaged_users"),
        F.count_if("retained").alias("retention_users"),
    )


def source_kpis_by_country(model: ExportModel) -> DataFrame:
    country = first_field_values(model.lines, {"country": "country"})
    users = model.known_users.join(country, "contact_id", "left")
    return _counts_by(users, "utm_source", "country")


def campaign_breakdown(model: ExportModel) -> DataFrame:
    fields = first_field_values(
        model.lines,
        {"utm_medium": "utm_medium", "utm_campaign": "utm_campaign"},
        lowercase=("utm_medium", "utm_campaign"),
    )
    users = model.known_users.join(fields, "contact_id", "left")
    return _counts_by(users, "utm_source", "utm_medium", "utm_campaign")


def first_vs_last_source(model: ExportModel) -> DataFrame:
    per_contact = (
        field_lines(model.lines, "utm_source")
        .groupBy("contact_id")
        .agg(
            F.min_by(F.lower("field_value"), "row_order").alias("first_source"),
            F.max_by(F.lower("field_value"), "row_order").alias("last_source"),
        )
    )
    return per_contact.groupBy("first_source", "last_source").agg(F.count(F.lit(1)).alias("contacts"))


# Lower edges of the activity histogram buckets (distinct events per user).
HISTOGRAM_EDGES = (0, 1, 2, 5, 10, 50)


def activity_histogram_by_source(model: ExportModel, edges: tuple[int, ...] = HISTOGRAM_EDGES) -> DataFrame:
    bucket = F.lit(edges[0])
    for edge in edges[1:]:
        bucket = F.when(F.col("total_events") >= edge, F.lit(edge)).otherwise(bucket)
    return (
        model.known_users.withColumn("bucket_start", bucket.cast("int"))
        .groupBy("utm_source", "bucket_start")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("engaged").alias("engaged_users"))
    )


def kpis_by_first_category(model: ExportModel) -> DataFrame:
    firsts = _first_post_signup(model).select("contact_id", "first_category")
    engaged = model.known_users.where(F.col("engaged")).join(firsts, "contact_id", "left")
    grouped = engaged.groupBy("utm_source", "first_category").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("retained").alias("retention_users")
    )
    return grouped.withColumn("retention_rate", half_even_ratio("retention_users", "users"))


# Form fields of the contact profile, output column -> field title.
PROFILE_FIELDS = {
    "utm_medium": "utm_medium",
    "utm_campaign": "utm_campaign",
    "country": "country",
    "company": "company",
    "job_title": "job_title",
}


def contact_profiles(model: ExportModel) -> DataFrame:
    """One wide row per non-null contact: dates, source fields and first profile fields."""
    fields = first_field_values(model.lines, PROFILE_FIELDS, lowercase=("utm_medium", "utm_campaign"))
    contacts = model.contacts.where(F.col("contact_id").isNotNull())
    return (
        contacts.join(model.utm, "contact_id", "left")
        .join(fields, "contact_id", "left")
        .select(*CONTACT_COLUMNS, "utm_source", *PROFILE_FIELDS)
    )


def event_repeat_factor(model: ExportModel) -> DataFrame:
    per_contact = _known_events(model).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events")
    )
    grouped = (
        _with_source(per_contact, model)
        .groupBy("utm_source")
        .agg(F.sum("rows").cast("long").alias("event_rows"), F.sum("events").cast("long").alias("distinct_events"))
    )
    return grouped.withColumn("repeat_factor", safe_ratio("event_rows", "distinct_events"))


def dedup_events(model: ExportModel) -> DataFrame:
    """One row per (contact_id, event_id), attributes whole from the pair's first line."""
    first = F.min_by(F.struct("event_category", "event_created_at", "event_hash"), "row_order")
    grouped = model.event_rows.groupBy("contact_id", "event_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.select("contact_id", "event_id", "_first.*", "lines")


def source_kpis_as_of(raw: DataFrame, cutoff: str, **model_options) -> DataFrame:
    """source_kpis over the lines exported up to ``cutoff`` (first lines among those)."""
    kept = raw.where(F.col("exported_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return source_kpis(ExportModel(kept, **model_options).users)


def kpi_change_between_cutoffs(raw: DataFrame, t1: str, t2: str) -> DataFrame:
    cols = ("acquisition_volume", "engaged_users", "retention_users")
    names = ("volume", "engaged", "retained")
    a = source_kpis_as_of(raw, t1).select("utm_source", *[F.col(c).alias(f"{n}_t1") for c, n in zip(cols, names)])
    b = source_kpis_as_of(raw, t2).select("utm_source", *[F.col(c).alias(f"{n}_t2") for c, n in zip(cols, names)])
    both = a.join(b, "utm_source", "full")
    return both.select(
        "utm_source",
        *[F.coalesce(F.col(f"{n}_{t}"), F.lit(0)).cast("long").alias(f"{n}_{t}") for n in names for t in ("t1", "t2")],
    )
