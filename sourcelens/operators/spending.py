"""What acquired users cost, and why some of them have no source to charge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.functions import clean_text_columns, safe_ratio
from sourcelens.operators.model import UNKNOWN_SOURCE, ExportModel


def acquisition_cost_report(model: ExportModel, spend: DataFrame) -> DataFrame:
    """Per source and month: spend, and its cost per signup, engaged user and retained user.

    ``spend`` has utm_source, booked_at and amount_cents (negative for credit notes).
    Its sources are cleaned like the export's. Users count in the month they signed up;
    users and bookings without a date share a month of their own (null). Both are
    stacked and added up, so no booking or user is lost where the other is missing.
    """
    users = model.known_users.select(
        "utm_source",
        F.trunc(F.to_date("contact_created_at"), "month").alias("month"),
        F.lit(0).cast("decimal(38,0)").alias("cents"),
        F.lit(1).alias("users"),
        F.col("engaged").cast("int").alias("engaged"),
        F.col("retained").cast("int").alias("retained"),
    )
    bookings = clean_text_columns(spend, ("utm_source",)).select(
        F.coalesce(F.lower("utm_source"), F.lit(UNKNOWN_SOURCE)).alias("utm_source"),
        F.trunc(F.to_date("booked_at"), "month").alias("month"),
        F.coalesce(F.col("amount_cents"), F.lit(0)).cast("decimal(38,0)").alias("cents"),
        *[F.lit(0).alias(c) for c in ("users", "engaged", "retained")],
    )
    totals = users.unionByName(bookings).groupBy("utm_source", "month").agg(
        F.sum("cents").alias("spend_cents"),
        F.sum("users").alias("acquisition_volume"),
        F.sum("engaged").alias("engaged_users"),
        F.sum("retained").alias("retention_users"),
    )
    return totals.select(
        *totals.columns,
        safe_ratio("spend_cents", "acquisition_volume").alias("cost_per_signup"),
        safe_ratio("spend_cents", "engaged_users").alias("cost_per_engaged_user"),
        safe_ratio("spend_cents", "retention_users").alias("cost_per_retained_user"),
    )


def attribution_gap_audit(model: ExportModel) -> DataFrame:
    """Why each user without a source has none, and the source that its form fields still name.

    Source fields are found in any spelling ("UTM-Source", "utm source"). ``cause`` is
    'recoverable' (one names a source), 'named_unknown' (one says "unknown"),
    'empty_value' (all are empty) or 'no_tracking' (there is none).
    """
    is_source = F.translate(F.lower("field_title"), " -_", "") == "utmsource"
    lines = model.lines.where(is_source & F.col("contact_id").isNotNull())
    value = F.lower("field_value")
    fields = lines.groupBy("contact_id").agg(
        F.min_by(value, F.when(value != UNKNOWN_SOURCE, F.col("row_order"))).alias("recoverable_source"),
        F.coalesce(F.max(value == UNKNOWN_SOURCE), F.lit(False)).alias("_named"),
    )
    cause = (
        F.when(F.col("recoverable_source").isNotNull(), "recoverable")
        .when(F.col("_named"), "named_unknown")
        .when(F.col("_named").isNotNull(), "empty_value")
        .otherwise("no_tracking")
    )
    unattributed = model.known_users.where(F.col("utm_source") == UNKNOWN_SOURCE)
    return unattributed.join(fields, "contact_id", "left").select(
        "contact_id", cause.alias("cause"), "recoverable_source", "engaged", "retained"
    )


def attribution_gap_summary(audit: DataFrame) -> DataFrame:
    """Users, engaged and retained users per cause."""
    return audit.groupBy("cause").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("engaged").alias("engaged_users"),
        F.count_if("retained").alias("retention_users"),
    )
