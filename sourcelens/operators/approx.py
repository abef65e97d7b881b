"""Approximate and sampled KPIs for dashboards: sketches instead of exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcelens.functions import clean_text_value, safe_ratio
from sourcelens.operators.model import UNKNOWN_SOURCE, ExportModel
from sourcelens.operators.reports import engagement_hours

# Quantiles reported by the approximate quantile reports.
QUANTILES = (0.5, 0.9, 0.99)
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02
# Sketch accuracy of percentile_approx (rank error about n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_contacts_per_source(model: ExportModel, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct contacts per source; needs no event data at all."""
    contacts = model.contacts.select("contact_id").join(model.utm, "contact_id", "left")
    sourced = contacts.withColumn("utm_source", F.coalesce("utm_source", F.lit(UNKNOWN_SOURCE)))
    return sourced.groupBy("utm_source").agg(F.approx_count_distinct("contact_id", rsd).alias("approx_contacts"))


def _quantile_rows(df: DataFrame, value: str, out: str, cast: str, quantiles=QUANTILES) -> DataFrame:
    sketch = F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY)
    per_source = df.groupBy("utm_source").agg(sketch.alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_values").alias("v"))
    return per_source.select("utm_source", F.explode(pairs).alias("_p")).select(
        "utm_source", F.col("_p.quantile").alias("quantile"), F.col("_p.v").cast(cast).alias(out)
    )


def approx_activity_quantiles(model: ExportModel) -> DataFrame:
    return _quantile_rows(model.known_users, "total_events", "total_events_at", "long")


def approx_time_to_engage_quantiles(model: ExportModel) -> DataFrame:
    return _quantile_rows(engagement_hours(model), "hours", "hours_at", "double")


def approx_distinct_field_values(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    lines = raw.select(
        clean_text_value("field_title").alias("field_title"), clean_text_value("field_value").alias("field_value")
    ).where(F.col("field_title").isNotNull())
    return lines.groupBy("field_title").agg(F.approx_count_distinct("field_value", rsd).alias("approx_values"))


def contact_sample(raw: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Lines of a pseudo-random, independent ``fraction`` of contacts (all lines of each).

    Every model table is per contact, so the model of the sampled lines holds
    exactly the sampled users' rows, at about ``fraction`` of the cost.
    """
    contact = clean_text_value("contact_id")
    unit = F.pmod(F.xxhash64(contact, F.lit(seed)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    return raw.where(contact.isNotNull() & (unit < F.lit(fraction)))


def sampled_source_kpis(raw: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    users = ExportModel(contact_sample(raw, fraction, seed)).known_users
    per_source = users.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("kept"), F.count_if("engaged").alias("eng"), F.count_if("retained").alias("ret")
    )
    return per_source.select(
        "utm_source",
        (F.col("kept") / F.lit(float(fraction))).alias("est_volume"),
        safe_ratio("eng", "kept").alias("est_engagement_rate"),
        safe_ratio("ret", "kept").alias("est_retention_rate"),
    )
