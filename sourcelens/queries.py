"""Ready-to-run queries over a folder of export tables.

Each function takes a SparkSession and the folder holding ``crm_export``,
``export_files``, ``file_deliveries``, ``export_batches`` and ``source_spend`` as Parquet, and returns a DataFrame.
They wire the sources to the operators with default parameters; the operators
themselves take DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.operators import kpis as K
from sourcelens.operators import reports as R
from sourcelens.operators.cleaning import (
    DATE_COLUMNS,
    ORDER_COLUMN,
    RAW_TEXT_COLUMNS,
    clean_text as clean_text_op,
    parse_timestamps as parse_timestamps_op,
)
from sourcelens.operators.model import EVENT_COLUMNS, ExportModel
from sourcelens.sources.export import load_table

EXPORT = "crm_export"
FILES = "export_files"
BATCHES = "export_batches"
SPEND = "source_spend"
DELIVERIES = "file_deliveries"

# Default cutoffs for the two-cutoff comparison: mid-year and year end of 2024.
DEFAULT_CUTOFFS = ("2024-06-30 23:59:59", "2024-12-31 23:59:59")


def export(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, EXPORT)


def model(spark: SparkSession, folder: str) -> ExportModel:
    return ExportModel(export(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return clean_text_op(export(spark, folder)).select(ORDER_COLUMN, *RAW_TEXT_COLUMNS)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return parse_timestamps_op(clean_text_op(export(spark, folder))).select(ORDER_COLUMN, *DATE_COLUMNS)


def bound_timestamps_query(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).lines.select(ORDER_COLUMN, *DATE_COLUMNS)


def contact_table(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).contacts


def source_table(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).utm


def event_table(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).events


def flag_events(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).flagged.select(*EVENT_COLUMNS, "contact_created_at", "is_after_acq")


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).users


def source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return K.source_kpis(model(spark, folder).users)


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return K.category_shares(model(spark, folder))


def kpi_series(spark: SparkSession, folder: str) -> DataFrame:
    return K.kpi_series(K.source_kpis(model(spark, folder).users))


def category_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return K.category_mix_by_month(model(spark, folder))


def category_share_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return K.category_share_rollup(model(spark, folder))


def source_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return K.source_category_pivot(model(spark, folder))


def funnel_matrix_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.funnel_matrix_by_source(model(spark, folder))


def source_kpis_by_signup_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_kpis_by_signup_month(model(spark, folder))


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return R.weekly_retention_cohorts(model(spark, folder))


def cohort_retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.cohort_retention_rates(model(spark, folder))


def source_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_quality_score(model(spark, folder))


def reactivated_users_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.reactivated_users_by_source(model(spark, folder))


def acquisition_cost_report(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.spending import acquisition_cost_report as op

    return op(model(spark, folder), load_table(spark, folder, SPEND))


def attribution_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit and its summary per cause; returns the audit read back."""
    from sourcelens.operators.spending import attribution_gap_audit as op, attribution_gap_summary
    from sourcelens.plans.report import write_table

    location = _work(spark, "attribution_gaps")
    audit = write_table(op(model(spark, folder)), f"{location}/users")
    write_table(attribution_gap_summary(audit), f"{location}/causes")
    return audit


def daily_active_contacts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_active_contacts_by_source(model(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    return R.dedup_events(model(spark, folder))


def time_to_first_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return R.time_to_first_engagement(model(spark, folder))


def return_gap_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.return_gap_by_source(model(spark, folder))


def contact_lifetime_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.contact_lifetime_by_source(model(spark, folder))


def pre_signup_activity_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.pre_signup_activity_by_source(model(spark, folder))


def dormant_contacts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.dormant_contacts_by_source(model(spark, folder))


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.hourly_activity_profile(model(spark, folder))


def top_contacts_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_contacts_by_activity(model(spark, folder))


def source_kpis_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_kpis_as_of(export(spark, folder), DEFAULT_CUTOFFS[0])


def kpi_change_between_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi_change_between_cutoffs(export(spark, folder), *DEFAULT_CUTOFFS)


def engagement_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return R.engagement_rate_intervals(K.source_kpis(model(spark, folder).users))


def source_lift_vs_overall(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_lift_vs_overall(K.source_kpis(model(spark, folder).users))


def source_kpis_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.source_kpis_by_country(model(spark, folder))


def campaign_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return R.campaign_breakdown(model(spark, folder))


def first_vs_last_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.first_vs_last_source(model(spark, folder))


def activity_histogram_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.activity_histogram_by_source(model(spark, folder))


def kpis_by_first_category(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpis_by_first_category(model(spark, folder))


def event_repeat_factor(spark: SparkSession, folder: str) -> DataFrame:
    return R.event_repeat_factor(model(spark, folder))


def export_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import export_quality_profile as op

    return op(export(spark, folder))


def quarantine_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import quarantine_export_rows as op

    return op(export(spark, folder))[1]


def duplicate_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import duplicate_export_rows as op

    return op(export(spark, folder))


def conflicting_event_records(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import conflicting_event_records as op

    return op(model(spark, folder))


def conflicting_contact_records(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import conflicting_contact_records as op

    return op(model(spark, folder))


def source_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import source_variant_audit as op

    return op(export(spark, folder))


def category_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import category_variant_audit as op

    return op(export(spark, folder))


def multi_source_contacts(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import multi_source_contacts as op

    return op(model(spark, folder))


def late_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import late_export_rows as op

    return op(model(spark, folder))


def heavy_contacts(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import heavy_contacts as op

    return op(model(spark, folder))


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import field_coverage as op

    return op(model(spark, folder))


def export_batch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.quality import export_batch_completeness as op

    return op(export(spark, folder), load_table(spark, folder, BATCHES))


def approx_contacts_per_source(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.approx import approx_contacts_per_source as op

    return op(model(spark, folder))


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.approx import approx_activity_quantiles as op

    return op(model(spark, folder))


def approx_time_to_engage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.approx import approx_time_to_engage_quantiles as op

    return op(model(spark, folder))


def approx_distinct_field_values(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.approx import approx_distinct_field_values as op

    return op(export(spark, folder))


def sampled_source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.approx import sampled_source_kpis as op

    return op(export(spark, folder))


def contact_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.identity import contact_identity_clusters as op

    return op(model(spark, folder))


def resolved_source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.identity import resolved_source_kpis as op

    return op(model(spark, folder))


def unknown_source_propagation(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.identity import unknown_source_propagation as op

    return op(model(spark, folder))


def _work(spark: SparkSession, name: str) -> str:
    from sourcelens.session import work_location

    return work_location(spark, name)


def publish_model(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.publish import publish_model as op

    return op(spark, model(spark, folder), _work(spark, "model"))


def _published(spark: SparkSession, folder: str) -> str:
    from sourcelens.plans.publish import publish_model as op

    location = _work(spark, "model")
    op(spark, model(spark, folder), location)
    return location


def list_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.publish import list_model_tables as op

    return op(spark, _published(spark, folder))


def top_sources_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.publish import top_sources_by_volume as op

    return op(spark, _published(spark, folder))


def acquisition_report(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.report import acquisition_report as op

    return op(spark, export(spark, folder), _work(spark, "report"))


def contact_profiles(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.report import write_table

    return write_table(R.contact_profiles(model(spark, folder)), _work(spark, "contact_profiles"))


def dedup_events_table(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.report import write_table

    return write_table(R.dedup_events(model(spark, folder)), _work(spark, "dedup_events"))


def export_quality_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model and write the profile of the export it came from into the same location."""
    from sourcelens.operators.quality import export_quality_profile as op
    from sourcelens.plans.publish import table_path
    from sourcelens.plans.report import write_table

    return write_table(op(export(spark, folder)), table_path(_published(spark, folder), "quality_profile"))


def quarantine_export_rows_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean and quarantined lines; returns the quarantined lines read back."""
    from sourcelens.plans.report import write_quarantine

    return write_quarantine(export(spark, folder), _work(spark, "quarantine"))


def incremental_acquisition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.batches import incremental_acquisition_refresh as op

    batches = [r["batch_id"] for r in load_table(spark, folder, BATCHES).select("batch_id").collect()]
    present = [r["export_batch"] for r in export(spark, folder).select("export_batch").distinct().collect()]
    return op(spark, export(spark, folder), sorted(set(batches) | set(present)), _work(spark, "refresh"))


# Batch merged by default: the first batch cut in April 2024.
DEFAULT_MERGE_BATCH = 20240407
# Default backfill range: the batches of March 2024.
DEFAULT_BACKFILL = (20240301, 20240331)


def merge_contacts_batch(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.batches import merge_contacts_batch as op

    return op(spark, export(spark, folder), DEFAULT_MERGE_BATCH, _work(spark, "contacts_merge"))


def reprocess_batches(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.batches import reprocess_batches as op

    return op(spark, export(spark, folder), *DEFAULT_BACKFILL, _work(spark, "backfill"))


def weekly_kpi_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.batches import weekly_kpi_snapshots as op

    return op(export(spark, folder), load_table(spark, folder, BATCHES))


def user_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.batches import user_change_feed as op

    return op(export(spark, folder), load_table(spark, folder, BATCHES), _work(spark, "user_changes"))


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """All accepted records; rejected files and malformed records are written beside them."""
    from sourcelens.plans.csv_report import read_export as op

    return op(load_table(spark, folder, FILES), _work(spark, "read_export"))


def export_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.csv_checks import export_schema_check as op

    return op(load_table(spark, folder, FILES))


def csv_acquisition_report(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.csv_report import csv_acquisition_report as op

    return op(spark, load_table(spark, folder, FILES), _work(spark, "csv_report"))


def file_drop_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.plans.file_drop import file_drop_refresh as op

    return op(spark, load_table(spark, folder, DELIVERIES), _work(spark, "file_drop"))


def erase_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model, then erase the contacts that dominate the export."""
    from sourcelens.plans.publish import erase_contacts as op

    return op(spark, heavy_contacts(spark, folder), _published(spark, folder))


def restore_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the model before and after the largest batch, then go back to the one before."""
    from sourcelens.plans.publish import publish_model as publish, restore_model
    from sourcelens.plans.versions import Versions

    raw, location = export(spark, folder), _work(spark, "model")
    sizes = raw.groupBy("export_batch").agg(F.count("*").alias("lines"))
    bad = sizes.agg(F.max(F.struct("lines", "export_batch")).alias("m")).select("m.export_batch").first()[0]
    publish(spark, ExportModel(raw.where(F.col("export_batch") < F.lit(bad))), location)
    good = Versions(spark, location).current()
    after = publish(spark, ExportModel(raw.where(F.col("export_batch") <= F.lit(bad))), location)
    restored = restore_model(spark, good, location)
    return after.withColumnRenamed("row_count", "bad_row_count").join(restored, "table_name")


def _learned_tables(result, location: str) -> DataFrame:
    """Write a learned result's rows and, beside them, its held-out figures; returns the rows read back."""
    from sourcelens.plans.report import write_table

    spark = result.rows.sparkSession
    figures = [(name, float(value)) for name, value in result.metrics.items()]
    write_table(spark.createDataFrame(figures, "metric string, value double"), f"{location}/metrics")
    return write_table(result.rows, f"{location}/rows")


def retention_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.learning import retention_propensity as op

    return _learned_tables(op(model(spark, folder)), _work(spark, "retention_propensity"))


def unknown_source_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.learning import unknown_source_classifier as op

    return _learned_tables(op(model(spark, folder)), _work(spark, "source_classifier"))


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    from sourcelens.operators.learning import engagement_segments as op

    return op(model(spark, folder))
