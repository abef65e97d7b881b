"""Spark queries against the DuckDB reference SQL on the sf0.01 export."""

from __future__ import annotations

import duckdb
import pytest

from sourcelens import queries as Q
from sourcelens.operators import reference_sql as S
from tests.compare import assert_same, duck_rows, spark_rows

CASES = {
    "clean_text": (Q.clean_text, S.CLEAN_TEXT_SQL),
    "bound_timestamps": (Q.bound_timestamps_query, S.BOUND_TIMESTAMPS_SQL),
    "contact_table": (Q.contact_table, S.CONTACT_TABLE_SQL),
    "source_table": (Q.source_table, S.SOURCE_TABLE_SQL),
    "event_table": (Q.event_table, S.EVENT_TABLE_SQL),
    "flag_events": (Q.flag_events, S.FLAG_EVENTS_SQL),
    "user_activity": (Q.user_activity, S.USER_ACTIVITY_SQL),
    "source_kpis": (Q.source_kpis, S.SOURCE_KPIS_SQL),
    "category_shares": (Q.category_shares, S.CATEGORY_SHARES_SQL),
    "funnel_matrix_by_source": (Q.funnel_matrix_by_source, S.FUNNEL_MATRIX_BY_SOURCE_SQL),
    "dormant_contacts_by_source": (Q.dormant_contacts_by_source, S.DORMANT_CONTACTS_BY_SOURCE_SQL),
    "event_repeat_factor": (Q.event_repeat_factor, S.EVENT_REPEAT_FACTOR_SQL),
    "daily_active_contacts_by_source": (Q.daily_active_contacts_by_source, S.DAILY_ACTIVE_CONTACTS_BY_SOURCE_SQL),
    "category_share_rollup": (Q.category_share_rollup, S.CATEGORY_SHARE_ROLLUP_SQL),
    "activity_histogram_by_source": (Q.activity_histogram_by_source, S.ACTIVITY_HISTOGRAM_BY_SOURCE_SQL),
    "source_kpis_by_signup_month": (Q.source_kpis_by_signup_month, S.SOURCE_KPIS_BY_SIGNUP_MONTH_SQL),
    "top_contacts_by_activity": (Q.top_contacts_by_activity, S.TOP_CONTACTS_BY_ACTIVITY_SQL),
    "parse_timestamps": (Q.parse_timestamps, S.PARSE_TIMESTAMPS_SQL),
    "kpi_series": (Q.kpi_series, S.KPI_SERIES_SQL),
    "category_mix_by_month": (Q.category_mix_by_month, S.CATEGORY_MIX_BY_MONTH_SQL),
    "source_category_pivot": (Q.source_category_pivot, S.SOURCE_CATEGORY_PIVOT_SQL),
    "weekly_retention_cohorts": (Q.weekly_retention_cohorts, S.WEEKLY_RETENTION_COHORTS_SQL),
    "time_to_first_engagement": (Q.time_to_first_engagement, S.TIME_TO_FIRST_ENGAGEMENT_SQL),
    "return_gap_by_source": (Q.return_gap_by_source, S.RETURN_GAP_BY_SOURCE_SQL),
    "contact_lifetime_by_source": (Q.contact_lifetime_by_source, S.CONTACT_LIFETIME_BY_SOURCE_SQL),
    "pre_signup_activity_by_source": (Q.pre_signup_activity_by_source, S.PRE_SIGNUP_ACTIVITY_BY_SOURCE_SQL),
    "hourly_activity_profile": (Q.hourly_activity_profile, S.HOURLY_ACTIVITY_PROFILE_SQL),
    "kpis_by_first_category": (Q.kpis_by_first_category, S.KPIS_BY_FIRST_CATEGORY_SQL),
    "source_kpis_by_country": (Q.source_kpis_by_country, S.SOURCE_KPIS_BY_COUNTRY_SQL),
    "campaign_breakdown": (Q.campaign_breakdown, S.CAMPAIGN_BREAKDOWN_SQL),
    "first_vs_last_source": (Q.first_vs_last_source, S.FIRST_VS_LAST_SOURCE_SQL),
    "engagement_rate_intervals": (Q.engagement_rate_intervals, S.ENGAGEMENT_RATE_INTERVALS_SQL),
    "source_lift_vs_overall": (Q.source_lift_vs_overall, S.SOURCE_LIFT_VS_OVERALL_SQL),
    "dedup_events": (Q.dedup_events, S.DEDUP_EVENTS_SQL),
    "duplicate_export_rows": (Q.duplicate_export_rows, S.DUPLICATE_EXPORT_ROWS_SQL),
    "late_export_rows": (Q.late_export_rows, S.LATE_EXPORT_ROWS_SQL),
    "field_coverage": (Q.field_coverage, S.FIELD_COVERAGE_SQL),
    "conflicting_event_records": (Q.conflicting_event_records, S.CONFLICTING_EVENT_RECORDS_SQL),
    "conflicting_contact_records": (Q.conflicting_contact_records, S.CONFLICTING_CONTACT_RECORDS_SQL),
    "source_variant_audit": (Q.source_variant_audit, S.SOURCE_VARIANT_AUDIT_SQL),
    "category_variant_audit": (Q.category_variant_audit, S.CATEGORY_VARIANT_AUDIT_SQL),
    "multi_source_contacts": (Q.multi_source_contacts, S.MULTI_SOURCE_CONTACTS_SQL),
    "heavy_contacts": (Q.heavy_contacts, S.HEAVY_CONTACTS_SQL),
    "export_batch_completeness": (Q.export_batch_completeness, S.EXPORT_BATCH_COMPLETENESS_SQL),
    "quarantine_export_rows": (Q.quarantine_export_rows, S.QUARANTINE_EXPORT_ROWS_SQL),
    "export_quality_profile": (Q.export_quality_profile, S.EXPORT_QUALITY_PROFILE_SQL),
    "contact_profiles": (Q.contact_profiles, S.CONTACT_PROFILES_SQL),
    "source_kpis_as_of": (Q.source_kpis_as_of, S.SOURCE_KPIS_AS_OF_SQL),
    "kpi_change_between_cutoffs": (Q.kpi_change_between_cutoffs, S.KPI_CHANGE_BETWEEN_CUTOFFS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for table in ("crm_export", "export_batches"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    assert_same(spark_rows(query(spark, folder)), duck_rows(duck, sql))
