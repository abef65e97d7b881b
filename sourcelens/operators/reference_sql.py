"""Reference SQL (DuckDB dialect) for the model and the reports with fixed results.

These texts restate, in plain SQL over the ``crm_export`` table, what the
Spark operators compute. Tests run both and compare. They are test oracles,
written for a single-node engine, not an alternative execution path.
"""

from __future__ import annotations

from sourcelens.functions.text import CLEANED_NULL_TOKENS, READER_NULL_TOKENS, WHITESPACE


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_READER_TOKENS = ", ".join(_quote(t) for t in READER_NULL_TOKENS)
_CLEANED_TOKENS = ", ".join(_quote(t) for t in CLEANED_NULL_TOKENS)
_WS = _quote(WHITESPACE)
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def clean_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IN ({_READER_TOKENS}) OR trim({col}, {_WS}) IN ({_CLEANED_TOKENS}) "
        f"THEN NULL ELSE trim({col}, {_WS}) END"
    )


def parse_bound_sql(col: str) -> str:
    parsed = (
        f"CASE WHEN regexp_full_match({col}, '{_ISO}') AND NOT starts_with({col}, '0000') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END"
    )
    return (
        f"CASE WHEN ({parsed}) BETWEEN TIMESTAMP '2000-01-01 00:00:00' AND TIMESTAMP '2100-01-01 00:00:00' "
        f"THEN ({parsed}) END"
    )


_TEXT = ("contact_id", "contact_created_at", "contact_updated_at", "field_title", "field_value",
         "event_id", "event_category", "event_created_at", "event_hash")
_DATES = ("contact_created_at", "contact_updated_at", "event_created_at")

MODEL_CTES_SQL = f"""
WITH cleaned AS (
  SELECT row_order, export_batch, exported_at,
         {", ".join(f"{clean_sql(c)} AS {c}" for c in _TEXT)}
  FROM crm_export
), lines AS (
  SELECT row_order, export_batch, exported_at,
         {", ".join(f"{parse_bound_sql(c)} AS {c}" if c in _DATES else c for c in _TEXT)}
  FROM cleaned
), contacts AS (
  SELECT contact_id, contact_created_at, contact_updated_at FROM lines
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY row_order) = 1
), utm AS (
  SELECT contact_id, lower(field_value) AS utm_source FROM lines
  WHERE field_title = 'utm_source' AND contact_id IS NOT NULL AND field_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY row_order) = 1
), events AS (
  SELECT contact_id, event_id, event_category, event_created_at, event_hash, row_order, export_batch
  FROM lines WHERE event_id IS NOT NULL
), flagged AS (
  SELECT e.*, c.contact_created_at,
         coalesce(e.event_created_at >= c.contact_created_at, false) AS is_after_acq
  FROM events e LEFT JOIN contacts c ON e.contact_id IS NOT DISTINCT FROM c.contact_id
), activity AS (
  SELECT contact_id, count(DISTINCT event_id) AS total_events,
         sum(CASE WHEN is_after_acq THEN 1 ELSE 0 END) AS events_after_acq,
         min(event_created_at) AS first_event_at,
         count(DISTINCT CAST(event_created_at AS DATE)) AS distinct_event_days
  FROM flagged WHERE contact_id IS NOT NULL GROUP BY contact_id
), users AS (
  SELECT c.contact_id, c.contact_created_at, c.contact_updated_at,
         coalesce(u.utm_source, 'unknown') AS utm_source,
         CAST(coalesce(a.total_events, 0) AS BIGINT) AS total_events,
         CAST(coalesce(a.events_after_acq, 0) AS BIGINT) AS events_after_acq,
         a.first_event_at,
         CAST(coalesce(a.distinct_event_days, 0) AS BIGINT) AS distinct_event_days,
         coalesce(a.events_after_acq, 0) >= 1 AS engaged,
         coalesce(a.distinct_event_days, 0) >= 2 AS retained
  FROM contacts c
  LEFT JOIN utm u ON c.contact_id = u.contact_id
  LEFT JOIN activity a ON c.contact_id = a.contact_id
), known_users AS (
  SELECT * FROM users WHERE contact_id IS NOT NULL
), kpis AS (
  SELECT utm_source,
         CAST(count(contact_id) AS BIGINT) AS acquisition_volume,
         CAST(count_if(engaged) AS BIGINT) AS engaged_users,
         CAST(count_if(retained) AS BIGINT) AS retention_users,
         avg(total_events) AS avg_events_per_user
  FROM users GROUP BY utm_source
), cat_counts AS (
  SELECT coalesce(u.utm_source, 'unknown') AS utm_source, f.event_category,
         CAST(count(*) AS BIGINT) AS events
  FROM flagged f LEFT JOIN utm u ON f.contact_id = u.contact_id
  WHERE f.is_after_acq AND f.event_category IS NOT NULL
  GROUP BY 1, 2
)
"""


def rate_sql(num: str, den: str) -> str:
    return f"round_even(CAST({num} AS DOUBLE) / NULLIF({den}, 0) * 1000, 0) / 1000"


def with_model(select: str) -> str:
    return MODEL_CTES_SQL + select


CLEAN_TEXT_SQL = with_model(f"SELECT row_order, {', '.join(_TEXT)} FROM cleaned")
BOUND_TIMESTAMPS_SQL = with_model(f"SELECT row_order, {', '.join(_DATES)} FROM lines")
CONTACT_TABLE_SQL = with_model("SELECT * FROM contacts")
SOURCE_TABLE_SQL = with_model("SELECT * FROM utm")
EVENT_TABLE_SQL = with_model(
    "SELECT contact_id, event_id, event_category, event_created_at, event_hash FROM events"
)
FLAG_EVENTS_SQL = with_model(
    "SELECT contact_id, event_id, event_category, event_created_at, event_hash, contact_created_at, is_after_acq "
    "FROM flagged"
)
USER_ACTIVITY_SQL = with_model("SELECT * FROM users")
SOURCE_KPIS_SQL = with_model(
    "SELECT utm_source, acquisition_volume, engaged_users, retention_users, avg_events_per_user, "
    f"{rate_sql('engaged_users', 'acquisition_volume')} AS engagement_rate, "
    f"{rate_sql('retention_users', 'acquisition_volume')} AS retention_rate "
    "FROM kpis ORDER BY acquisition_volume DESC, utm_source"
)
CATEGORY_SHARES_SQL = with_model(
    "SELECT utm_source, event_category, events, "
    "CAST(sum(events) OVER (PARTITION BY utm_source) AS BIGINT) AS total_events, "
    f"{rate_sql('events', 'sum(events) OVER (PARTITION BY utm_source)')} AS share "
    "FROM cat_counts ORDER BY utm_source, event_category"
)
FUNNEL_MATRIX_BY_SOURCE_SQL = with_model(
    "SELECT utm_source, engaged, retained, CAST(count(*) AS BIGINT) AS users FROM known_users GROUP BY 1, 2, 3"
)
DORMANT_CONTACTS_BY_SOURCE_SQL = with_model(
    "SELECT utm_source, CAST(count(*) AS BIGINT) AS users, "
    "CAST(count_if(total_events = 0) AS BIGINT) AS dormant_users, "
    "CAST(count_if(total_events = 0) AS DOUBLE) / count(*) AS dormant_share FROM known_users GROUP BY 1"
)
EVENT_REPEAT_FACTOR_SQL = with_model(
    "SELECT u.utm_source, CAST(count(*) AS BIGINT) AS event_rows, "
    "CAST(count(DISTINCT (e.contact_id, e.event_id)) AS BIGINT) AS distinct_events, "
    "CAST(count(*) AS DOUBLE) / count(DISTINCT (e.contact_id, e.event_id)) AS repeat_factor "
    "FROM events e JOIN known_users u ON e.contact_id = u.contact_id GROUP BY 1"
)
DAILY_ACTIVE_CONTACTS_BY_SOURCE_SQL = with_model(
    "SELECT u.utm_source, CAST(e.event_created_at AS DATE) AS activity_day, "
    "CAST(count(DISTINCT e.contact_id) AS BIGINT) AS active_contacts, CAST(count(*) AS BIGINT) AS event_lines, "
    "CAST(count(DISTINCT (e.contact_id, e.event_id)) AS BIGINT) AS distinct_events "
    "FROM events e JOIN known_users u ON e.contact_id = u.contact_id "
    "WHERE e.event_created_at IS NOT NULL GROUP BY 1, 2"
)
CATEGORY_SHARE_ROLLUP_SQL = with_model(
    "SELECT CASE grouping(utm_source, event_category) WHEN 0 THEN 'source_category' WHEN 1 THEN 'source' "
    "ELSE 'all' END AS level, utm_source, event_category, CAST(sum(events) AS BIGINT) AS events "
    "FROM cat_counts GROUP BY ROLLUP (utm_source, event_category)"
)
ACTIVITY_HISTOGRAM_BY_SOURCE_SQL = with_model(
    "SELECT utm_source, CAST(CASE WHEN total_events >= 50 THEN 50 WHEN total_events >= 10 THEN 10 "
    "WHEN total_events >= 5 THEN 5 WHEN total_events >= 2 THEN 2 WHEN total_events >= 1 THEN 1 ELSE 0 END AS INT) "
    "AS bucket_start, CAST(count(*) AS BIGINT) AS users, CAST(count_if(engaged) AS BIGINT) AS engaged_users "
    "FROM known_users GROUP BY 1, 2"
)
SOURCE_KPIS_BY_SIGNUP_MONTH_SQL = with_model(
    "SELECT utm_source, CAST(date_trunc('month', contact_created_at) AS DATE) AS signup_month, "
    "CAST(count(contact_id) AS BIGINT) AS acquisition_volume, CAST(count_if(engaged) AS BIGINT) AS engaged_users, "
    "CAST(count_if(retained) AS BIGINT) AS retention_users, avg(total_events) AS avg_events_per_user, "
    f"{rate_sql('count_if(engaged)', 'count(contact_id)')} AS engagement_rate, "
    f"{rate_sql('count_if(retained)', 'count(contact_id)')} AS retention_rate "
    "FROM users GROUP BY 1, 2"
)
TOP_CONTACTS_BY_ACTIVITY_SQL = with_model(
    "SELECT CAST(row_number() OVER (ORDER BY total_events DESC, contact_id) AS INT) AS rank, contact_id, "
    "utm_source, total_events, distinct_event_days FROM known_users "
    "ORDER BY total_events DESC, contact_id LIMIT 100"
)

PARSE_TIMESTAMPS_SQL = with_model(
    "SELECT row_order, "
    + ", ".join(
        f"CASE WHEN regexp_full_match({c}, '{_ISO}') AND NOT starts_with({c}, '0000') "
        f"THEN TRY_CAST({c} AS TIMESTAMP) END AS {c}"
        for c in _DATES
    )
    + " FROM cleaned"
)
KPI_SERIES_SQL = with_model(
    ", ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY acquisition_volume DESC, utm_source) AS INT) AS position, "
    f"{rate_sql('engaged_users', 'acquisition_volume')} AS engagement_rate, "
    f"{rate_sql('retention_users', 'acquisition_volume')} AS retention_rate FROM kpis) "
    "SELECT 'acquisition_volume' AS metric, position, utm_source, CAST(acquisition_volume AS DOUBLE) AS value FROM ranked "
    "UNION ALL SELECT 'engagement_rate', position, utm_source, engagement_rate FROM ranked "
    "UNION ALL SELECT 'retention_rate', position, utm_source, retention_rate FROM ranked"
)
CATEGORY_MIX_BY_MONTH_SQL = with_model(
    ", m AS (SELECT coalesce(u.utm_source, 'unknown') AS utm_source, CAST(date_trunc('month', f.event_created_at) AS DATE) AS event_month, "
    "f.event_category, CAST(count(*) AS BIGINT) AS events FROM flagged f LEFT JOIN utm u ON f.contact_id = u.contact_id "
    "WHERE f.is_after_acq AND f.event_category IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT utm_source, event_month, event_category, events, "
    "CAST(sum(events) OVER (PARTITION BY utm_source, event_month) AS BIGINT) AS total_events, "
    f"{rate_sql('events', 'sum(events) OVER (PARTITION BY utm_source, event_month)')} AS share FROM m"
)
SOURCE_CATEGORY_PIVOT_SQL = with_model(
    "SELECT utm_source, "
    + ", ".join(
        f"CAST(sum(CASE WHEN event_category = '{c}' THEN events ELSE 0 END) AS BIGINT) AS {c.lower()}"
        for c in ("Webinar", "Course", "Download", "Certification", "Community")
    )
    + ", CAST(sum(CASE WHEN event_category NOT IN ('Webinar', 'Course', 'Download', 'Certification', 'Community') "
    "THEN events ELSE 0 END) AS BIGINT) AS other_events, CAST(sum(events) AS BIGINT) AS all_events FROM cat_counts GROUP BY 1"
)
WEEKLY_RETENTION_COHORTS_SQL = with_model(
    ", u AS (SELECT contact_id, utm_source, CAST(date_trunc('week', contact_created_at) AS DATE) AS cohort_week "
    "FROM known_users WHERE contact_created_at IS NOT NULL), "
    "a AS (SELECT DISTINCT e.contact_id, u.utm_source, u.cohort_week, "
    "CAST(floor(date_diff('day', u.cohort_week, CAST(e.event_created_at AS DATE)) / 7) AS INT) AS weeks_since "
    "FROM events e JOIN u ON e.contact_id = u.contact_id WHERE e.event_created_at IS NOT NULL), "
    "s AS (SELECT utm_source, cohort_week, CAST(count(*) AS BIGINT) AS cohort_size FROM u GROUP BY 1, 2) "
    "SELECT a.utm_source, a.cohort_week, a.weeks_since, s.cohort_size, CAST(count(*) AS BIGINT) AS active_contacts "
    "FROM a JOIN s ON a.utm_source = s.utm_source AND a.cohort_week = s.cohort_week WHERE a.weeks_since >= 0 "
    "GROUP BY 1, 2, 3, 4"
)
_FIRST_AFTER = (
    ", fa AS (SELECT contact_id, min(event_created_at) AS first_after FROM flagged "
    "WHERE is_after_acq AND contact_id IS NOT NULL GROUP BY 1), "
    "h AS (SELECT u.contact_id, u.utm_source, "
    "date_diff('microsecond', u.contact_created_at, fa.first_after) / 3600000000.0 AS hours "
    "FROM known_users u JOIN fa ON u.contact_id = fa.contact_id WHERE u.engaged) "
)
TIME_TO_FIRST_ENGAGEMENT_SQL = with_model(
    _FIRST_AFTER + "SELECT utm_source, CAST(count(*) AS BIGINT) AS engaged_users, avg(hours) AS mean_hours, "
    "quantile_disc(hours, 0.5) AS median_hours, max(hours) AS max_hours FROM h GROUP BY 1"
)
_DAYS = (
    ", d AS (SELECT DISTINCT contact_id, CAST(event_created_at AS DATE) AS day FROM events "
    "WHERE contact_id IS NOT NULL AND event_created_at IS NOT NULL) "
)
RETURN_GAP_BY_SOURCE_SQL = with_model(
    _DAYS + ", r AS (SELECT contact_id, day, row_number() OVER (PARTITION BY contact_id ORDER BY day) AS k FROM d), "
    "g AS (SELECT contact_id, date_diff('day', max(CASE WHEN k = 1 THEN day END), max(CASE WHEN k = 2 THEN day END)) AS gap "
    "FROM r GROUP BY 1 HAVING count(*) >= 2) "
    "SELECT u.utm_source, CAST(count(*) AS BIGINT) AS returning_users, avg(gap) AS mean_gap_days, "
    "CAST(max(gap) AS BIGINT) AS max_gap_days FROM g JOIN known_users u ON g.contact_id = u.contact_id GROUP BY 1"
)
CONTACT_LIFETIME_BY_SOURCE_SQL = with_model(
    _DAYS + ", s AS (SELECT contact_id, date_diff('day', min(day), max(day)) AS span FROM d GROUP BY 1) "
    "SELECT u.utm_source, CAST(count(*) AS BIGINT) AS active_users, avg(span) AS mean_span_days, "
    "CAST(max(span) AS BIGINT) AS max_span_days FROM s JOIN known_users u ON s.contact_id = u.contact_id GROUP BY 1"
)
PRE_SIGNUP_ACTIVITY_BY_SOURCE_SQL = with_model(
    ", p AS (SELECT contact_id, count(*) AS pre_rows FROM flagged WHERE contact_id IS NOT NULL "
    "AND event_created_at < contact_created_at GROUP BY 1) "
    "SELECT u.utm_source, CAST(count(*) AS BIGINT) AS users, CAST(count(p.contact_id) AS BIGINT) AS pre_signup_users, "
    "CAST(coalesce(sum(p.pre_rows), 0) AS BIGINT) AS pre_signup_rows, "
    "CAST(count_if(u.retained AND NOT u.engaged) AS BIGINT) AS retained_not_engaged "
    "FROM known_users u LEFT JOIN p ON u.contact_id = p.contact_id GROUP BY 1"
)
HOURLY_ACTIVITY_PROFILE_SQL = with_model(
    "SELECT u.utm_source, CAST(isodow(f.event_created_at) AS INT) AS weekday, CAST(hour(f.event_created_at) AS INT) AS hour, "
    "CAST(count(*) AS BIGINT) AS event_rows, CAST(count(DISTINCT f.contact_id) AS BIGINT) AS contacts "
    "FROM flagged f JOIN known_users u ON f.contact_id = u.contact_id WHERE f.is_after_acq GROUP BY 1, 2, 3"
)
KPIS_BY_FIRST_CATEGORY_SQL = with_model(
    ", fc AS (SELECT contact_id, event_category AS first_category FROM flagged "
    "WHERE is_after_acq AND contact_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY event_created_at, row_order) = 1) "
    "SELECT u.utm_source, fc.first_category, CAST(count(*) AS BIGINT) AS users, "
    "CAST(count_if(u.retained) AS BIGINT) AS retention_users, "
    f"{rate_sql('count_if(u.retained)', 'count(*)')} AS retention_rate "
    "FROM known_users u LEFT JOIN fc ON u.contact_id = fc.contact_id WHERE u.engaged GROUP BY 1, 2"
)


def _first_field(title: str, lower: bool = False) -> str:
    value = "lower(field_value)" if lower else "field_value"
    return (
        f"(SELECT contact_id, {value} AS v FROM lines WHERE field_title = '{title}' AND contact_id IS NOT NULL "
        "AND field_value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY row_order) = 1)"
    )


SOURCE_KPIS_BY_COUNTRY_SQL = with_model(
    f"SELECT u.utm_source, c.v AS country, CAST(count(*) AS BIGINT) AS acquisition_volume, "
    "CAST(count_if(u.engaged) AS BIGINT) AS engaged_users, CAST(count_if(u.retained) AS BIGINT) AS retention_users "
    f"FROM known_users u LEFT JOIN {_first_field('country')} c ON u.contact_id = c.contact_id GROUP BY 1, 2"
)
CAMPAIGN_BREAKDOWN_SQL = with_model(
    f"SELECT u.utm_source, m.v AS utm_medium, c.v AS utm_campaign, CAST(count(*) AS BIGINT) AS acquisition_volume, "
    "CAST(count_if(u.engaged) AS BIGINT) AS engaged_users, CAST(count_if(u.retained) AS BIGINT) AS retention_users "
    f"FROM known_users u LEFT JOIN {_first_field('utm_medium', True)} m ON u.contact_id = m.contact_id "
    f"LEFT JOIN {_first_field('utm_campaign', True)} c ON u.contact_id = c.contact_id GROUP BY 1, 2, 3"
)
FIRST_VS_LAST_SOURCE_SQL = with_model(
    ", s AS (SELECT contact_id, arg_min(lower(field_value), row_order) AS first_source, "
    "arg_max(lower(field_value), row_order) AS last_source FROM lines WHERE field_title = 'utm_source' "
    "AND contact_id IS NOT NULL AND field_value IS NOT NULL GROUP BY 1) "
    "SELECT first_source, last_source, CAST(count(*) AS BIGINT) AS contacts FROM s GROUP BY 1, 2"
)
ENGAGEMENT_RATE_INTERVALS_SQL = with_model(
    ", p AS (SELECT utm_source, acquisition_volume AS n, CAST(engaged_users AS DOUBLE) / NULLIF(acquisition_volume, 0) AS pe, "
    "CAST(retention_users AS DOUBLE) / NULLIF(acquisition_volume, 0) AS pr, 1.959963984540054 AS z FROM kpis) "
    "SELECT utm_source, pe AS engagement_rate, "
    "(pe + z*z/(2*n)) / (1 + z*z/n) - z*sqrt(pe*(1-pe)/n + z*z/(4*n*n)) / (1 + z*z/n) AS engagement_lower, "
    "(pe + z*z/(2*n)) / (1 + z*z/n) + z*sqrt(pe*(1-pe)/n + z*z/(4*n*n)) / (1 + z*z/n) AS engagement_upper, "
    "pr AS retention_rate, "
    "(pr + z*z/(2*n)) / (1 + z*z/n) - z*sqrt(pr*(1-pr)/n + z*z/(4*n*n)) / (1 + z*z/n) AS retention_lower, "
    "(pr + z*z/(2*n)) / (1 + z*z/n) + z*sqrt(pr*(1-pr)/n + z*z/(4*n*n)) / (1 + z*z/n) AS retention_upper FROM p"
)
SOURCE_LIFT_VS_OVERALL_SQL = with_model(
    ", o AS (SELECT CAST(sum(engaged_users) AS DOUBLE) / NULLIF(sum(acquisition_volume), 0) AS oe, "
    "CAST(sum(retention_users) AS DOUBLE) / NULLIF(sum(acquisition_volume), 0) AS orr FROM kpis) "
    "SELECT utm_source, (CAST(engaged_users AS DOUBLE) / NULLIF(acquisition_volume, 0)) / NULLIF(oe, 0) AS engagement_lift, "
    "(CAST(retention_users AS DOUBLE) / NULLIF(acquisition_volume, 0)) / NULLIF(orr, 0) AS retention_lift "
    "FROM kpis, o"
)
DEDUP_EVENTS_SQL = with_model(
    "SELECT contact_id, event_id, event_category, event_created_at, event_hash, lines FROM ("
    "SELECT *, row_number() OVER (PARTITION BY contact_id, event_id ORDER BY row_order) AS k, "
    "CAST(count(*) OVER (PARTITION BY contact_id, event_id) AS BIGINT) AS lines FROM events) WHERE k = 1"
)
DUPLICATE_EXPORT_ROWS_SQL = (
    "SELECT min(row_order) AS first_row_order, CAST(count(*) AS BIGINT) AS copies, "
    "CAST(count(DISTINCT export_batch) AS BIGINT) AS batches FROM crm_export "
    f"GROUP BY {', '.join(_TEXT)} HAVING count(*) > 1"
)
LATE_EXPORT_ROWS_SQL = with_model(
    ", d AS (SELECT export_batch, date_diff('microsecond', event_created_at, exported_at) / 3600000000.0 AS delay "
    "FROM lines WHERE event_id IS NOT NULL AND event_created_at IS NOT NULL) "
    "SELECT export_batch, CAST(count(*) AS BIGINT) AS event_lines, CAST(count_if(delay > 168) AS BIGINT) AS late_lines, "
    "max(delay) AS max_delay_hours FROM d GROUP BY 1"
)
FIELD_COVERAGE_SQL = with_model(
    "SELECT field_title, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(field_value IS NULL) AS BIGINT) AS empty_lines, "
    "CAST(count(DISTINCT CASE WHEN field_value IS NOT NULL THEN contact_id END) AS BIGINT) AS contacts, "
    "CAST(count(DISTINCT field_value) AS BIGINT) AS distinct_values FROM lines WHERE field_title IS NOT NULL GROUP BY 1"
)


def _parse_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_ISO}') AND NOT starts_with({col}, '0000') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END"
    )


def _null_as_value(col: str) -> str:
    return f"(count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END))"


CONFLICTING_EVENT_RECORDS_SQL = with_model(
    ", c AS (SELECT event_id, "
    + ", ".join(
        f"CAST({_null_as_value(col)} AS BIGINT) AS {name}"
        for col, name in (("contact_id", "contacts"), ("event_category", "categories"), ("event_created_at", "times"), ("event_hash", "hashes"))
    )
    + ", CAST(count(*) AS BIGINT) AS lines FROM events GROUP BY event_id) "
    "SELECT * FROM c WHERE contacts > 1 OR categories > 1 OR times > 1 OR hashes > 1"
)
CONFLICTING_CONTACT_RECORDS_SQL = with_model(
    ", c AS (SELECT contact_id, CAST(" + _null_as_value("contact_created_at") + " AS BIGINT) AS created_values, "
    "CAST(" + _null_as_value("contact_updated_at") + " AS BIGINT) AS updated_values, CAST(count(*) AS BIGINT) AS lines "
    "FROM lines WHERE contact_id IS NOT NULL GROUP BY contact_id) "
    "SELECT c.*, k.contact_created_at AS kept_created_at FROM c JOIN contacts k ON c.contact_id = k.contact_id "
    "WHERE created_values > 1 OR updated_values > 1"
)
SOURCE_VARIANT_AUDIT_SQL = with_model(
    "SELECT lower(c.field_value) AS utm_source, r.field_value AS raw_value, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(DISTINCT c.contact_id) AS BIGINT) AS contacts FROM cleaned c JOIN crm_export r ON c.row_order = r.row_order "
    "WHERE c.field_title = 'utm_source' AND c.field_value IS NOT NULL GROUP BY 1, 2"
)
CATEGORY_VARIANT_AUDIT_SQL = with_model(
    ", v AS (SELECT lower(c.event_category) AS category_key, r.event_category AS raw_value, "
    "CAST(count(*) AS BIGINT) AS event_lines, CAST(count(DISTINCT c.event_id) AS BIGINT) AS events "
    "FROM cleaned c JOIN crm_export r ON c.row_order = r.row_order "
    "WHERE c.event_id IS NOT NULL AND c.event_category IS NOT NULL GROUP BY 1, 2) "
    "SELECT * FROM v WHERE category_key IN (SELECT category_key FROM v GROUP BY 1 HAVING count(*) > 1)"
)
MULTI_SOURCE_CONTACTS_SQL = with_model(
    ", s AS (SELECT contact_id, lower(field_value) AS src FROM lines WHERE field_title = 'utm_source' "
    "AND contact_id IS NOT NULL AND field_value IS NOT NULL) "
    "SELECT s.contact_id, u.utm_source AS kept_source, CAST(count(DISTINCT s.src) AS BIGINT) AS source_count, "
    "list_sort(list(DISTINCT s.src)) AS sources FROM s JOIN utm u ON s.contact_id = u.contact_id "
    "GROUP BY 1, 2 HAVING count(DISTINCT s.src) >= 2"
)
HEAVY_CONTACTS_SQL = with_model(
    ", t AS (SELECT count(*) AS n FROM lines), "
    "h AS (SELECT contact_id, count(*) AS lines, count(DISTINCT event_id) AS events FROM lines "
    "WHERE contact_id IS NOT NULL GROUP BY 1) "
    "SELECT h.contact_id, CAST(h.lines AS BIGINT) AS lines, CAST(h.lines AS DOUBLE) / t.n AS share, "
    "CAST(h.events AS BIGINT) AS events, coalesce(u.utm_source, 'unknown') AS utm_source "
    "FROM h CROSS JOIN t LEFT JOIN utm u ON h.contact_id = u.contact_id WHERE CAST(h.lines AS DOUBLE) / t.n >= 0.01"
)
EXPORT_BATCH_COMPLETENESS_SQL = with_model(
    ", p AS (SELECT export_batch AS batch_id, count(*) AS lines, count(DISTINCT contact_id) AS contacts "
    "FROM cleaned GROUP BY 1) "
    "SELECT coalesce(b.batch_id, p.batch_id) AS batch_id, b.status, CAST(coalesce(p.lines, 0) AS BIGINT) AS lines, "
    "CAST(coalesce(p.contacts, 0) AS BIGINT) AS contacts, "
    "coalesce(b.status = 'delivered' AND coalesce(p.lines, 0) = 0, false) AS missing, "
    "coalesce(b.status = 'failed' AND coalesce(p.lines, 0) > 0, false) OR b.status IS NULL AS unexpected "
    "FROM export_batches b FULL JOIN p ON b.batch_id = p.batch_id"
)
QUARANTINE_EXPORT_ROWS_SQL = with_model(
    ", q AS (SELECT r.row_order, list_filter(["
    "CASE WHEN c.contact_id IS NULL THEN 'missing_contact_id' END, "
    "CASE WHEN c.contact_created_at IS NOT NULL AND l.contact_created_at IS NULL THEN 'bad_contact_created_at' END, "
    "CASE WHEN c.event_created_at IS NOT NULL AND l.event_created_at IS NULL THEN 'bad_event_created_at' END, "
    "CASE WHEN c.event_id IS NULL AND (c.event_category IS NOT NULL OR c.event_created_at IS NOT NULL "
    "OR c.event_hash IS NOT NULL) THEN 'event_without_id' END, "
    f"CASE WHEN r.row_order > min(r.row_order) OVER (PARTITION BY {', '.join('r.' + t for t in _TEXT)}) "
    "THEN 'repeated_line' END], lambda x: x IS NOT NULL) AS reasons "
    "FROM crm_export r JOIN cleaned c ON r.row_order = c.row_order JOIN lines l ON r.row_order = l.row_order) "
    "SELECT row_order, reasons FROM q WHERE len(reasons) > 0"
)


def _profile_sql(col: str) -> str:
    if col in _DATES:
        parsed = _parse_sql(f"cl.{col}")
        dates = (
            f"CAST(count_if(cl.{col} IS NOT NULL AND ({parsed}) IS NULL) AS BIGINT) AS unparseable, "
            f"CAST(count_if(({parsed}) IS NOT NULL AND l.{col} IS NULL) AS BIGINT) AS out_of_range, "
        )
    else:
        dates = "CAST(NULL AS BIGINT) AS unparseable, CAST(NULL AS BIGINT) AS out_of_range, "
    return (
        f"SELECT '{col}' AS column_name, CAST(count_if(r.{col} IS NULL) AS BIGINT) AS raw_nulls, "
        f"CAST(count_if(r.{col} IS NOT NULL AND cl.{col} IS NULL) AS BIGINT) AS placeholders, "
        f"CAST(count_if(cl.{col} IS NOT NULL AND cl.{col} <> r.{col}) AS BIGINT) AS padded, {dates}"
        f"CAST(count(DISTINCT cl.{col}) AS BIGINT) AS distinct_values "
        "FROM crm_export r JOIN cleaned cl ON r.row_order = cl.row_order JOIN lines l ON r.row_order = l.row_order"
    )


EXPORT_QUALITY_PROFILE_SQL = with_model(" UNION ALL ".join(_profile_sql(c) for c in _TEXT))
CONTACT_PROFILES_SQL = with_model(
    "SELECT k.contact_id, k.contact_created_at, k.contact_updated_at, u.utm_source, m.v AS utm_medium, "
    "ca.v AS utm_campaign, co.v AS country, cp.v AS company, j.v AS job_title FROM contacts k "
    "LEFT JOIN utm u ON k.contact_id = u.contact_id "
    f"LEFT JOIN {_first_field('utm_medium', True)} m ON k.contact_id = m.contact_id "
    f"LEFT JOIN {_first_field('utm_campaign', True)} ca ON k.contact_id = ca.contact_id "
    f"LEFT JOIN {_first_field('country')} co ON k.contact_id = co.contact_id "
    f"LEFT JOIN {_first_field('company')} cp ON k.contact_id = cp.contact_id "
    f"LEFT JOIN {_first_field('job_title')} j ON k.contact_id = j.contact_id WHERE k.contact_id IS NOT NULL"
)
# source_kpis over the lines exported up to mid-2024, the default cutoff of the as-of report
SOURCE_KPIS_AS_OF_SQL = SOURCE_KPIS_SQL.replace(
    "FROM crm_export", "FROM (SELECT * FROM crm_export WHERE exported_at <= TIMESTAMP '2024-06-30 23:59:59')"
)


def _kpis_as_of_sql(cutoff: str) -> str:
    return SOURCE_KPIS_SQL.replace(
        "FROM crm_export", f"FROM (SELECT * FROM crm_export WHERE exported_at <= TIMESTAMP '{cutoff}')"
    )


# volume, engaged and retained counts per source at mid-2024 and at the end of 2024
KPI_CHANGE_BETWEEN_CUTOFFS_SQL = (
    "SELECT coalesce(a.utm_source, b.utm_source) AS utm_source, "
    "CAST(coalesce(a.acquisition_volume, 0) AS BIGINT) AS volume_t1, CAST(coalesce(b.acquisition_volume, 0) AS BIGINT) AS volume_t2, "
    "CAST(coalesce(a.engaged_users, 0) AS BIGINT) AS engaged_t1, CAST(coalesce(b.engaged_users, 0) AS BIGINT) AS engaged_t2, "
    "CAST(coalesce(a.retention_users, 0) AS BIGINT) AS retained_t1, CAST(coalesce(b.retention_users, 0) AS BIGINT) AS retained_t2 "
    f"FROM ({_kpis_as_of_sql('2024-06-30 23:59:59')}) a "
    f"FULL JOIN ({_kpis_as_of_sql('2024-12-31 23:59:59')}) b ON a.utm_source = b.utm_source"
)
