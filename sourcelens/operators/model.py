"""The acquisition model: contacts, sources, events, flagged events and users.

All tables derive from cleaned export lines (see ``cleaning.prepare_export``).
"First line" always means the smallest ``row_order``, never arrival order, and
is computed with ``min_by`` aggregates, which combine partially on the map side
so a contact with millions of lines never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import ORDER_COLUMN, prepare_export
from sourcelens.operators.skew import SALT, HotKeys, find_hot_keys, salted_left_join
from sourcelens.session import stored

# Source label for users without an acquisition source.
UNKNOWN_SOURCE = "unknown"
# Form field that names the acquisition source.
SOURCE_FIELD = "utm_source"
# Engagement and retention thresholds.
MIN_EVENTS_AFTER_SIGNUP = 1
MIN_ACTIVE_DAYS = 2

# Non-null join key for contacts: cleaning never leaves an empty ID, so '' can
# stand for the null-ID contact when events must find it.
CONTACT_KEY = "_contact_key"

CONTACT_COLUMNS = ("contact_id", "contact_created_at", "contact_updated_at")
EVENT_COLUMNS = ("contact_id", "event_id", "event_category", "event_created_at", "event_hash")
USER_COLUMNS = (
    *CONTACT_COLUMNS,
    "utm_source",
    "total_events",
    "events_after_acq",
    "first_event_at",
    "distinct_event_days",
    "engaged",
    "retained",
)


def contact_key(c: str | Column = "contact_id") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))


def first_value(value: Column, order: str = ORDER_COLUMN, when: Column | None = None) -> Column:
    """Value of the line with the smallest order (optionally among lines where ``when`` holds)."""
    key = F.col(order) if when is None else F.when(when, F.col(order))
    return F.min_by(value, key)


def contact_table(lines: DataFrame) -> DataFrame:
    """One row per cleaned contact_id (null IDs form one contact), dates from its first line."""
    return lines.groupBy("contact_id").agg(
        first_value(F.col("contact_created_at")).alias("contact_created_at"),
        first_value(F.col("contact_updated_at")).alias("contact_updated_at"),
    )


def field_lines(lines: DataFrame, title: str) -> DataFrame:
    """Lines whose cleaned title is exactly ``title`` with non-null contact and value."""
    return lines.where(
        (F.col("field_title") == F.lit(title)) & F.col("contact_id").isNotNull() & F.col("field_value").isNotNull()
    )


def source_table(lines: DataFrame, field_name: str = SOURCE_FIELD) -> DataFrame:
    """Each contact's first non-null source field in file order, lowercased.

    Contacts without such a line (and the null-ID contact) get no row.
    """
    return (
        field_lines(lines, field_name)
        .groupBy("contact_id")
        .agg(first_value(F.lower("field_value")).alias("utm_source"))
    )


def first_field_values(lines: DataFrame, fields: dict[str, str], lowercase: tuple[str, ...] = ()) -> DataFrame:
    """Per non-null contact, the first non-null value of several form fields in one pass.

    ``fields`` maps output column -> field title; columns in ``lowercase`` are lowercased.
    """
    titles = list(dict.fromkeys(fields.values()))
    relevant = lines.where(
        F.col("contact_id").isNotNull() & F.col("field_value").isNotNull() & F.col("field_title").isin(*titles)
    )
    aggs = []
    for out, title in fields.items():
        value = F.lower("field_value") if out in lowercase else F.col("field_value")
        aggs.append(first_value(value, when=F.col("field_title") == F.lit(title)).alias(out))
    return relevant.groupBy("contact_id").agg(*aggs)


def event_lines(lines: DataFrame) -> DataFrame:
    """Lines carrying an event ID, with their order and batch kept for later steps."""
    keep = [*EVENT_COLUMNS, ORDER_COLUMN] + [c for c in ("export_batch", "exported_at") if c in lines.columns]
    return lines.where(F.col("event_id").isNotNull()).select(*keep)


def event_table(lines: DataFrame) -> DataFrame:
    """One row per line with an event ID; repeats and null contact IDs kept."""
    return event_lines(lines).select(*EVENT_COLUMNS)


def event_counts(events: DataFrame) -> DataFrame:
    """Events of non-null contacts, one row per (contact, event, time); ``rows`` says how many lines repeat it."""
    return (
        events.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id", "event_id", "event_created_at")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _signups(contacts: DataFrame) -> DataFrame:
    return contacts.select(contact_key().alias(CONTACT_KEY), "contact_created_at")


def _after_signup() -> Column:
    return F.coalesce(F.col("event_created_at") >= F.col("contact_created_at"), F.lit(False))


def flag_events(events: DataFrame, contacts: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Attach the contact's signup time to each event row and flag post-signup rows.

    An event with a null contact_id takes the null-ID contact's signup. Row
    count equals the input's. ``hot`` lists contact keys to salt (see skew.py).
    """
    keyed = events.withColumn(CONTACT_KEY, contact_key())
    salt_from = F.col(ORDER_COLUMN) if ORDER_COLUMN in events.columns else F.struct(*EVENT_COLUMNS)
    joined = salted_left_join(keyed, _signups(contacts), CONTACT_KEY, hot or HotKeys(), salt_from)
    return joined.drop(CONTACT_KEY).withColumn("is_after_acq", _after_signup())


def signup_flagged_counts(
    events: DataFrame, contacts: DataFrame, group_cols: tuple[str, ...], hot: HotKeys | None = None
) -> DataFrame:
    """Event rows pre-aggregated by (contact, group_cols), then flagged against signup.

    Identical (contact, group) rows -- the export repeats every event once per
    form field -- collapse before the join shuffle; ``rows`` keeps their count.
    event_created_at must be among ``group_cols`` for the flag to be exact.
    ``events`` may also be ``event_counts``.
    """
    rows = F.sum("rows") if "rows" in events.columns else F.count(F.lit(1))
    per_group = (
        events.withColumn(CONTACT_KEY, contact_key())
        .groupBy(CONTACT_KEY, "contact_id", *group_cols)
        .agg(rows.alias("rows"))
    )
    joined = salted_left_join(per_group, _signups(contacts), CONTACT_KEY, hot or HotKeys(), F.struct(*group_cols))
    return joined.drop(CONTACT_KEY).withColumn("is_after_acq", _after_signup())


def activity_per_contact(events: DataFrame, contacts: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Per non-null contact: distinct events, post-signup rows, first event and active days."""
    flagged = signup_flagged_counts(
        events.where(F.col("contact_id").isNotNull()), contacts, ("event_id", "event_created_at"), hot
    )
    return flagged.groupBy("contact_id").agg(
        F.count_distinct("event_id").alias("total_events"),
        F.sum(F.when(F.col("is_after_acq"), F.col("rows")).otherwise(F.lit(0))).alias("events_after_acq"),
        F.min("event_created_at").alias("first_event_at"),
        # A set of calendar days is bounded (timestamps are bounded to 2000-2100),
        # and unlike a second count_distinct it needs no Expand and extra shuffles.
        F.size(F.collect_set(F.to_date("event_created_at"))).cast("long").alias("distinct_event_days"),
    )


def user_activity(
    contacts: DataFrame,
    utm: DataFrame,
    events: DataFrame,
    hot: HotKeys | None = None,
    min_events: int = MIN_EVENTS_AFTER_SIGNUP,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """One row per contact with source, activity counts and the funnel flags.

    engaged: at least ``min_events`` rows at or after signup (repeats count);
    retained: activity on at least ``min_days`` calendar days, pre-signup days
    included, so retained users need not be engaged.

    Events collapse per (contact, event, time) first, unless ``events`` are ``event_counts``; each contact row then
    meets its collapsed events in one join and one aggregate, so the contact
    table is built once. A hot contact's events are spread over salt buckets
    and its contact row is repeated once per bucket; buckets without events
    add only null rows, which the aggregates ignore.
    """
    per_event = events if "rows" in events.columns else event_counts(events)
    hot = hot or HotKeys()
    if hot:
        salted_events = hot.salted(per_event, "contact_id", F.struct("event_id", "event_created_at"))
        joined = hot.repeated(contacts, "contact_id").join(salted_events, ["contact_id", SALT], "left")
    else:
        joined = contacts.join(per_event, "contact_id", "left")
    after = F.coalesce(F.col("event_created_at") >= F.col("contact_created_at"), F.lit(False))
    per_contact = joined.groupBy("contact_id").agg(
        F.first("contact_created_at").alias("contact_created_at"),
        F.first("contact_updated_at").alias("contact_updated_at"),
        F.count_distinct("event_id").alias("total_events"),
        F.sum(F.when(after, F.col("rows")).otherwise(F.lit(0))).cast("long").alias("events_after_acq"),
        F.min("event_created_at").alias("first_event_at"),
        # a set of calendar days is bounded (timestamps are bounded to 2000-2100)
        F.size(F.collect_set(F.to_date("event_created_at"))).cast("long").alias("distinct_event_days"),
    )
    users = per_contact.join(utm, "contact_id", "left")
    after_rows = F.coalesce(F.col("events_after_acq"), F.lit(0))
    return users.select(
        *CONTACT_COLUMNS,
        F.coalesce(F.col("utm_source"), F.lit(UNKNOWN_SOURCE)).alias("utm_source"),
        F.col("total_events").cast("long").alias("total_events"),
        after_rows.alias("events_after_acq"),
        F.col("first_event_at"),
        F.col("distinct_event_days"),
        (after_rows >= min_events).alias("engaged"),
        (F.col("distinct_event_days") >= min_days).alias("retained"),
    )


@dataclass
class ExportModel:
    """Lazily built model tables over one export, shared by many reports.

    Each property is a lazy DataFrame built once per model object, so a report
    that uses ``users`` twice gets one plan whose exchanges Spark can reuse.
    ``rows_per_split`` tunes hot-key salting (see skew.find_hot_keys).
    """

    raw: DataFrame
    rows_per_split: int = 2_000_000
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def of_tables(cls, contacts: DataFrame, utm: DataFrame, events: DataFrame, rows_per_split: int = 2_000_000) -> ExportModel:
        """A model whose tables were built before; it has no export lines."""
        return cls(events, rows_per_split, _cache={"contacts": contacts, "utm": utm, "event_rows": events})

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def lines(self) -> DataFrame:
        return self._memo("lines", lambda: prepare_export(self.raw))

    @property
    def contacts(self) -> DataFrame:
        return self._memo("contacts", lambda: contact_table(self.lines))

    @property
    def utm(self) -> DataFrame:
        return self._memo("utm", lambda: source_table(self.lines))

    @property
    def event_rows(self) -> DataFrame:
        """Event lines with row_order and batch columns (internal form of event_table)."""
        return self._memo("event_rows", lambda: event_lines(self.lines))

    @property
    def events(self) -> DataFrame:
        return self._memo("events", lambda: self.event_rows.select(*EVENT_COLUMNS))

    @property
    def hot_contacts(self) -> HotKeys:
        return self._memo(
            "hot",
            lambda: find_hot_keys(self.event_rows, contact_key(), rows_per_split=self.rows_per_split),
        )

    @property
    def activity(self) -> DataFrame:
        """``event_counts`` of the model, stored: most event lines are repeats, so reports needn't read and clean them again."""
        return self._memo("activity", lambda: stored(event_counts(self.event_rows), "activity"))

    @property
    def hot_activity(self) -> HotKeys:
        """Contacts to salt in joins of ``activity``."""
        return self._memo("hot_activity", lambda: find_hot_keys(self.activity, "contact_id", rows_per_split=self.rows_per_split))

    @property
    def flagged(self) -> DataFrame:
        """flag_events rows, with row_order kept for tie-breaks."""
        return self._memo("flagged", lambda: flag_events(self.event_rows, self.contacts, self.hot_contacts))

    @property
    def users(self) -> DataFrame:
        return self._memo(
            "users", lambda: user_activity(self.contacts, self.utm, self.activity, self.hot_activity)
        )

    @property
    def known_users(self) -> DataFrame:
        """users without the null-ID contact (the population of per-user reports)."""
        return self._memo("known_users", lambda: self.users.where(F.col("contact_id").isNotNull()))

    @property
    def sourced_contacts(self) -> DataFrame:
        """Non-null contacts with their dates and source, 'unknown' fallback included: users without what events tell."""
        sourced = self.contacts.where(F.col("contact_id").isNotNull()).join(self.utm, "contact_id", "left")
        return sourced.select(*CONTACT_COLUMNS, F.coalesce("utm_source", F.lit(UNKNOWN_SOURCE)).alias("utm_source"))

    def user_sources(self) -> DataFrame:
        """(contact_id, utm_source) of every non-null contact, 'unknown' fallback included."""
        return self.sourced_contacts.select("contact_id", "utm_source")
