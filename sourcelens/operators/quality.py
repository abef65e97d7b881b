"""Data-quality audits of the raw export: dirt profiles, duplicates, conflicts, quarantine.

Audits that compare raw and cleaned text compute both from the same raw scan
with column expressions, so they stay one projection over the export.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcelens.functions import bound_timestamp, clean_text_columns, clean_text_value, parse_iso_timestamp, parse_raw_timestamp, safe_ratio
from sourcelens.functions import hours_between
from sourcelens.operators.cleaning import DATE_COLUMNS, ORDER_COLUMN, RAW_TEXT_COLUMNS
from sourcelens.operators.model import UNKNOWN_SOURCE, ExportModel, field_lines
from sourcelens.operators.skew import SALT, find_hot_keys


def _distinct_with_null(c: str | Column) -> Column:
    """Distinct values, counting null as one value (a struct around a null is not null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(F.struct(col))


def export_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw text column: nulls, placeholders, padding, unparseable and out-of-range dates, distinct values."""
    stacked = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), F.lit(c in DATE_COLUMNS).alias("is_date"))
                    for c in RAW_TEXT_COLUMNS
                ]
            )
        ).alias("v")
    ).select("v.*")
    stacked = stacked.withColumns({"cleaned": clean_text_value("raw")}).withColumns(
        {"parsed": F.when(F.col("is_date"), parse_iso_timestamp("cleaned"))}
    )
    grouped = stacked.groupBy("column_name", "is_date").agg(
        F.count_if(F.col("raw").isNull()).alias("raw_nulls"),
        F.count_if(F.col("raw").isNotNull() & F.col("cleaned").isNull()).alias("placeholders"),
        F.count_if(F.col("cleaned").isNotNull() & (F.col("cleaned") != F.col("raw"))).alias("padded"),
        F.count_if(F.col("cleaned").isNotNull() & F.col("parsed").isNull()).alias("unparseable"),
        F.count_if(F.col("parsed").isNotNull() & bound_timestamp("parsed").isNull()).alias("out_of_range"),
        F.count_distinct("cleaned").alias("distinct_values"),
    )
    return grouped.select(
        "column_name",
        "raw_nulls",
        "placeholders",
        "padded",
        F.when(F.col("is_date"), F.col("unparseable")).alias("unparseable"),
        F.when(F.col("is_date"), F.col("out_of_range")).alias("out_of_range"),
        "distinct_values",
    )


def line_digest() -> Column:
    """SHA-256 of a line's nine raw columns: lines have the same one if all nine are equal, nulls too.

    It stands for the text where lines are only compared, so that 32 bytes a line are shuffled.
    """
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in RAW_TEXT_COLUMNS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _repeated_lines(raw: DataFrame, line_hash: Callable[..., Column]) -> DataFrame:
    """Lines whose hash ``_h`` occurs twice or more: all repeated lines, and now and then others.

    Only hashes are shuffled to find them.
    """
    return _with_repeated_hash(raw.withColumn("_h", line_hash(*RAW_TEXT_COLUMNS)))


def _with_repeated_hash(keyed: DataFrame) -> DataFrame:
    twice = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h")
    return keyed.join(twice, "_h", "left_semi")


def first_copy_orders(raw: DataFrame, rows_per_split: int = 2_000_000, line_hash: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Each line with ``_first_copy``: the smallest row_order among identical lines.

    Lines are identical if their nine raw columns are equal, nulls too. The
    text of lines whose hash is repeated is grouped; the groups with copies, few as a
    rule, are joined back by hash and exact null-safe equality of every column. A
    group holding many lines is salted on its hash in that join.
    """
    cols = list(RAW_TEXT_COLUMNS)
    groups = _repeated_lines(raw, line_hash).groupBy("_h", *cols).agg(F.min(ORDER_COLUMN).alias("_first"), F.count(F.lit(1)).alias("_n"))
    keyed = raw.withColumn("_h", line_hash(*cols))
    hot = find_hot_keys(keyed, "_h", rows_per_split=rows_per_split)
    left = hot.salted(keyed, "_h", F.col(ORDER_COLUMN))
    right = hot.repeated(groups.where("_n > 1"), "_h").select(*[F.col(c).alias(f"_r{c}") for c in ("_h", SALT, *cols)], "_first")
    condition = [left["_h"] == right["_r_h"], left[SALT] == right[f"_r{SALT}"]]
    condition += [left[c].eqNullSafe(right[f"_r{c}"]) for c in cols]
    joined = left.join(right, condition, "left")
    return joined.select(*raw.columns, F.coalesce("_first", ORDER_COLUMN).alias("_first_copy"))


def duplicate_export_rows(raw: DataFrame, line_hash: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Groups of lines with identical raw text: first row_order, copies and batches.

    Lines of a repeated hash are told apart by digest. No text leaves the task that reads it.
    """
    keyed = raw.select(line_hash(*RAW_TEXT_COLUMNS).alias("_h"), line_digest().alias("_digest"), ORDER_COLUMN, "export_batch")
    grouped = _with_repeated_hash(keyed).groupBy("_digest").agg(
        F.min(ORDER_COLUMN).alias("first_row_order"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("export_batch").alias("batches"),
    )
    return grouped.where(F.col("copies") > 1).select("first_row_order", "copies", "batches")


# Quarantine reasons, in reporting order.
QUARANTINE_REASONS = (
    "missing_contact_id",
    "bad_contact_created_at",
    "bad_event_created_at",
    "event_without_id",
    "repeated_line",
)


def with_reason_flags(raw: DataFrame) -> DataFrame:
    """Add one boolean ``_q_<reason>`` column per reason a line decides alone (all but 'repeated_line').

    Cleaned and parsed copies are built with staged projections, so the flags
    are plain generated code; the reason list later only reads these columns.
    """
    copies = {f"_c_{c}": F.col(c) for c in RAW_TEXT_COLUMNS}
    cleaned = clean_text_columns(raw.withColumns(copies), list(copies))
    parsed = cleaned.withColumns({f"_p_{c}": parse_raw_timestamp(c) for c in DATE_COLUMNS})
    parsed = parsed.withColumns({f"_p_{c}": bound_timestamp(f"_p_{c}") for c in DATE_COLUMNS})
    flags = {
        "missing_contact_id": F.col("_c_contact_id").isNull(),
        "bad_contact_created_at": F.col("_c_contact_created_at").isNotNull() & F.col("_p_contact_created_at").isNull(),
        "bad_event_created_at": F.col("_c_event_created_at").isNotNull() & F.col("_p_event_created_at").isNull(),
        "event_without_id": F.col("_c_event_id").isNull()
        & (
            F.col("_c_event_category").isNotNull()
            | F.col("_c_event_created_at").isNotNull()
            | F.col("_c_event_hash").isNotNull()
        ),
    }
    flagged = parsed.withColumns({f"_q_{r}": cond for r, cond in flags.items()})
    return flagged.drop(*copies, *[f"_p_{c}" for c in DATE_COLUMNS])


def reasons_from_flags(repeated: Column) -> Column:
    """The applicable reasons in reporting order, from the ``_q_`` flags and the repeat condition."""
    conditions = {r: F.col(f"_q_{r}") for r in QUARANTINE_REASONS if r != "repeated_line"}
    conditions["repeated_line"] = repeated
    return F.filter(
        F.array(*[F.when(conditions[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull()
    )


def with_quarantine_reasons(raw: DataFrame, rows_per_split: int = 2_000_000) -> DataFrame:
    """Every line with ``reasons``: the quarantine reasons that apply, in order (empty if none)."""
    flagged = with_reason_flags(first_copy_orders(raw, rows_per_split))
    reasons = reasons_from_flags(F.col(ORDER_COLUMN) > F.col("_first_copy"))
    flag_columns = [f"_q_{r}" for r in QUARANTINE_REASONS if r != "repeated_line"]
    return flagged.withColumn("reasons", reasons).drop("_first_copy", *flag_columns)


def lines_with_reasons(tagged: DataFrame) -> DataFrame:
    """(row_order, reasons) of the lines that have a reason.

    A filter on ``reasons`` would move below the cleaning and repeat it for every reason; an
    explode, which gives no row for null, stays where it is.
    """
    reasons = F.explode(F.when(F.size("reasons") > 0, F.array("reasons")))
    return tagged.select(ORDER_COLUMN, reasons.alias("reasons"))


def quarantine_export_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines as row_order + reasons); together they partition the input."""
    tagged = with_quarantine_reasons(raw)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = lines_with_reasons(tagged)
    return clean, quarantined


def conflicting_event_records(model: ExportModel) -> DataFrame:
    lines = model.event_rows
    grouped = lines.groupBy("event_id").agg(
        _distinct_with_null("contact_id").alias("contacts"),
        _distinct_with_null("event_category").alias("categories"),
        _distinct_with_null("event_created_at").alias("times"),
        _distinct_with_null("event_hash").alias("hashes"),
        F.count(F.lit(1)).alias("lines"),
    )
    conflict = (F.col("contacts") > 1) | (F.col("categories") > 1) | (F.col("times") > 1) | (F.col("hashes") > 1)
    return grouped.where(conflict)


def conflicting_contact_records(model: ExportModel) -> DataFrame:
    grouped = (
        model.lines.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(
            _distinct_with_null("contact_created_at").alias("created_values"),
            _distinct_with_null("contact_updated_at").alias("updated_values"),
            F.count(F.lit(1)).alias("lines"),
            F.min_by("contact_created_at", ORDER_COLUMN).alias("kept_created_at"),
        )
    )
    return grouped.where((F.col("created_values") > 1) | (F.col("updated_values") > 1))


def source_variant_audit(raw: DataFrame) -> DataFrame:
    lines = raw.select(
        F.col("field_value").alias("raw_value"),
        clean_text_value("field_title").alias("title"),
        clean_text_value("field_value").alias("value"),
        clean_text_value("contact_id").alias("contact_id"),
    ).where((F.col("title") == "utm_source") & F.col("value").isNotNull())
    return lines.groupBy(F.lower("value").alias("utm_source"), "raw_value").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("contact_id").alias("contacts")
    )


def category_variant_audit(raw: DataFrame) -> DataFrame:
    lines = raw.select(
        F.col("event_category").alias("raw_value"),
        clean_text_value("event_category").alias("category"),
        clean_text_value("event_id").alias("event_id"),
    ).where(F.col("event_id").isNotNull() & F.col("category").isNotNull())
    per_value = lines.groupBy(F.lower("category").alias("category_key"), "raw_value").agg(
        F.count(F.lit(1)).alias("event_lines"), F.count_distinct("event_id").alias("events")
    )
    # one row per (key, raw spelling): the window runs on that small table
    spellings = F.count(F.lit(1)).over(Window.partitionBy("category_key"))
    return per_value.withColumn("_spellings", spellings).where(F.col("_spellings") > 1).drop("_spellings")


def multi_source_contacts(model: ExportModel) -> DataFrame:
    per_contact = (
        field_lines(model.lines, "utm_source")
        .groupBy("contact_id")
        .agg(
            F.min_by(F.lower("field_value"), ORDER_COLUMN).alias("kept_source"),
            # distinct sources of one contact: bounded by the source list
            F.array_sort(F.collect_set(F.lower("field_value"))).alias("sources"),
        )
    )
    return per_contact.withColumn("source_count", F.size("sources").cast("long")).where(
        F.col("source_count") >= 2
    ).select("contact_id", "kept_source", "source_count", "sources")


# An event line is late when exported more than a week (168 hours) after the event.
LATE_AFTER_HOURS = 168.0


def late_export_rows(model: ExportModel, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    lines = model.event_rows.where(F.col("event_created_at").isNotNull()).withColumn(
        "delay", hours_between("event_created_at", "exported_at")
    )
    return lines.groupBy("export_batch").agg(
        F.count(F.lit(1)).alias("event_lines"),
        F.count_if(F.col("delay") > late_after_hours).alias("late_lines"),
        F.max("delay").alias("max_delay_hours"),
    )


# Contacts holding at least this share of all lines count as heavy.
HEAVY_SHARE = 0.01


def heavy_contacts(model: ExportModel, min_share: float = HEAVY_SHARE) -> DataFrame:
    lines = model.lines
    total = lines.select(F.count(F.lit(1))).scalar()
    per_contact = (
        lines.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("event_id").alias("events"))
        .withColumn("share", safe_ratio("lines", total))
        .where(F.col("share") >= min_share)
    )
    return (
        per_contact.join(model.utm, "contact_id", "left")
        .select(
            "contact_id",
            "lines",
            "share",
            "events",
            F.coalesce("utm_source", F.lit(UNKNOWN_SOURCE)).alias("utm_source"),
        )
    )


def field_coverage(model: ExportModel) -> DataFrame:
    lines = model.lines.where(F.col("field_title").isNotNull())
    return lines.groupBy("field_title").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("field_value").isNull()).alias("empty_lines"),
        F.count_distinct(F.when(F.col("field_value").isNotNull(), F.col("contact_id"))).alias("contacts"),
        F.count_distinct("field_value").alias("distinct_values"),
    )


def export_batch_completeness(raw: DataFrame, batches: DataFrame) -> DataFrame:
    per_batch = raw.groupBy(F.col("export_batch").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(clean_text_value("contact_id")).alias("contacts")
    )
    joined = batches.select("batch_id", "status").join(per_batch, "batch_id", "full")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    return joined.select(
        "batch_id",
        "status",
        lines.alias("lines"),
        F.coalesce("contacts", F.lit(0)).cast("long").alias("contacts"),
        F.coalesce((F.col("status") == "delivered") & (lines == 0), F.lit(False)).alias("missing"),
        (F.coalesce((F.col("status") == "failed") & (lines > 0), F.lit(False)) | F.col("status").isNull()).alias(
            "unexpected"
        ),
    )
