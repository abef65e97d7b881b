"""The whole acquisition job: clean, model, report as CSV, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcelens.operators.cleaning import ORDER_COLUMN, RAW_TEXT_COLUMNS, require_columns
from sourcelens.operators.kpis import category_shares, source_kpis
from sourcelens.operators.model import ExportModel
from sourcelens.plans.publish import DEFAULT_DATABASE, MODEL_TABLES, publish_tables, table_path, write_model

REPORTS = ("per_utm_metrics", "users_table", "event_category_mix")

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)

# Microsecond timestamps in CSV (the writer's default keeps only milliseconds).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def write_csv_report(df: DataFrame, path: str, single_file: bool) -> None:
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def run_report(
    spark: SparkSession,
    model: ExportModel,
    location: str,
    publish: bool = True,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Write the three CSV reports (and the six model tables) under ``location``.

    The model's tables, metrics and the category mix feed several outputs, so each is written once
    and read back: the later outputs start from files on shared storage instead of
    recomputing the model, and a lost executor costs a re-read, not a rebuild. Returns
    (output_name, location, row_count); the published tables share the model's location.
    """
    model_location = table_path(location, "model")
    folders, stored, users = write_model(model, model_location if publish else table_path(location, "work"))
    metrics = write_table(source_kpis(users), table_path(location, "work/metrics")).orderBy(F.desc("acquisition_volume"), "utm_source")
    mix = write_table(category_shares(stored), table_path(location, "work/cat_mix")).orderBy("utm_source", "event_category")
    reports = {"per_utm_metrics": (metrics, True), "users_table": (users, False), "event_category_mix": (mix, True)}
    rows = []
    for name, (df, single) in reports.items():
        path = table_path(location, f"reports/{name}")
        write_csv_report(df, path, single)
        rows.append((name, path, spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()))
    if publish:
        published = publish_tables(spark, {"metrics": metrics, "cat_mix": mix}, model_location, database, folders)
        counts = {r["table_name"]: r["row_count"] for r in published.collect()}
        rows += [(n, model_location, counts[n]) for n in MODEL_TABLES]
    return spark.createDataFrame(rows, OUTPUT_SCHEMA)


def acquisition_report(
    spark: SparkSession, raw: DataFrame, location: str, publish: bool = True, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """The whole job over a landed export (row_order gives file order)."""
    require_columns(raw, (ORDER_COLUMN, *RAW_TEXT_COLUMNS))
    return run_report(spark, ExportModel(raw), location, publish, database)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a derived table as Parquet (replacing it) and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(raw: DataFrame, location: str) -> DataFrame:
    """Write the lines to set aside (row_order, reasons) to ``<location>/quarantined``, all others unchanged to ``<location>/clean``.

    Returns the quarantined lines read back.
    """
    from sourcelens.operators.quality import lines_with_reasons, with_quarantine_reasons

    quarantined = write_table(lines_with_reasons(with_quarantine_reasons(raw)), table_path(location, "quarantined"))
    write_table(raw.join(quarantined, ORDER_COLUMN, "left_anti").select(*raw.columns), table_path(location, "clean"))
    return quarantined
