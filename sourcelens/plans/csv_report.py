"""The whole job from CSV files: parse, quarantine, model, report, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS
from sourcelens.operators.model import ExportModel
from sourcelens.plans.publish import DEFAULT_DATABASE, table_path
from sourcelens.plans.report import run_report, write_table
from sourcelens.sources.export import export_file_rejects, malformed_records, parse_export_bodies, read_large_export
from sourcelens.sources.large_csv import SPLIT_BYTES


def report_on_lines(spark: SparkSession, lines: DataFrame, location: str, publish: bool, database: str) -> DataFrame:
    """Write all reports on raw export lines and return the source KPIs."""
    run_report(spark, ExportModel(lines), location, publish, database)
    return spark.read.parquet(table_path(location, "work/metrics")).orderBy(F.desc("acquisition_volume"), "utm_source")


def read_export(files: DataFrame, location: str) -> DataFrame:
    """Parse every file body once; returns the accepted records with file_name and record_no.

    Rejected files and malformed records go to ``<location>/quarantine`` with a reason.
    """
    parsed = write_table(parse_export_bodies(files), table_path(location, "records"))
    write_table(export_file_rejects(files).unionByName(malformed_records(parsed)), table_path(location, "quarantine"))
    return parsed.where("reason IS NULL").select("file_name", "record_no", *RAW_TEXT_COLUMNS)


def csv_acquisition_report(
    spark: SparkSession, files: DataFrame, location: str, publish: bool = True, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Parse every file body, set rejected files and malformed records aside, then run the report.

    File order is (file_name, record_no); it stands in for row_order. The parsed records are written
    once, and every output starts from them. Returns the source KPIs of the accepted records.
    """
    parsed = read_export(files, location)
    order = F.struct("file_name", "record_no").alias("row_order")
    return report_on_lines(spark, parsed.select(order, *RAW_TEXT_COLUMNS), location, publish, database)


def large_csv_acquisition_report(
    spark: SparkSession,
    path: str,
    location: str,
    publish: bool = True,
    database: str = DEFAULT_DATABASE,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """The same job on one CSV file of any size, whose records stand in file order.

    ``location`` must be new. A required column that the header lacks is an error before any work; malformed
    records go to ``<location>/quarantine`` with a reason. Returns the source KPIs.
    """
    parsed = write_table(read_large_export(spark, path, table_path(location, "work/csv"), split_bytes), table_path(location, "records"))
    write_table(malformed_records(parsed.withColumn("file_name", F.lit(path))), table_path(location, "quarantine"))
    order = F.col("record_no").alias("row_order")
    return report_on_lines(spark, parsed.where("reason IS NULL").select(order, *RAW_TEXT_COLUMNS), location, publish, database)
