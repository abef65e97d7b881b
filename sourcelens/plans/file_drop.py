"""The daily load of small CSV files, some of which are delivered again.

A delivery is parsed once, when it is new. Its records are written under the run that took it in, and
only then is it logged. A run that stops leaves records that no log line names; the next run takes
those deliveries in again. Which delivery of a file counts is decided from the log alone: the accepted
one delivered last. So the order in which deliveries are taken in makes no difference.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import RAW_TEXT_COLUMNS
from sourcelens.plans.csv_report import report_on_lines
from sourcelens.plans.publish import DEFAULT_DATABASE
from sourcelens.plans.report import write_table
from sourcelens.sources.export import export_file_rejects, malformed_records, parse_export_bodies

LOG_SCHEMA = "delivery_id long, file_name string, delivered_at timestamp_ntz, reason string, run string"
RECORD_SCHEMA = ", ".join(["delivery_id long", "record_no long", *(f"{c} string" for c in RAW_TEXT_COLUMNS), "run string"])


def _log(spark: SparkSession, location: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{location}/deliveries")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def take_in(spark: SparkSession, deliveries: DataFrame, location: str) -> None:
    """Parse the ``deliveries`` (delivery_id, file_name, delivered_at, body) that aren't logged yet, and log them.

    Empty bodies and those without a required column are logged with a reason. These and malformed
    records also go to ``<location>/quarantine``.
    """
    run = uuid.uuid4().hex[:12]
    new = deliveries.dropDuplicates(["delivery_id"]).join(_log(spark, location), "delivery_id", "left_anti")
    new = write_table(new, f"{location}/incoming/{run}")  # fixed, whatever arrives meanwhile
    if new.isEmpty():
        return
    parsed = parse_export_bodies(new, name_col="delivery_id")
    records = parsed.where("reason IS NULL").withColumnRenamed("file_name", "delivery_id")
    write_table(records.select("delivery_id", "record_no", *RAW_TEXT_COLUMNS), f"{location}/records/run={run}")
    rejects = export_file_rejects(new, name_col="delivery_id")
    quarantined = rejects.unionByName(malformed_records(parsed)).withColumnRenamed("file_name", "delivery_id")
    quarantined = write_table(quarantined.join(new.drop("body"), "delivery_id"), f"{location}/quarantine/run={run}")
    reasons = quarantined.where("record_no IS NULL").select("delivery_id", "reason")
    logged = new.join(reasons, "delivery_id", "left").withColumn("run", F.lit(run))
    logged.select("delivery_id", "file_name", "delivered_at", "reason", "run").write.mode("append").parquet(f"{location}/deliveries")


def delivery_log(spark: SparkSession, location: str) -> DataFrame:
    """Every delivery taken in, with its status: ``loaded`` (its records count), ``replaced`` or ``rejected``."""
    log = _log(spark, location)
    last = log.where("reason IS NULL").groupBy("file_name").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("last"))
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("delivery_id") == F.col("last.delivery_id"), F.lit("loaded"))
        .otherwise(F.lit("replaced"))
    )
    return log.join(last, "file_name", "left").select(*log.columns, status.alias("status"))


def counting_lines(spark: SparkSession, location: str) -> DataFrame:
    """The raw lines of all loaded deliveries; row_order is the file name, then the place in the file."""
    loaded = delivery_log(spark, location).where("status = 'loaded'").select("delivery_id", "run", "file_name")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{location}/records")
    return records.join(loaded, ["delivery_id", "run"]).select(F.struct("file_name", "record_no").alias("row_order"), *RAW_TEXT_COLUMNS)


def file_drop_refresh(
    spark: SparkSession, deliveries: DataFrame, location: str, publish: bool = True, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Take in new deliveries and bring reports, published model and source KPIs up to date; returns the KPIs.

    Can be stopped anywhere and run again. With nothing accepted yet, the result is empty.
    """
    take_in(spark, deliveries, location)
    if delivery_log(spark, location).where("status = 'loaded'").isEmpty():
        lines = spark.createDataFrame([], RECORD_SCHEMA).select(F.col("record_no").alias("row_order"), *RAW_TEXT_COLUMNS)
    else:
        lines = write_table(counting_lines(spark, location), f"{location}/lines")
    return report_on_lines(spark, lines, f"{location}/report", publish, database)
