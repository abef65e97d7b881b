"""Command line: run the acquisition report over an export.

    spark-submit -m sourcelens --export /data/crm_export.parquet --out /data/reports
    spark-submit -m sourcelens --csv "/landing/*.csv" --out /data/reports --no-publish

``--export`` reads a landed Parquet export (its row_order column gives file
order); ``--csv`` reads delivered CSV files by header name, setting rejected
files and malformed records aside, and ``--large-csv`` does so with one file of any size. Outputs and the published model go under
``--out``; the written locations are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sourcelens.plans.publish import DEFAULT_DATABASE


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sourcelens", description="Acquisition-source report over a CRM export")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--export", help="Parquet export with a row_order column")
    source.add_argument("--large-csv", help="one CSV file of any size; --out must be new")
    source.add_argument("--csv", help="CSV file, folder or glob of delivered export files")
    parser.add_argument("--out", required=True, help="output location (shared storage on a cluster)")
    parser.add_argument("--no-publish", action="store_true", help="write only the three CSV reports")
    parser.add_argument("--database", default=DEFAULT_DATABASE, help="catalog database of the published model")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("sourcelens-report").getOrCreate()
    if args.export:
        from sourcelens.plans.report import acquisition_report

        written = acquisition_report(spark, spark.read.parquet(args.export), args.out, not args.no_publish, args.database)
        for row in written.collect():
            print(f"{row.output_name}\t{row.row_count}\t{row.location}")
    else:
        from pyspark.sql import functions as F

        from sourcelens.plans.csv_report import csv_acquisition_report, large_csv_acquisition_report

        if args.large_csv:
            kpis = large_csv_acquisition_report(spark, args.large_csv, args.out, not args.no_publish, args.database)
        else:
            files = spark.read.text(args.csv, wholetext=True).select(
                F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
            )
            kpis = csv_acquisition_report(spark, files, args.out, not args.no_publish, args.database)
        for row in kpis.collect():
            print("\t".join(str(v) for v in row))


if __name__ == "__main__":
    main()
