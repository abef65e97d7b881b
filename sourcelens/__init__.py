"""sourcelens: acquisition-source analytics for CRM exports on Apache Spark.

The package turns a raw, denormalized CRM export (one line per contact, form
field and event) into a clean contact / source / event model, rolls activity up
per user and reports acquisition volume, engagement, retention and event
category mix per acquisition source. Every step is a function from DataFrames
to DataFrames made of built-in Spark expressions, so the same code runs on a
laptop and on a cluster.

Sub-packages:

* ``functions`` -- column expressions (null tokens, trimming, ISO timestamp
  parsing, half-even rounding).
* ``sources``   -- readers for the export: landed Parquet tables, CSV files and
  tables of delivered CSV file bodies.
* ``operators`` -- the model (contacts, sources, events, users) and every
  report built on it.
* ``plans``     -- whole jobs: the acquisition report, publishing the model,
  batch merges and incremental refreshes.
* ``streaming`` -- Structured Streaming versions of ingest and KPIs.
"""

__version__ = "0.1.0"
