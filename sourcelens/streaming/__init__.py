"""Structured Streaming jobs over export lines landing as files.

Every job takes a streaming DataFrame of raw export lines (see
``read_export_stream``) plus its own checkpoint folder, and starts a
``StreamingQuery``. Sinks are exactly-once: the Parquet file sink commits
through its metadata log, and ``foreachBatch`` sinks write per-epoch folders or
idempotent merges, so a query restarted from its checkpoint neither loses nor
duplicates a line.
"""

__all__ = [
]
