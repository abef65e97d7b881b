"""Publish the model as queryable tables and query it from later sessions.

The six tables are published together as one version (see ``versions``): a reader gets all
of them from one run, also while the next run writes or after one that stopped. They are also
registered as views of a database in the session catalog. Any later session (or another
application) can register the same tables again from the location alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcelens.operators.kpis import category_shares, source_kpis
from sourcelens.operators.model import ExportModel, user_activity
from sourcelens.plans.versions import Folder, Versions, by_table, part_of, table_sql, without_parts, write_folder

# Published tables, in publishing order.
MODEL_TABLES = ("users", "contacts", "utm", "events", "metrics", "cat_mix")
CONTACT_TABLES = MODEL_TABLES[:4]
DEFAULT_DATABASE = "attribution"

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def read_model(spark: SparkSession, location: str, version: str | None = None) -> dict[str, DataFrame]:
    """All published tables of one version, by default the current one."""
    return {name: spark.sql(table_sql(own)) for name, own in by_table(Versions(spark, location).folders(version)).items()}


def write_model(model: ExportModel, location: str) -> tuple[tuple[Folder, ...], ExportModel, DataFrame]:
    """Write contacts, sources and events, then the users from these files; returns the folders, the model of them and the users.

    Export lines are cleaned once for each of the three tables. All that follows reads the tables.
    """
    spark = model.raw.sparkSession
    folders = [write_folder(df, location, name) for name, df in (("contacts", model.contacts), ("utm", model.utm), ("events", model.events))]
    stored = ExportModel.of_tables(*(spark.sql(table_sql([f])) for f in folders), rows_per_split=model.rows_per_split)
    users = write_folder(user_activity(stored.contacts, stored.utm, stored.events, stored.hot_contacts), location, "users")
    return (users, *folders), stored, spark.sql(table_sql([users]))


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    location: str,
    database: str = DEFAULT_DATABASE,
    written: tuple[Folder, ...] = (),
) -> DataFrame:
    """Publish ``tables``, and those in ``written``, as the location's new current version.

    Earlier versions stay readable. Returns (table_name, row_count) as a later session reads them.
    """
    Versions(spark, location).publish([*written, *(write_folder(df, location, name) for name, df in tables.items())])
    register_model(spark, location, database)
    return row_counts(spark, location)


def row_counts(spark: SparkSession, location: str) -> DataFrame:
    """(table_name, row_count) of the current version, as a new session finds it."""
    rows = [(name, table.count()) for name, table in read_model(spark.newSession(), location).items()]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)


def publish_model(spark: SparkSession, model: ExportModel, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish the six tables of ``model``; returns (table_name, row_count)."""
    folders, stored, users = write_model(model, location)
    return publish_tables(spark, {"metrics": source_kpis(users), "cat_mix": category_shares(stored)}, location, database, folders)


def register_model(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> list[str]:
    """Register the current version's tables in ``database``, replacing tables of their names; returns the names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    found = by_table(Versions(spark, location).folders())
    for name, folders in found.items():
        full_name = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(full_name) and spark.catalog.getTable(full_name).tableType != "VIEW":
            spark.sql(f"DROP TABLE {full_name}")
        spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {table_sql(folders)}")
    return list(found)


def list_model_tables(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """From a fresh session on the same cluster, register the published tables and list them."""
    fresh = spark.newSession()
    register_model(fresh, location, database)
    listed = fresh.sql(f"SHOW TABLES IN `{database}`").where(~F.col("isTemporary"))
    return listed.select(F.col("tableName").alias("table_name")).where(F.col("table_name").isin(*MODEL_TABLES))


def query_model(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Run SQL over the published model (tables named unqualified, as in ``SELECT * FROM metrics``).

    All tables come from one version, whatever is published meanwhile.
    """
    session = spark.newSession()
    for name, table in by_table(Versions(spark, location).folders()).items():
        session.sql(table_sql(table)).createOrReplaceTempView(name)
    return session.sql(sql)


# The five largest sources by volume with their rates, from the published metrics table.
TOP_SOURCES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY acquisition_volume DESC, utm_source) AS INT) AS position,
       utm_source, acquisition_volume, engagement_rate, retention_rate
FROM (SELECT * FROM metrics ORDER BY acquisition_volume DESC, utm_source LIMIT 5)
"""


def top_sources_by_volume(spark: SparkSession, location: str) -> DataFrame:
    return query_model(spark, location, TOP_SOURCES_SQL)


def restore_model(spark: SparkSession, version: str, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Put readers back on an earlier version, all six tables at once; returns (table_name, row_count)."""
    Versions(spark, location).restore(version)
    register_model(spark, location, database)
    return row_counts(spark, location)


def _aggregates(spark: SparkSession, folders: list[Folder], location: str) -> list[Folder]:
    """metrics and cat_mix as they follow from the other four tables."""
    tables = {name: spark.sql(table_sql(own)) for name, own in by_table(folders).items()}
    model = ExportModel.of_tables(tables["contacts"], tables["utm"], tables["events"])
    return [write_folder(source_kpis(tables["users"]), location, "metrics"), write_folder(category_shares(model), location, "cat_mix")]


def erase_contacts(spark: SparkSession, contacts: DataFrame, location: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Remove the contacts whose ``contact_id`` is in ``contacts`` from every version of the published model.

    Only the parts that hold them are rewritten; metrics and cat_mix are computed anew. All tables
    switch at once, then the old parts are emptied, so no stored file holds an erased contact. Stopped anywhere, the
    next run finishes; a repeated run changes nothing. Rows without a contact stay. Returns (table_name,
    erased_rows, row_count) of the current version.
    """
    versions = Versions(spark, location)
    # Every table is compared with them. They are kept in executors, as files would hold the contacts on.
    ids = contacts.select("contact_id").where("contact_id IS NOT NULL").distinct().persist()
    touched = {r[0] for r in ids.select(part_of(F.col("contact_id"))).distinct().collect()}
    held: dict[str, dict[int, int]] = {}  # rows to erase by folder and part
    stale = [f for f in versions.all_folders() if f.table_name in CONTACT_TABLES]
    for folder in stale:
        found = folder.read(spark, touched & set(folder.parts)).join(ids, "contact_id", "left_semi")
        held[folder.path] = dict(found.groupBy("part").count().collect())
    names = [r.version for r in versions.log().select("version").distinct().collect()]
    current, cleaned, changed, erased = versions.current(), {}, {}, dict.fromkeys(MODEL_TABLES, 0)
    for version in names:
        folders = versions.folders(version)
        own = [f for f in folders if f.table_name in CONTACT_TABLES]
        if version == current:
            for f in own:
                erased[f.table_name] += sum(n for part, n in held[f.path].items() if part in f.parts)
        if not any(set(held[f.path]) & set(f.parts) for f in own):
            continue
        left = []
        for f in own:
            parts = tuple(sorted(set(held[f.path]) & set(f.parts)))
            if parts and (f.path, parts) not in cleaned:
                rows = f.read(spark, parts).drop("part").join(ids, "contact_id", "left_anti")
                cleaned[f.path, parts] = write_folder(rows.select(*spark.sql(table_sql([f])).columns), location, f.table_name)
            left += [without_parts(f, parts), *([cleaned[f.path, parts]] if parts else [])]
        changed[version] = left + _aggregates(spark, left, location)
    if changed:
        # The current version comes along, so that readers stay on it.
        versions.commit({current: versions.folders(current), **changed}, current)
    for folder in stale:
        empty = spark.createDataFrame([], folder.columns)
        for part in held[folder.path]:
            empty.write.mode("overwrite").parquet(f"{folder.path}/part={part}")
    ids.unpersist()
    register_model(spark, location, database)
    counts = {r.table_name: r.row_count for r in row_counts(spark, location).collect()}
    return spark.createDataFrame([(t, erased[t], counts[t]) for t in MODEL_TABLES], "table_name string, erased_rows long, row_count long")
