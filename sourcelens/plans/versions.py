"""Versions of a set of tables, of which readers see one at a time.

Every publication writes its tables to folders of its own. What readers see is decided by a
log beside them: each commit adds one file that names the folders of all tables, so all
tables change at once, and a publication that stops midway was never there. Going back to an
earlier version is a commit that names its folders again.

Rows lie in parts by the hash of their contact. A few contacts are erased by rewriting their parts
alone; a version may then take some parts of a table from one folder and the rest from another.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"
PARTS = 16
LOG_SCHEMA = "seq long, current boolean, version string, table_name string, columns string, path string, parts array<int>"


@dataclass(frozen=True)
class Folder:
    """Some parts of one table, in one folder."""

    table_name: str
    columns: str
    path: str
    parts: tuple[int, ...]

    def read(self, spark: SparkSession, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of these parts (by default all of the folder's), with their part."""
        rows = spark.read.schema(f"{self.columns}, {PART} int").parquet(self.path)
        return rows.where(F.col(PART).isin(*(self.parts if parts is None else parts)))


def part_of(contact: Column, parts: int = PARTS) -> Column:
    return F.pmod(F.hash(contact), F.lit(parts))


def write_folder(df: DataFrame, location: str, name: str) -> Folder:
    """Write a table to a new folder under ``location``, in parts if it has contacts."""
    path = f"{location.rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    part = part_of(F.col("contact_id")) if "contact_id" in df.columns else F.lit(0)
    df.withColumn(PART, part).hint("rebalance", PART).write.partitionBy(PART).parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    found = df.sparkSession.read.schema(f"{columns}, {PART} int").parquet(path).select(PART).distinct().collect()
    return Folder(name, columns, path, tuple(sorted(r[PART] for r in found)))


class Versions:
    """The log of all versions under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.location}/_versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _latest(self, rows: DataFrame) -> list:
        """The rows of the last commit among these; of two at once, those of one version."""
        last = rows.agg(F.max(F.struct("seq", "version")).alias("last")).first()["last"]
        return rows.where((F.col("seq") == last.seq) & (F.col("version") == last.version)).collect() if last else []

    def current(self) -> str | None:
        """The version that readers see."""
        rows = self._latest(self.log().where("current"))
        return rows[0].version if rows else None

    def folders(self, version: str | None = None) -> list[Folder]:
        """What a version, by default the current one, is made of."""
        log = self.log()
        rows = self._latest(log.where("current") if version is None else log.where(F.col("version") == version))
        return [Folder(r.table_name, r.columns, r.path, tuple(r.parts)) for r in rows]

    def all_folders(self) -> list[Folder]:
        """Every folder that a version ever had, with all parts it held."""
        rows = self.log().groupBy("table_name", "columns", "path").agg(F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts"))
        return [Folder(r.table_name, r.columns, r.path, tuple(r.parts)) for r in rows.collect()]

    def commit(self, versions: dict[str, list[Folder]], current: str) -> None:
        """Say what these versions are made of and which one readers see from now on, in one file."""
        seq = self.log().agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
        rows = [(seq, version == current, version, *astuple(f)[:3], list(f.parts)) for version, own in versions.items() for f in own]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.location}/_versions")

    def publish(self, folders: list[Folder]) -> str:
        """Make these folders a new version and the current one; returns its name."""
        version = uuid.uuid4().hex[:12]
        self.commit({version: folders}, version)
        return version

    def restore(self, version: str) -> None:
        """Put readers back on an earlier version; nothing happens if they are on it."""
        if self.current() != version:
            folders = self.folders(version)
            if not folders:
                raise ValueError(f"no version {version} at {self.location}")
            self.commit({version: folders}, version)


def table_sql(folders: list[Folder]) -> str:
    """A query for the rows of one table, given its folders."""
    names = ", ".join(c.split("` ")[0] + "`" for c in _columns(folders[0].columns))
    reads = [f"SELECT {names} FROM parquet.`{f.path}` WHERE {PART} IN ({', '.join(map(str, f.parts))})" for f in folders if f.parts]
    nothing = ", ".join("CAST(NULL AS {1}) AS {0}`".format(*c.split("` ")) for c in _columns(folders[0].columns))
    return " UNION ALL ".join(reads) or f"SELECT {nothing} WHERE false"


def _columns(columns: str) -> list[str]:
    return columns.split(", ")


def by_table(folders: list[Folder]) -> dict[str, list[Folder]]:
    found: dict[str, list[Folder]] = {}
    for f in folders:
        found.setdefault(f.table_name, []).append(f)
    return found


def without_parts(folder: Folder, parts: Iterable[int]) -> Folder:
    return replace(folder, parts=tuple(p for p in folder.parts if p not in set(parts)))
