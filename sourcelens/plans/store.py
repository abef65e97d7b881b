"""A persistent model that grows by commits: a weekly batch, or one micro-batch of a stream.

A commit writes what its own lines say, and brings up to date the users that have lines in it:

* ``state``: for each contact in the batch, its first line and first source line. Merged
  over all commits by smallest row_order, they give the contact's attributes, whatever the order of commits.
* ``events``: the batch's event rows.
* ``users``: the contacts in the batch, counted anew over all their events, beside what the
  KPIs held of them before. Other users aren't touched.
* ``kpis``: sums per source, which are the last commit's sums and the differences of these users.

So a commit writes and shuffles no more than its contacts need; of all others it reads their ids.
The log names a commit only after its folder is complete, in one file. A job stopped at any point redoes the
unlogged commit. Every ``COMMITS_PER_RUN`` commits are rewritten together as one run, so that files stay
few and large however many commits there are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcelens.operators.cleaning import ORDER_COLUMN
from sourcelens.operators.kpis import KPI_COLUMNS, with_rates
from sourcelens.operators.model import CONTACT_KEY, EVENT_COLUMNS, SOURCE_FIELD, USER_COLUMNS, contact_key, event_lines, user_activity
from sourcelens.operators.skew import HotKeys, find_hot_keys

COMMITS_PER_RUN = 64

LOG_SCHEMA = "seq long, commit_id string, own string, folder string, generation int"
SCHEMAS = {
    "state": "contact_id string, first_order long, contact_created_at timestamp_ntz, contact_updated_at timestamp_ntz, source_order long, utm_source string",
    "events": "contact_id string, event_id string, event_category string, event_created_at timestamp_ntz, event_hash string, row_order long",
    "users": "contact_id string, contact_created_at timestamp_ntz, contact_updated_at timestamp_ntz, utm_source string, total_events long, "
    "events_after_acq long, first_event_at timestamp_ntz, distinct_event_days long, engaged boolean, retained boolean, seq long",
}
SUMS = ("users", "acquisition_volume", "engaged_users", "retention_users", "total_events")
KPI_SCHEMA = ", ".join(["utm_source string", *(f"{c} long" for c in SUMS)])


def merged_state(rows: DataFrame) -> DataFrame:
    """One row per contact: its first line's order and dates, its first source line's order and value."""
    return rows.groupBy("contact_id").agg(
        F.min("first_order").alias("first_order"),
        F.min_by("contact_created_at", "first_order").alias("contact_created_at"),
        F.min_by("contact_updated_at", "first_order").alias("contact_updated_at"),
        F.min("source_order").alias("source_order"),
        F.min_by("utm_source", "source_order").alias("utm_source"),
    )


def latest_users(rows: DataFrame) -> DataFrame:
    """Each contact's row from its last commit."""
    last = rows.groupBy("contact_id").agg(F.max_by(F.struct(*USER_COLUMNS[1:], "seq"), "seq").alias("last"))
    return last.select("contact_id", "last.*")


def _sums(user: Column, sign: int) -> Column:
    """What one user adds to the sums of its source."""

    def counted(c: Column) -> Column:
        return F.when(c, F.lit(sign)).otherwise(F.lit(0))

    values = (F.lit(sign), counted(user["contact_id"].isNotNull()), counted(user["engaged"]), counted(user["retained"]), user["total_events"] * sign)
    return F.struct(user["utm_source"].alias("utm_source"), *(v.cast("long").alias(c) for v, c in zip(values, SUMS)))


class ModelStore:
    """Contacts, sources, events, users and KPIs of all committed lines, under one location."""

    def __init__(
        self, spark: SparkSession, location: str, rows_per_split: int = 2_000_000, hot: HotKeys | None = None, commits_per_run: int = COMMITS_PER_RUN
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.rows_per_split = rows_per_split
        self.hot = hot
        self.commits_per_run = commits_per_run
        self._found: tuple[DataFrame, int, str | None, int, list[str]] | None = None
        self._merged: set[str] = set()

    def commits(self) -> DataFrame:
        """(seq, commit_id, own, folder, generation) of every commit: its own folder, and the one its rows are read from."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.location}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)
        # Rewriting commits as a run starts a new generation of the log, which repeats all earlier commits.
        generation = log.agg(F.max("generation")).first()[0]
        return log.where(F.col("generation") == F.lit(generation))

    def _append(self, rows: DataFrame, generation: int) -> None:
        rows.drop("generation").coalesce(1).write.mode("append").parquet(f"{self.location}/log/generation={generation}")

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*(f"{f}/{name}" for f in folders))

    def _folders(self) -> list[str]:
        """The folders that hold all rows: the runs, and the commits since the last one."""
        return [r[0] for r in self.commits().select("folder").distinct().collect()]

    def contacts(self) -> DataFrame:
        return merged_state(self._read("state", self._folders())).select("contact_id", "contact_created_at", "contact_updated_at")

    def users(self) -> DataFrame:
        """user_activity over everything committed so far."""
        return latest_users(self._read("users", self._folders())).select(*USER_COLUMNS)

    def source_kpis(self, commit_id: int | str | None = None) -> DataFrame:
        """source_kpis over everything committed so far, or as it was after one commit."""
        log = self.commits() if commit_id is None else self.commits().where(F.col("commit_id") == F.lit(str(commit_id)))
        last = log.agg(F.max_by("own", "seq")).first()[0]
        sums = self.spark.read.schema(KPI_SCHEMA).parquet(f"{last}/kpis") if last else self.spark.createDataFrame([], KPI_SCHEMA)
        found = sums.where("users > 0").withColumn("avg_events_per_user", F.col("total_events") / F.col("users"))
        return with_rates(found).select(*KPI_COLUMNS).orderBy(F.desc("acquisition_volume"), "utm_source")

    def merge(self, lines: DataFrame, commit_id: int | str) -> None:
        """Merge cleaned lines as commit ``commit_id``; a no-op when already committed."""
        if self._found is None:
            log = self.commits()
            last = log.agg(F.max(F.struct("seq", "own", "generation")).alias("last")).first()["last"]
            self._found = (log, *(last or (-1, None, 0)), self._folders() if last else [])
        # The log as this object found it; its own merges keep the rest current.
        log, seq, last, generation, earlier = self._found
        if str(commit_id) in self._merged or (earlier and not log.where(F.col("commit_id") == F.lit(str(commit_id))).isEmpty()):
            return
        own = f"{self.location}/commits/{seq + 1}"
        self._write_lines(lines, own)
        self._write_users(own, earlier, seq + 1)
        self._write_kpis(own, last)
        entry = {"seq": F.lit(seq + 1).cast("long"), "commit_id": F.lit(str(commit_id)), "own": F.lit(own), "folder": F.lit(own)}
        self._append(self.spark.range(1).select(*(value.alias(name) for name, value in entry.items())), generation)
        self._merged.add(str(commit_id))
        self._found = log, seq + 1, own, generation, [*earlier, own]
        if sum(f.startswith(f"{self.location}/commits/") for f in self._found[-1]) >= self.commits_per_run:
            self._write_run(generation + 1)
            self._found = None

    def _write_lines(self, lines: DataFrame, own: str) -> None:
        is_source = (F.col("field_title") == F.lit(SOURCE_FIELD)) & F.col("contact_id").isNotNull() & F.col("field_value").isNotNull()
        source_order = F.when(is_source, F.col(ORDER_COLUMN))
        state = lines.groupBy("contact_id").agg(
            F.min(ORDER_COLUMN).alias("first_order"),
            F.min_by("contact_created_at", ORDER_COLUMN).alias("contact_created_at"),
            F.min_by("contact_updated_at", ORDER_COLUMN).alias("contact_updated_at"),
            F.min(source_order).alias("source_order"),
            F.min_by(F.lower("field_value"), source_order).alias("utm_source"),
        )
        state.write.mode("overwrite").parquet(f"{own}/state")
        event_lines(lines).select(*EVENT_COLUMNS, ORDER_COLUMN).write.mode("overwrite").parquet(f"{own}/events")

    def _write_users(self, own: str, earlier: list[str], seq: int) -> None:
        touched = self._read("state", [own]).select(contact_key().alias(CONTACT_KEY))

        def of_touched(name: str, folders: list[str]) -> DataFrame:
            return self._read(name, folders).withColumn(CONTACT_KEY, contact_key()).join(touched, CONTACT_KEY, "left_semi").drop(CONTACT_KEY)

        state = merged_state(of_touched("state", [*earlier, own]))
        events = of_touched("events", [*earlier, own])
        hot = self.hot if self.hot is not None else find_hot_keys(events, contact_key(), rows_per_split=self.rows_per_split)
        utm = state.where("utm_source IS NOT NULL").select("contact_id", "utm_source")
        users = user_activity(state.select("contact_id", "contact_created_at", "contact_updated_at"), utm, events, hot)
        before = latest_users(of_touched("users", earlier))
        before = before.select(contact_key().alias(CONTACT_KEY), F.struct(*USER_COLUMNS).alias("before"))
        users = users.withColumn(CONTACT_KEY, contact_key()).join(before, CONTACT_KEY, "left").drop(CONTACT_KEY)
        users.withColumn("seq", F.lit(seq).cast("long")).write.mode("overwrite").parquet(f"{own}/users")

    def _write_kpis(self, own: str, last: str | None) -> None:
        users = self.spark.read.parquet(f"{own}/users")
        now = users.select(_sums(F.struct(*USER_COLUMNS), 1).alias("s"))
        gone = users.where("before IS NOT NULL").select(_sums(F.col("before"), -1).alias("s"))
        sums = now.unionByName(gone).select("s.*")
        if last:
            sums = sums.unionByName(self.spark.read.schema(KPI_SCHEMA).parquet(f"{last}/kpis"))
        sums.groupBy("utm_source").agg(*(F.sum(c).alias(c) for c in SUMS)).coalesce(1).write.mode("overwrite").parquet(f"{own}/kpis")

    def _write_run(self, generation: int) -> None:
        """Rewrite the commits since the last run as one, and repeat the log with their new folder."""
        run = f"{self.location}/runs/{generation}"
        since = [f for f in self._folders() if f.startswith(f"{self.location}/commits/")]
        merged = {"state": merged_state, "events": lambda rows: rows, "users": latest_users}
        for name, merge in merged.items():
            merge(self._read(name, since)).hint("rebalance").write.mode("overwrite").parquet(f"{run}/{name}")
        in_run = F.col("folder") == F.col("own")
        self._append(self.commits().withColumn("folder", F.when(in_run, F.lit(run)).otherwise(F.col("folder"))), generation)
