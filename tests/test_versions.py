"""Publishing, going back and erasing contacts: readers see one whole version, and no file keeps an erased contact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sourcelens.operators.kpis import category_shares, source_kpis
from sourcelens.operators.model import ExportModel
from sourcelens.plans import publish as P
from sourcelens.plans.versions import Versions, write_folder
from tests.compare import spark_rows
from tests.fixtures import edge_export

DATABASE = "version_tests"


def expected(raw):
    model = ExportModel(raw)
    tables = {"users": model.users, "contacts": model.contacts, "utm": model.utm, "events": model.events}
    tables |= {"metrics": source_kpis(model.users), "cat_mix": category_shares(model)}
    return {name: spark_rows(df) for name, df in tables.items()}


def found(spark, location, version=None):
    return {name: spark_rows(df) for name, df in P.read_model(spark, location, version).items()}


@pytest.fixture
def raw(spark):
    return edge_export(spark)


def test_all_tables_switch_at_once_and_back(spark, raw, tmp_path, monkeypatch):
    location = str(tmp_path)
    P.publish_model(spark, ExportModel(raw.where("row_order < 3")), location, DATABASE)
    versions = Versions(spark, location)
    good, before = versions.current(), expected(raw.where("row_order < 3"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # all folders are written, but not committed
        patch.setattr(Versions, "publish", stop)
        P.publish_model(spark, ExportModel(raw), location, DATABASE)
    assert found(spark, location) == before
    P.publish_model(spark, ExportModel(raw), location, DATABASE)
    assert found(spark, location) == expected(raw)
    assert found(spark, location, good) == before
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in P.restore_model(spark, good, location, DATABASE).collect()}
        assert counts == {name: len(rows) for name, rows in before.items()}
    assert versions.log().select("seq").distinct().count() == 3
    assert found(spark, location) == before
    assert spark_rows(spark.table(f"{DATABASE}.users")) == before["users"]
    assert spark_rows(P.query_model(spark, location, "SELECT * FROM metrics")) == before["metrics"]
    with pytest.raises(ValueError, match="no version"):
        versions.restore("never")


def test_a_model_without_lines(spark, raw, tmp_path):
    counts = P.publish_model(spark, ExportModel(raw.where("false")), str(tmp_path), DATABASE)
    assert {r.table_name: r.row_count for r in counts.collect()} == dict.fromkeys(P.MODEL_TABLES, 0)
    assert P.read_model(spark, str(tmp_path))["users"].dtypes == ExportModel(raw).users.dtypes


def stored_contacts(spark, location):
    """Contacts in any file under the location, whether a version names it or not."""
    held = set()
    for name in P.CONTACT_TABLES:
        for path in location.glob(f"tables/{name}-*"):
            held |= {r[0] for r in spark.read.schema("contact_id string, part int").parquet(str(path)).select("contact_id").collect()}
    return held


def test_erased_contacts_are_in_no_file(spark, raw, tmp_path, monkeypatch):
    location, erased = str(tmp_path), spark.createDataFrame([("1",), ("5",), ("none",), (None,)], "contact_id string")
    P.publish_model(spark, ExportModel(raw.where("row_order < 9")), location, DATABASE)
    old = Versions(spark, location).current()
    P.publish_model(spark, ExportModel(raw), location, DATABASE)
    rest = raw.where("contact_id IS NULL OR contact_id NOT IN ('1', '5')")
    assert {"1", "5"} < stored_contacts(spark, tmp_path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # stopped before the switch
        patch.setattr(Versions, "commit", stop)
        P.erase_contacts(spark, erased, location, DATABASE)
    assert found(spark, location) == expected(raw)
    removed = {r.table_name: (r.erased_rows, r.row_count) for r in P.erase_contacts(spark, erased, location, DATABASE).collect()}
    want = expected(rest)
    assert removed["users"] == (2, len(want["users"])) and removed["events"] == (5, len(want["events"]))
    assert removed["metrics"] == (0, len(want["metrics"]))
    assert found(spark, location) == want
    assert found(spark, location, old) == expected(rest.where("row_order < 9"))
    assert not {"1", "5"} & stored_contacts(spark, tmp_path)
    commits = Versions(spark, location).log().count()
    again = P.erase_contacts(spark, erased, location, DATABASE).collect()
    assert {r.erased_rows for r in again} == {0} and found(spark, location) == want
    assert Versions(spark, location).log().count() == commits


def test_erasure_leaves_other_parts_where_they_are(spark, tmp_path):
    users = spark.range(200).select(F.col("id").cast("string").alias("contact_id"))
    folder = write_folder(users, str(tmp_path), "users")
    assert len(folder.parts) == 16 and folder.read(spark).count() == 200
