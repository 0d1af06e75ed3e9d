"""Tests for stored tables, their catalog entries and scratch files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from pledgemart.operators.upsert import upsert, upsert_latest
from pledgemart.session import configure_session
from pledgemart.sources.catalog import ExternalTable
from pledgemart.sources.local import create_local_df
from pledgemart.sources.scratch import ScratchSpace, get_shared_folder
from pledgemart.sources.stored import MonthPartitioning
from pledgemart.sources.warehouse import MARTS
from tests.support import values

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))
INITIAL_ROWS = [("a", JANUARY, 1), ("b", FEBRUARY, 1)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, "key", "day", "serial")


@pytest.fixture
def table(warehouse, rows):
    stored_table = warehouse.table(MARTS, "things", MonthPartitioning("day"))
    stored_table.replace(rows(*INITIAL_ROWS), {"step": 1})
    return stored_table


def test_failed_write_leaves_rows_and_metadata_unchanged(table):
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().filter("key = 'a' OR raise_error('stopped')"), {"step": 2}
        )
    assert (values(table.read()), table.notes()) == (INITIAL_ROWS, {"step": 1})


def test_existing_reader_keeps_snapshot_after_replace(table, rows):
    snapshot = table.read()
    table.replace(rows(("c", MARCH, 2)))
    assert (values(snapshot), values(table.read())) == (INITIAL_ROWS, [("c", MARCH, 2)])


def test_rejects_stale_draft_after_concurrent_write(table, rows):
    stale_draft = table.draft(rows(("slow", MARCH, 2)))
    table.replace(rows(("quick", MARCH, 2)))
    with pytest.raises(FileExistsError):
        table.publish(stale_draft)
    assert values(table.read(), "key") == [("quick",)]


def test_upsert_rewrites_only_affected_partitions_and_syncs_catalog(
    spark, warehouse, table, rows
):
    january_files = table.read(["2024-01-01"]).inputFiles()
    upsert(table, rows(("b", FEBRUARY, 2), (None, MARCH, 2)), ["key"])
    upsert(table, rows(("b", FEBRUARY, 2), (None, MARCH, 3)), ["key"])
    assert table.read(["2024-01-01"]).inputFiles() == january_files
    catalog_df = spark.table(warehouse.qualified(MARTS, "things"))
    assert values(catalog_df, "key", "serial") == [(None, 3), ("a", 1), ("b", 2)]


def test_upsert_latest_keeps_latest_row_across_partitions(table, rows):
    for _ in range(2):
        upsert_latest(table, rows(("a", MARCH, 2), ("b", MARCH, 0)), "key", ["serial"])
        assert values(table.read()) == [("a", MARCH, 2), ("b", FEBRUARY, 1)]


def test_append_compacts_fragmented_partition(warehouse, rows, monkeypatch):
    monkeypatch.setattr("pledgemart.sources.stored.MAX_FOLDERS_PER_MONTH", 2)
    log_table = warehouse.state_table("log", MonthPartitioning("day"))
    file_counts = []
    for serial in range(4):
        log_table.append(rows(("a", JANUARY, serial)))
        file_counts.append(len(log_table.read().inputFiles()))
    assert file_counts == [1, 2, 1, 2]
    assert values(log_table.read(), "serial") == [(0,), (1,), (2,), (3,)]


def test_only_folders_of_earlier_versions_are_superseded(warehouse, table, rows):
    assert warehouse.superseded_folders() == []
    upsert(table, rows(("b", FEBRUARY, 2)), ["key"])
    table.draft(rows(("c", MARCH, 3)))
    (folder,) = warehouse.superseded_folders()
    assert folder.endswith("2024-02-01") and Path(folder.removeprefix("file:")).exists()
    assert not [path for path in table.read().inputFiles() if folder in path]


def test_catalog_preserves_comment_and_properties_verbatim(spark, warehouse, rows):
    comment = "it's ${env:HOME} \\"
    warehouse.table(MARTS, "things", None, comment, {"team": "data"}).replace(
        rows(*INITIAL_ROWS)
    )
    name = warehouse.qualified(MARTS, "things")
    assert spark.catalog.getTable(name).description == comment
    assert ("team", "data") in values(spark.sql(f"SHOW TBLPROPERTIES {name}"))


def test_register_does_not_overwrite_managed_table(spark, warehouse, rows):
    warehouse.create_namespaces(MARTS)
    rows(*INITIAL_ROWS).write.saveAsTable(warehouse.qualified(MARTS, "theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.register(
            MARTS, "theirs", ExternalTable(warehouse.root, rows(*INITIAL_ROWS).schema)
        )
    assert values(spark.table(warehouse.qualified(MARTS, "theirs"))) == INITIAL_ROWS


def test_scratch_space_removes_only_its_own_folder(spark):
    with ScratchSpace(spark) as outer:
        outer_df = outer.materialize(spark.range(2))
        with ScratchSpace(spark) as inner:
            inner.materialize(spark.range(3))
        assert inner.folder.startswith(get_shared_folder(spark))
        assert not Path(inner.folder.removeprefix("file:")).exists()
        assert values(outer_df) == [(0,), (1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_configure_session_preserves_tuning_and_forces_utc(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "12345")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert (
        configure_session(session).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "12345"
    )
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"


def test_replace_updates_catalog_location_without_dropping_table(
    spark, warehouse, rows
):
    stored_table = warehouse.table(MARTS, "things")
    name = warehouse.qualified(MARTS, "things")
    stored_table.replace(rows(*INITIAL_ROWS))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (seen = 'before')")
    assert values(spark.table(name)) == INITIAL_ROWS
    stored_table.replace(rows(("c", MARCH, 2)))
    assert values(spark.table(name)) == [("c", MARCH, 2)]
    assert ("seen", "before") in values(spark.sql(f"SHOW TBLPROPERTIES {name}"))
