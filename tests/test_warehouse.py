"""Tests for atomic multi-table commits and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from planchet import jobs
from planchet.schemas import COIN_AUDIT
from planchet.session import run_concurrently
from planchet.sources import warehouse
from planchet.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    temporary_scratch,
)
from planchet.sources.warehouse import AddColumn, Append, Replace, Upsert, Warehouse
from tests.support import assert_same_rows, snapshot_tables, write_rows, write_tables


def make_notes_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, note string")


def test_failed_write_commits_no_tables(spark, out_dir):
    tables = Warehouse(spark, out_dir)
    tables.commit({"a": Replace(make_notes_df(spark, (1, "old")))}, {"step": 1})
    before = snapshot_tables(tables)

    failing_df = make_notes_df(spark, (2, "new")).withColumn(
        "note", raise_error("made to fail").cast("string")
    )
    with pytest.raises(Exception, match="made to fail"):
        tables.commit(
            {"a": Replace(make_notes_df(spark, (1, "new"))), "b": Replace(failing_df)},
            {"step": 2},
        )

    for reader in (tables, Warehouse(spark, out_dir)):
        assert (snapshot_tables(reader), reader.progress, "b" in reader) == (
            before,
            {"step": 1},
            False,
        )
    orphaned_folders = [Path(folder).name for folder in tables.unused_folders()]
    assert orphaned_folders and all(name.startswith("2-") for name in orphaned_folders)


def test_upserts_and_appends_merge_on_read_and_compact_at_folder_limit(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_FOLDERS", 4)
    tables, expected = Warehouse(spark, out_dir), {}
    steps = [
        (Append, {1: "a", 2: "a"}),
        (Upsert, {2: None, 3: "b"}),
        (Append, {4: "c"}),
        (Upsert, {3: "d", 4: "d"}),
        (Upsert, {1: "e"}),
    ]
    folder_counts = []
    for operation, rows in steps:
        tables.commit(
            {
                "t": operation(
                    make_notes_df(spark, *rows.items()).select("note", "id")
                    if expected
                    else make_notes_df(spark, *rows.items())
                )
            }
        )
        expected |= rows
        stored_df = Warehouse(spark, out_dir)["t"]
        assert_same_rows(stored_df.collect(), expected.items())
        folder_counts.append(
            len({Path(path).parent for path in stored_df.inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 4, 1]
    assert_same_rows(
        Warehouse(spark, out_dir, version=2)["t"].collect(),
        [(1, "a"), (2, None), (3, "b")],
    )


def test_add_column_does_not_rewrite_data_files(spark, out_dir):
    tables = Warehouse(spark, out_dir)
    tables.commit({"t": Replace(make_notes_df(spark, (1, "old")))})
    files = tables["t"].inputFiles()
    tables.commit({"t": AddColumn("year", "smallint", after="id")})
    assert tables["t"].inputFiles() == files
    tables.commit(
        {"t": Append(make_notes_df(spark, (2, "new")).withColumn("year", lit(1978)))}
    )
    assert_same_rows(tables["t"].collect(), [(1, None, "old"), (2, 1978, "new")])


def test_chained_outputs_inherit_tables_without_modifying_source(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "origin", mints=[{"id": 1, "name": "Tower"}], coin_audit=[{"id": 5}]
    )
    source_files = sorted(Path(source_dir).rglob("*"))
    first = Warehouse.output(spark, str(tmp_path / "first"), source_dir)
    first.commit({"mints": Upsert(first["mints"].withColumn("name", lit("Quay")))})

    second = Warehouse.output(spark, str(tmp_path / "second"), first.location)
    assert (second["mints"].first().name, second["coin_audit"].first().id) == (
        "Quay",
        5,
    )
    assert sorted(Path(source_dir).rglob("*")) == source_files

    second.commit({})
    first.commit({"mints": Replace(first["mints"].limit(0))})
    assert Warehouse(spark, second.location)["mints"].first().name == "Quay"


def test_in_place_upsert_preserves_source_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, mints=[{"id": 1, "name": "Tower"}, {"id": 2, "name": "Quay"}]
    )
    tables = Warehouse.output(spark, data_dir, data_dir)
    tables.commit(
        {
            "mints": Upsert(
                tables["mints"].filter("id = 2").withColumn("name", lit("New Quay"))
            )
        }
    )
    mints_df = Warehouse(spark, data_dir)["mints"]
    assert sorted(row.name for row in mints_df.collect()) == ["New Quay", "Tower"]
    assert any(path.endswith("/mints.parquet") for path in mints_df.inputFiles())


def test_partitioned_table_supports_read_stream_add_column_and_append(spark, tmp_path):
    for day in (1, 2):
        row = {"id": day, "action_time": datetime(2025, 1, day)}
        write_rows(
            tmp_path / f"coin_audit.parquet/day={day}/rows.parquet", "coin_audit", [row]
        )
    assert jobs.stream_load_sessions(spark, str(tmp_path)).count() == 2

    tables = Warehouse(spark, str(tmp_path))
    assert tables["coin_audit"].columns == COIN_AUDIT.columns
    tables.commit({"coin_audit": AddColumn("who", "string", after="id")})
    tables.commit(
        {"coin_audit": Append(tables["coin_audit"].withColumn("who", lit("copy")))}
    )
    assert tables["coin_audit"].columns[:3] == ["id", "who", "coin_api_id"]
    assert_same_rows(
        tables["coin_audit"].select("id", "who").collect(),
        [(1, None), (2, None), (1, "copy"), (2, "copy")],
    )


def test_stale_writer_fails_with_commit_conflict(spark, out_dir):
    first_writer = Warehouse(spark, out_dir)
    stale_writer = Warehouse(spark, out_dir)
    first_writer.commit({}, {"writer": "one"})
    with pytest.raises(FileExistsError):
        stale_writer.commit({}, {"writer": "other"})
    assert Warehouse(spark, out_dir).progress == {"writer": "one"}


def test_materialize_with_count_returns_row_count_or_aggregate(spark):
    assert materialize_with_count(spark.range(5))[1] == 5
    assert materialize_with_count(spark.range(5), F.sum("id"))[1] == 10
    assert (
        materialize_with_count(spark.range(5).join(materialize(spark.range(0)), "id"))[
            1
        ]
        == 0
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with temporary_scratch(spark):
        temp_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert all(map(exists_on_disk, temp_dfs))
    assert not any(map(exists_on_disk, temp_dfs))
    assert exists_on_disk(outer_df) and exists_on_disk(materialize(outer_df))


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving scratch paths. The directory names used with it are fake."""
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getLocalProperty={}.get,
        getCheckpointDir=lambda: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_scratch_dir_is_required_outside_local_mode(monkeypatch):
    for master in ("yarn", "local[2]"):
        scratch_path = new_scratch_path(
            make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        assert scratch_path.startswith("hdfs:///shared/planchet-app/")
    monkeypatch.delenv("PLANCHET_SCRATCH_DIR", raising=False)
    assert new_scratch_path(
        make_stub_session("local[2]", {"spark.sql.warehouse.dir": "/tables"})
    ).startswith("/tables/")
    monkeypatch.setenv("PLANCHET_SCRATCH_DIR", "/chosen")
    assert new_scratch_path(make_stub_session("local[2]", {})).startswith("/chosen/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(make_stub_session(master, {}))
