"""Tests for catalog load output, with helpers for an in-memory reference that loads one document at a time."""

import json
import time
import unicodedata
from concurrent.futures import ThreadPoolExecutor

import pytest

from planchet import jobs
from planchet.schemas import CATALOG_TABLES
from planchet.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_tables,
    drop_insert_timestamps,
    write_tables,
)


def fold_case_and_accents(text):
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text.lower())
        if not unicodedata.combining(char)
    )


def find_row(rows, column, text):
    """Return the lowest-id row whose column matches, ignoring case and accents. ``rows`` must be sorted by id."""
    return next(
        (
            row
            for row in rows
            if row[column] is not None
            and fold_case_and_accents(row[column]) == fold_case_and_accents(text)
        ),
        None,
    )


def get_or_create_row(rows, column, text, min_id, **extra_columns):
    if not find_row(rows, column, text):
        rows.append(
            {"id": max(min_id, rows[-1]["id"] + 1), column: text, **extra_columns}
        )
    return find_row(rows, column, text)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    jobs.load_catalog(spark, awkward_dir, warehouse_dir)
    return Warehouse(spark, warehouse_dir)


def test_loaded_tables_match_schema_and_preserve_created_at(spark, awkward_dir, loaded):
    source = Warehouse(spark, awkward_dir)
    for name, table in CATALOG_TABLES.items():
        assert loaded[name].dtypes == [
            (field.name, field.type) for field in table.fields
        ]
    for name in ("issuers", "mints", "coins"):
        before, after = (
            dict(tables[name].select("id", "created_at").collect())
            for tables in (source, loaded)
        )
        assert before.items() < after.items()
        assert all(after[row_id] for row_id in after.keys() - before.keys())


def test_load_is_idempotent(spark, loaded, out_dir):
    outcomes_df = jobs.load_catalog(spark, loaded.location, out_dir)
    assert outcomes_df.filter("outcome = 'inserted'").count() == 0
    assert snapshot_tables(Warehouse(spark, out_dir)) == snapshot_tables(loaded)


def test_strict_load_commits_nothing_on_invalid_file(spark, awkward_dir, out_dir):
    with pytest.raises(ValueError, match="cannot be loaded"):
        jobs.load_catalog(spark, awkward_dir, out_dir, strict=True)
    assert Warehouse(spark, out_dir).committed == []


def test_ids_are_deterministic_after_shuffle_output_loss(scattered, awkward_dir):
    """Simulate executor loss by unregistering all map output, staying within Spark's four attempts per stage."""
    spark_env = scattered._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.assign_coin_ids, scattered, awkward_dir)
        for _ in range(3):
            time.sleep(0.3)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(jobs.assign_coin_ids, awkward_dir, future.result())


def test_audit_stage_matches_full_load(spark, awkward_dir, loaded, out_dir):
    new_rows = jobs.audit_new_coins(spark, awkward_dir, out_dir).collect()
    audit_df = Warehouse(spark, out_dir)["coin_audit"]
    assert_same_rows(
        audit_df.drop("action_time").collect(),
        loaded["coin_audit"].drop("action_time").collect(),
    )
    assert len(new_rows) == audit_df.count() - len(awkward_tables()["coin_audit"]) > 0
    assert all(row.action_time for row in new_rows)


@pytest.mark.parametrize(
    "job", [jobs.upsert_issuers, jobs.upsert_mints, jobs.link_coin_mints]
)
def test_single_stage_matches_full_load(spark, awkward_dir, loaded, out_dir, job):
    job(spark, awkward_dir, out_dir)
    output = Warehouse(spark, out_dir)
    assert output.committed
    for name in output.committed:
        assert_same_rows(
            drop_insert_timestamps(output[name]), drop_insert_timestamps(loaded[name])
        )


@pytest.mark.parametrize(
    "job", [jobs.link_coin_mints, jobs.audit_new_coins, jobs.land_detail_documents]
)
def test_partial_outputs_cannot_overwrite_input(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    with pytest.raises(ValueError, match="in place"):
        job(spark, data_dir, data_dir + "/")
