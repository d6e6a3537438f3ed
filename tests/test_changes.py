"""Tests for table state after imports, transactions, updates, deletes and a full refresh."""

import pytest

from planchet import jobs
from planchet.schemas import CATALOG_TABLES, COINS
from planchet.sources.warehouse import Replace, Warehouse
from tests.support import assert_same_rows, snapshot_tables


def find_foreign_key_violations(spark, data_dir):
    return set(
        jobs.check_constraints(spark, data_dir).filter("rule = 'dangling'").collect()
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.backfill_demonetization_year, ["demonetization_year"]),
    ],
)
def test_update_writes_exactly_the_reported_changes(
    spark, awkward_dir, out_dir, job, columns
):
    expected = {
        row.id: row.asDict() for row in Warehouse(spark, awkward_dir)["coins"].collect()
    }
    for row in job(spark, awkward_dir, out_dir).collect():
        expected[row.id].update({column: row[column] for column in columns})
    coins_df = Warehouse(spark, out_dir)["coins"]
    assert coins_df.dtypes == [(field.name, field.type) for field in COINS.fields]
    assert_same_rows(coins_df.collect(), (row.values() for row in expected.values()))


@pytest.mark.parametrize("job", [jobs.create_catalog_tables, jobs.compact_catalog])
def test_table_rewrite_preserves_rows(spark, awkward_dir, out_dir, job):
    job(spark, awkward_dir, out_dir)
    job(spark, awkward_dir, out_dir)
    assert snapshot_tables(Warehouse(spark, out_dir)) == snapshot_tables(
        Warehouse(spark, awkward_dir), *CATALOG_TABLES
    )


def test_coins_schema_migration_is_idempotent(spark, awkward_dir, out_dir):
    legacy_df = Warehouse(spark, awkward_dir)["coins"].drop("demonetization_year")
    Warehouse(spark, out_dir).commit({"coins": Replace(legacy_df)})
    jobs.migrate_catalog(spark, out_dir, out_dir)
    jobs.migrate_catalog(spark, out_dir, out_dir)
    catalog = Warehouse(spark, out_dir)
    assert (catalog["coins"].columns, catalog.version) == (COINS.columns, 2)
    assert_same_rows(
        catalog["coins"]
        .filter("demonetization_year IS NULL")
        .select(legacy_df.columns)
        .collect(),
        legacy_df.collect(),
    )
