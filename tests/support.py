"""Test helpers for writing small input tables and comparing results with reference SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from planchet.crosscheck import load_crosscheck_sql
from planchet.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,6)": pa.decimal128(14, 6),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(8,2)": pa.decimal128(8, 2),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path, table_name, rows):
    """Write dicts to a single Parquet file using the table's declared schema. Omitted columns are null."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[table_name].fields]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, **rows):
    """Write all declared tables to a directory and return its path. Tables are empty unless rows are given."""
    for table_name in TABLES:
        write_rows(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            rows.get(table_name, []),
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order. Only floats are compared with a tolerance."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(job, data_dir, result_df):
    expected = run_sql(data_dir, load_crosscheck_sql(job))
    assert result_df.columns == expected.column_names
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )


def snapshot_tables(warehouse, *table_names):
    """Return sorted rows by table name for equality checks. Defaults to all committed tables."""
    return {
        name: sorted(warehouse[name].collect(), key=repr)
        for name in table_names or warehouse.committed
    }


def assert_same_catalog(*catalogs):
    """Assert that two catalogs match in everything a load writes, ignoring surrogate keys and timestamps."""

    def iter_comparable_views(catalog):
        coins_df = catalog["coins"]
        mints_df = catalog["mints"].selectExpr("id AS mint_id", "api_mint_id", "name")
        issuer_codes_df = catalog["issuers"].selectExpr("id AS issuer_id", "api_code")
        yield coins_df.join(issuer_codes_df, "issuer_id", "left").drop(
            "id", "issuer_id", "created_at"
        )
        yield catalog["issuers"].select("api_code", "name", "wikidata_id")
        yield mints_df.drop("mint_id")
        coin_mints_df = catalog["coin_mints"].join(
            coins_df.selectExpr("id AS coin_id", "api_id"), "coin_id", "left"
        )
        yield coin_mints_df.join(mints_df, "mint_id", "left").drop("coin_id", "mint_id")
        yield catalog["coin_audit"].select("coin_api_id", "action", "notes")
        yield catalog["quarantined_files"]

    for left_df, right_df in zip(*map(iter_comparable_views, catalogs)):
        assert_same_rows(left_df.collect(), right_df.collect())


def drop_insert_timestamps(df):
    """Collect a table's rows without their insert timestamp columns."""
    return df.drop("created_at", "action_time").collect()


def get_executed_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
