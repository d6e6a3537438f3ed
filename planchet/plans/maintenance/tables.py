"""Catalog-wide table maintenance: creation, schema migration and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from planchet.functions.dates import partial_year
from planchet.functions.json import parse_variant, string_at
from planchet.functions.sharing import with_pushdown_barrier
from planchet.operators.rows import count_table_rows, union_all
from planchet.schemas import CATALOG_TABLES, COINS, Field, Table
from planchet.sources.landing import repartition_if_small
from planchet.sources.warehouse import AddColumn, Replace, Warehouse


def create_catalog_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the six catalog tables from the source data and return a column profile of the written tables.

    Rows are written unchanged, even if they violate a constraint. Each column's row count, null count and maximum
    string length can be reconciled against the source to verify that no data was lost.
    """
    source = Warehouse(spark, data_dir)
    catalog = Warehouse.output(spark, out_dir)
    catalog.commit(
        {
            name: Replace(source[name], buckets=source.buckets(name))
            for name in CATALOG_TABLES
        }
    )
    return union_all(
        _profile_columns(table, catalog[name]) for name, table in CATALOG_TABLES.items()
    )


def _profile_columns(table: Table, df: DataFrame) -> DataFrame:
    def build_metrics_sql(position: int, field: Field) -> str:
        max_length = (
            f"max(length({field.name}))"
            if field.type == "string"
            else "CAST(NULL AS int)"
        )
        return f"'{field.name}', {position}, count(*), count_if({field.name} IS NULL), {max_length}"

    metrics = ", ".join(
        build_metrics_sql(position, field)
        for position, field in enumerate(table.fields, 1)
    )
    profile = f"stack({len(table.fields)}, {metrics}) AS (column_name, column_no, row_count, null_count, max_length)"
    return df.selectExpr(profile).select(lit(table.name).alias("table_name"), "*")


def migrate_coins(catalog: Warehouse) -> None:
    """Add missing schema columns to the coins table at their declared positions, without rewriting data."""
    existing_columns = catalog["coins"].columns
    for previous, field in zip(COINS.fields, COINS.fields[1:]):
        if field.name not in existing_columns:
            catalog.commit(
                {"coins": AddColumn(field.name, field.type, after=previous.name)}
            )


def migrate_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the coins table to the current schema and return its column profile.

    An in-place migration writes only a manifest. New columns are null for existing rows, and a rerun is a no-op.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    migrate_coins(catalog)
    return _profile_columns(COINS, catalog["coins"])


def backfill_demonetization_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill null demonetization years from the raw JSON and return the updated coins.

    The column was added after many coins had been loaded. Existing values are never overwritten, and a date without
    digits yields null, so a rerun returns no rows.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    raw_date = string_at(
        parse_variant(col("raw_json")), "$.demonetization.demonetization_date"
    )
    coins = (
        repartition_if_small(catalog["coins"], "id")
        .withColumn(
            "raw_date",
            with_pushdown_barrier(when(col("demonetization_year").isNull(), raw_date)),
        )
        .withColumn(
            "demonetization_year",
            coalesce("demonetization_year", partial_year("raw_date")),
        )
    )
    catalog.commit({"coins": Replace(coins.drop("raw_date"))})
    return coins.select("id", "api_id", "raw_date", "demonetization_year").dropna()


def compact_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compact the catalog for efficient updates and return each table's row count.

    Coins are bucketed by ``api_id`` into ``buckets`` files, so later loads, imports and edits do not shuffle them. Run
    this once on a newly delivered catalog before updating it in place, and again with more buckets as it grows. The
    other tables are rebalanced into evenly sized files.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    rebalanced = {
        name: Replace(catalog[name].hint("rebalance")) for name in CATALOG_TABLES
    }
    catalog.commit(
        rebalanced
        | {
            "coins": Replace(
                catalog["coins"], buckets=buckets or catalog.buckets("coins")
            )
        }
    )
    return count_table_rows(
        {name: catalog[name] for name in CATALOG_TABLES}, "table_name"
    )
