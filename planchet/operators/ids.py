"""High-water marks for surrogate ids, so that an id is never reused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from planchet.operators.rows import union_all
from planchet.schemas import get_referencing_foreign_keys
from planchet.sources.warehouse import Changes, Replace, Warehouse

RETIRED_IDS_TABLE = "retired_ids"


def get_id_high_water_mark(catalog: Warehouse, table: str) -> int:
    """Return the table's highest id that is stored, was deleted, or is referenced by a foreign key; 0 if there is none.

    Including foreign keys prevents a dangling reference from accidentally matching a new row.
    """
    used_id_dfs = [catalog[table].select("id")]
    for child, field in get_referencing_foreign_keys(table):
        if child.name in catalog:
            used_id_dfs.append(catalog[child.name].select(col(field.name).alias("id")))
    if RETIRED_IDS_TABLE in catalog:
        used_id_dfs.append(
            catalog[RETIRED_IDS_TABLE].filter(col("table_name") == table).select("id")
        )
    return union_all(used_id_dfs).agg(F.max("id")).first()[0] or 0


def record_id_high_water_marks(catalog: Warehouse, *tables: str) -> Changes:
    """Return the change that records these tables' id high-water marks, to be committed together with a delete."""
    id_dfs = [
        catalog[table].select(lit(table).alias("table_name"), "id") for table in tables
    ]
    id_dfs += [catalog[RETIRED_IDS_TABLE]] if RETIRED_IDS_TABLE in catalog else []
    return {
        RETIRED_IDS_TABLE: Replace(
            union_all(id_dfs).groupBy("table_name").agg(F.max("id").alias("id"))
        )
    }


def with_stored_id(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``stored_id``: the row's ``id`` if it is in ``existing_df``, or null for a new row."""
    return df.join(existing_df.selectExpr("id", "id AS stored_id"), "id", "left")
