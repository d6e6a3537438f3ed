"""Set-based inserts and upserts that give the same result as applying the rows one at a time in a given order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StringType

from planchet.functions.text import collate_ci_ai
from planchet.operators.ordering import with_row_number
from planchet.operators.rows import default_value, fill_defaults, union_all
from planchet.operators.skew import lookup
from planchet.schemas import Table


def normalize_key(df: DataFrame, column: str) -> Column:
    """Normalize a key column for comparison: string keys are case- and accent-insensitive."""
    return collate_ci_ai(column) if _is_string_column(df, column) else col(column)


def resolve_ids(
    df: DataFrame, column: str, stored_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the lowest ``id`` in ``stored_df`` whose ``key`` matches the row's ``column``, or null."""
    ids_df = stored_df.groupBy(normalize_key(stored_df, key).alias("_key")).agg(
        F.min("id").alias(output_col)
    )
    if _is_string_column(df, column):
        # Collation keys are expensive to compute, so resolve each distinct spelling once and join on plain strings.
        spellings_df = df.select(col(column).alias("_spelling")).distinct()
        ids_df = spellings_df.join(
            ids_df, collate_ci_ai("_spelling") == col("_key")
        ).select(col("_spelling").alias("_key"), output_col)
    return lookup(df, ids_df, col(column) == col("_key")).drop("_key")


def assign_ids(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, order: str, last_id: int
) -> DataFrame:
    """Return one row per key in ``incoming_df`` with its assigned ``id``. The result is cheap to reuse.

    The structs ``first`` and ``last`` are the key's first and last incoming row by ``order``, and ``stored`` is the
    matching stored row with the lowest id. An unmatched key is flagged as ``inserted``: it gets a 1-based
    ``arrival_no``, ordered by its first row, and the id ``last_id + arrival_no``. A null key never matches, so every
    row with a null key is inserted.
    """
    incoming_row = struct(
        order, *(column for column in incoming_df.columns if column != order)
    )
    null_key_discriminator = when(col(key).isNull(), col(order)).alias("_alone")
    first_last_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    keyed_incoming_df = incoming_df.select(
        key,
        null_key_discriminator,
        incoming_row.alias("first"),
        incoming_row.alias("last"),
    )
    if _is_string_column(incoming_df, key):
        # Collated comparisons are slow, so pre-aggregate to one row per exact spelling.
        keyed_incoming_df = keyed_incoming_df.groupBy(key, "_alone").agg(
            *first_last_aggs
        )

    stored_row = struct(
        "id", *(column for column in stored_df.columns if column != "id")
    )
    keyed_stored_df = stored_df.filter(f"{key} IS NOT NULL").select(
        key, stored_row.alias("stored")
    )
    matches_df = (
        union_all([keyed_incoming_df, keyed_stored_df])
        .groupBy(normalize_key(incoming_df, key), "_alone")
        .agg(*first_last_aggs, F.min("stored").alias("stored"))
        .filter("first IS NOT NULL")
        .selectExpr("first", "last", "stored", "stored IS NULL AS inserted")
    )
    return with_row_number(
        matches_df, [desc("inserted"), col("first")[order]], "number"
    ).selectExpr(
        f"coalesce(stored.id, number + {last_id}) AS id",
        "if(inserted, number, NULL) AS arrival_no",
        *matches_df.columns,
    )


def build_merged_rows(
    table: Table, assigned_df: DataFrame, update: Sequence[str], now: datetime
) -> DataFrame:
    """Add the columns of ``table``, with their post-merge values, to the result of :func:`assign_ids`.

    The ``update`` columns come from a key's last row, even if the value is null. Other columns keep their stored value
    or, for a new key, come from its first row and the table's defaults.
    """
    incoming_cols, stored_cols = (
        assigned_df.schema[struct_col].dataType.names
        for struct_col in ("first", "stored")
    )

    def merge_column(column: str) -> Column:
        if column in update:
            return col("last")[column]
        insert_value = (
            col("first")[column]
            if column in incoming_cols
            else default_value(table[column], now)
        )
        return (
            when(col("inserted"), insert_value).otherwise(col("stored")[column])
            if column in stored_cols
            else insert_value
        )

    return assigned_df.withColumns(
        {column: merge_column(column) for column in table.columns if column != "id"}
    )


def upsert(
    table: Table,
    stored_df: DataFrame,
    incoming_df: DataFrame,
    *,
    key: str,
    order: str,
    update: Sequence[str],
    last_id: int,
    now: datetime,
) -> DataFrame:
    """Return the rows of ``table`` that ``incoming_df`` inserts or matches, as merged by :func:`build_merged_rows`."""
    return build_merged_rows(
        table, assign_ids(stored_df, incoming_df, key, order, last_id), update, now
    )


def build_insert_rows(
    table: Table, df: DataFrame, order: str, last_id: int, now: datetime
) -> DataFrame:
    """Prepare new rows for ``table``: add ids above ``last_id`` by ``order``, a 1-based ``arrival_no`` and defaults."""
    numbered_df = with_row_number(df, [order], "arrival_no")
    return fill_defaults(
        numbered_df.withColumn("id", col("arrival_no") + last_id), table, now
    )


def mark_new_links(links_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Deduplicate ``pairs_df`` on ``coin_id`` and ``mint_id``, and flag the pairs not in ``links_df`` as ``added``."""
    join_keys = ["coin_id", "mint_id"]
    flagged_df = pairs_df.dropDuplicates(join_keys).join(
        links_df.select(*join_keys, lit(False).alias("added")), join_keys, "left"
    )
    # Deduplicate again in case a link is stored twice. The rows are already partitioned by these keys.
    return flagged_df.dropDuplicates(join_keys).fillna(True, "added")


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)
