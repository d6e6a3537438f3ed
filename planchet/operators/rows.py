"""Helpers for conforming DataFrames to a table schema, and for joining, updating and unioning them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when

from planchet.schemas import INSERT_TIME, Field, Table


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a DataFrame with the schema of ``table`` from in-memory rows. Omitted columns are null."""
    return spark.createDataFrame(
        [[row.get(column) for column in table.columns] for row in rows], table.ddl
    )


def create_empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the schema of ``table``."""
    columns = [f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields]
    return spark.range(1).selectExpr(columns).limit(0)


def default_value(field: Field, now: datetime) -> Column:
    """Return the field's default value for a row inserted at ``now``."""
    return lit(now.isoformat() if field.default is INSERT_TIME else field.default).cast(
        field.type
    )


def fill_defaults(rows: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add any missing columns of ``table`` with their default values. Nulls in existing columns are preserved."""
    existing_cols = set(rows.columns)
    missing_fields = [
        field for field in table.fields if field.name not in existing_cols
    ]
    return rows.withColumns(
        {field.name: default_value(field, now) for field in missing_fields}
    )


def add_column(rows: DataFrame, name: str, data_type: str, after: str) -> DataFrame:
    """Insert a new null column directly after the column ``after``."""
    columns = rows.columns
    if name in columns:
        raise ValueError(f"The column {name} exists already")
    insert_index = columns.index(after) + 1
    return rows.select(
        *columns[:insert_index],
        lit(None).cast(data_type).alias(name),
        *columns[insert_index:],
    )


def join_on_bucketed_key(
    rows: DataFrame, other_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Join on all ``key_cols`` but partition only by the first, so that rows bucketed by it are not shuffled."""
    bucket_col, *remaining_cols = key_cols
    renamed_df = other_df.withColumnsRenamed(
        {column: f"_other_{column}" for column in key_cols}
    )
    # Spark would add an equality condition to the partitioning keys, but not an equivalent range condition.
    conditions = [
        f"{bucket_col} = _other_{bucket_col}",
        *(
            f"{column} BETWEEN _other_{column} AND _other_{column}"
            for column in remaining_cols
        ),
    ]
    return rows.join(renamed_df, expr(" AND ".join(conditions)), how).drop(
        *(f"_other_{column}" for column in key_cols)
    )


def upsert_by_key(
    stored_df: DataFrame,
    changed_df: DataFrame,
    key_cols: Sequence[str] = ("id",),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``changed_df`` into ``stored_df``, replacing any rows with the same key.

    ``keys`` optionally provides a cheaper source of the changed keys than ``changed_df`` itself.
    """
    unchanged_df = join_on_bucketed_key(
        stored_df,
        (changed_df if keys is None else keys).select(*key_cols),
        key_cols,
        "left_anti",
    )
    return unchanged_df.union(
        changed_df.selectExpr([f"`{column}`" for column in stored_df.columns])
    )


def update_where(rows: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Update columns in the rows where ``condition`` is true. All values are evaluated against the original row."""
    schema = rows.schema
    return rows.withColumns(
        {
            column: when(condition, value.cast(schema[column].dataType)).otherwise(
                col(column)
            )
            for column, value in values.items()
        }
    )


def update_from(
    rows: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    values: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Update the rows that match ``source_df``, which must have one row per key. ``values`` may use its columns."""
    joined_df = join_on_bucketed_key(
        rows, source_df.withColumn("_matched", lit(True)), key_cols, how
    )
    return update_where(joined_df, col("_matched"), **values).selectExpr(rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_key(table: Table) -> Column:
    """Return a row's key as a string, for cross-table reports. The parts of a composite key are joined by ``:``."""
    return concat_ws(":", *table.key).alias("row_key")


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, including empty ones, with its name in ``name_col`` and its ``row_count``."""
    return union_all(
        rows.agg(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, rows in tables.items()
    )
