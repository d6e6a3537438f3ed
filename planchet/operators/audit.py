"""Audit log for inserts. Every job that inserts coins also writes these rows in the same commit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit

from planchet.operators.rows import fill_defaults
from planchet.schemas import COIN_AUDIT

# The action and notes prefix of the audit row for an inserted coin.
INSERT_ACTION = "INSERT"
INSERT_NOTE_PREFIX = "Inserted coin "


def audit_note(title: Column | str) -> Column:
    """Return the audit note for an inserted coin, or null if its title is null."""
    return concat(lit(INSERT_NOTE_PREFIX), title)


def build_insert_audit_rows(
    new_coins: DataFrame, last_id: int, now: datetime
) -> DataFrame:
    """Build one ``coin_audit`` row per new coin from its ``api_id``, insert-time ``title`` and ``arrival_no``."""
    audit_df = new_coins.select(
        (col("arrival_no") + last_id).alias("id"),
        col("api_id").alias("coin_api_id"),
        lit(INSERT_ACTION).alias("action"),
        audit_note("title").alias("notes"),
    )
    return fill_defaults(audit_df, COIN_AUDIT, now).select(COIN_AUDIT.columns)


def with_audit_count(df: DataFrame, audit_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the number of ``audit_df`` rows that reference each row's ``api_id``."""
    counts = audit_df.groupBy(col("coin_api_id").alias("api_id")).agg(
        count("*").alias(output_col)
    )
    return df.join(counts, "api_id", "left").fillna({output_col: 0})
