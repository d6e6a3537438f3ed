"""Skew-tolerant joins and per-group limits, for data where one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

NUM_SALT_BUCKETS = 1024

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key.

    Spark broadcasts the table if it is under ``spark.sql.autoBroadcastJoinThreshold``. Above that, adaptive execution
    splits a hot key over many tasks, but only if both sides come directly from a shuffle, and an aggregate that is
    already partitioned by the key would not be shuffled. The ``coalesce`` merges no partitions; it only forces Spark
    to plan that shuffle.
    """
    return rows.join(table.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)


def flag_matches(
    rows: DataFrame, other_df: DataFrame, on: list[str], output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``: whether ``other_df`` has any row that matches on the ``on`` columns."""
    distinct_keys_df = other_df.select(*on).distinct().withColumn(output_col, lit(True))
    return lookup(rows, distinct_keys_df, on).withColumn(
        output_col, col(output_col).isNotNull()
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return each group's rows ranked up to ``limit`` by ascending ``order_by``, with ``rank``. Ties share a rank.

    No task processes a whole group. Spark itself applies a small limit before the shuffle; a larger one is first
    applied to each of the group's :data:`NUM_SALT_BUCKETS` salt buckets. This is safe because a row ranked beyond the
    limit in its bucket is also beyond it in the group.
    """

    def filter_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(col("rank") <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = filter_top_n(
            rows, *group_cols, pmod(xxhash64(*order_by), lit(NUM_SALT_BUCKETS))
        )
    return filter_top_n(rows, *group_cols)
