"""Read and write bucketed Parquet directories, so that joins on the bucket column avoid a shuffle.

Spark stores bucketing metadata only in its catalog, so each call temporarily registers the directory as an external
table. Dropping that table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planchet.sources.parquet import WRITE_OPTIONS


def write_buckets(
    df: DataFrame, location: str, bucket_column: str, num_buckets: int
) -> None:
    """Write to a new directory. Each task writes one file per bucket it holds, so repartition by bucket first."""
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=location, **WRITE_OPTIONS
        )


def read_buckets(
    spark: SparkSession,
    location: str,
    schema: StructType,
    bucket_column: str,
    num_buckets: int,
) -> DataFrame:
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        table_clauses = f"CLUSTERED BY ({bucket_column}) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {table_clauses}"
        )
        # Drop the table qualifier from the columns; otherwise a later union would not preserve their partitioning.
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"planchet_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
