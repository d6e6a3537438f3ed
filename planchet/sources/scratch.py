"""Materialize intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from planchet.session import is_local
from planchet.sources.folders import HadoopFolder
from planchet.sources.parquet import WRITE_OPTIONS

# Stored as a Spark local property so that threads started by a job inherit it.
_SCRATCH_DIR_KEY = "planchet.scratch"


def new_scratch_path(spark: SparkSession) -> str:
    """A new location under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out. It then uses the folder that the environment variable
    ``PLANCHET_SCRATCH_DIR`` names, or else its ``spark.sql.warehouse.dir``.
    """
    return f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if current_dir := sc.getLocalProperty(_SCRATCH_DIR_KEY):
        return current_dir
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = os.environ.get("PLANCHET_SCRATCH_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{base_dir.rstrip('/')}/planchet-{sc.applicationId}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit. They must not be read afterwards."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    with HadoopFolder(
        spark, _get_scratch_root(spark)
    ).temporary_subfolder() as location:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, location)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Eagerly write a DataFrame to Parquet, by default in a new scratch directory, and read it back.

    This truncates the lineage. Downstream steps benefit from column pruning, and the planner sees the actual size.
    """
    spark = df.sparkSession
    location = location or new_scratch_path(spark)
    df.write.options(**WRITE_OPTIONS).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_count(
    df: DataFrame, count_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and compute ``count_expr``, by default the row count, in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            (count("*") if count_expr is None else count_expr).alias("total"),
        )
    )
    return materialized_df, observation.get.get("total") or 0
