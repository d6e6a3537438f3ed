"""Run an operator as a series of materialized steps without accumulating shuffle files."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from planchet.session import overridden, prepare


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than on garbage collection.

    Intended for steps that materialize their output, since their shuffle files are never read again.
    """
    return overridden(
        prepare(spark),
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    )
