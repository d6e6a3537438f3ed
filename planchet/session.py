"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These affect correctness, so every job enforces them on the session it receives.
REQUIRED_SETTINGS = {
    # JSON may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These affect query plans. Every job applies them unless the caller has already set them.
TUNING_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when the smaller side fits in a task, to avoid sorting the other side's wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Always use bucketed scans, so that a bucketed table can be rewritten without a shuffle.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Rows sent to Python are mostly long strings, and both the JVM and Python hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3840k",
    # A crawl's fetch list holds up to 1,800 ids; limits below this threshold are applied before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    # Streaming state retains every key seen, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    **TUNING_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load overflows the default codegen cache, so a stream would recompile its classes for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs in a single JVM, so size shuffle partitions to the CPU count and tune the JVM for throughput.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
}


def is_local(master: str | None) -> bool:
    """Return whether the master URL selects local mode (a single JVM)."""
    return (master or "").partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the defaults, overridden by ``settings``. If ``master`` is omitted, ``spark-submit`` sets it."""
    defaults = (
        DEFAULT_SETTINGS | LOCAL_SETTINGS if is_local(master) else DEFAULT_SETTINGS
    )
    builder = SparkSession.builder.appName("planchet").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset tuning settings to an existing session, and return it."""
    missing_settings = {
        key: value
        for key, value in TUNING_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_settings | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that a small action does not leave the cluster idle.

    Returns results in input order. All actions finish before any exception is raised. They inherit the caller's job
    group, so canceling the group cancels them too.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
