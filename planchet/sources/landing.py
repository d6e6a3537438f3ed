"""Readers for the crawler's landing zone: raw ``type_<id>.json`` files and recorded API calls."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
    substr,
    substring_index,
    try_validate_utf8,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from planchet.functions.numbers import digits_id
from planchet.operators.rows import union_all
from planchet.session import prepare
from planchet.sources.folders import HadoopFolder
from planchet.sources.scratch import materialize_with_count
from planchet.sources.task_files import list_folder, read_files
from planchet.sources.warehouse import Warehouse, estimated_bytes

# Type files are named <FILE_PREFIX><type id><FILE_SUFFIX>.
FILE_PREFIX = "type_"
FILE_SUFFIX = ".json"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "landed_at": pa.timestamp("us"),
        "size": pa.int64(),
        "kind": pa.string(),
    }
)
_MIN_SPLIT_BYTES = 4 << 20
_RAW_BYTES_PER_TASK = 32 << 20


def type_file_name(api_id: Column) -> Column:
    """Build the file name for a type's document."""
    return concat(lit(FILE_PREFIX), api_id.cast("string"), lit(FILE_SUFFIX))


def is_type_file(path: Column | str) -> Column:
    file_name = substring_index(path, "/", -1)
    return file_name.startswith(FILE_PREFIX) & file_name.endswith(FILE_SUFFIX)


def landed_id(path: Column | str) -> Column:
    """Extract the id from a type file's name, ignoring its content. Null for other files and names without an id."""
    stem = substring_index(substring_index(path, "/", -1), ".", 1)
    return when(is_type_file(path), digits_id(substr(stem, lit(len(FILE_PREFIX) + 1))))


def get_landed_ids(files_df: DataFrame) -> DataFrame:
    """Return ``api_id``, ``file_count`` and ``last_path`` for each landed id, without reading file content."""
    ids_df = files_df.select(landed_id("path").alias("api_id"), "path").filter(
        "api_id IS NOT NULL"
    )
    return ids_df.groupBy("api_id").agg(
        count("*").alias("file_count"), F.max("path").alias("last_path")
    )


def read_raw_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the type files in a directory as rows of relative ``path``, ``landed_at`` and ``content``.

    Directories are listed breadth-first on the executors, and files are read only if ``content`` is used. Content that
    is not valid UTF-8 is null.
    """
    root = HadoopFolder(spark, location).location
    num_cores = prepare(spark).sparkContext.defaultParallelism

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (
            directory for batch in batches for directory in batch["folder"].to_pylist()
        ):
            entries = [
                dict(
                    path=directory + entry.base_name,
                    landed_at=entry.mtime,
                    size=entry.size,
                    kind=entry.type.name,
                )
                for entry in list_folder(f"{root}/{directory}")
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    def read_contents(paths: pa.Array) -> pa.Array:
        return pa.array(list(read_files(root, paths.to_pylist())), pa.binary())

    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
    num_pending_dirs = 1
    file_dfs = []
    while num_pending_dirs:
        listing_df = dirs_df.mapInArrow(
            list_directories,
            "path string, landed_at timestamp_ntz, size bigint, kind string",
        )
        listing_df, num_pending_dirs = materialize_with_count(
            listing_df, expr("count_if(kind = 'Directory')")
        )
        dirs_df = listing_df.filter("kind = 'Directory'").selectExpr(
            "path || '/' AS folder"
        )
        dirs_df = dirs_df.repartition(
            max(1, min(num_cores, num_pending_dirs)), "folder"
        )
        file_dfs.append(
            listing_df.filter((col("kind") == "File") & is_type_file("path"))
        )

    files_df = union_all(file_dfs)
    # Tasks are evenly sized, so use a multiple of the core count to avoid idle cores in the last wave.
    tasks_per_core = (files_df.agg(F.sum("size")).first()[0] or 0) // (
        num_cores * _RAW_BYTES_PER_TASK
    ) + 1
    content = _decode_utf8(arrow_udf(read_contents, "binary")("path"))
    return files_df.repartition(tasks_per_core * num_cores, "path").select(
        "path", "landed_at", content.alias("content")
    )


def stream_raw_files(reader: DataStreamReader, folder: HadoopFolder) -> DataFrame:
    """Streaming version of :func:`read_raw_files`. Spark skips empty files and directories named ``_*`` or ``.*``."""
    pattern = f"{FILE_PREFIX}*{FILE_SUFFIX}"
    files_df = reader.load(
        folder.location,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup="true",
        pathGlobFilter=pattern,
    )
    return files_df.select(
        substr("path", lit(len(folder / "") + 1)).alias("path"),
        expr(
            "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS landed_at"
        ),
        _decode_utf8(col("content")).alias("content"),
    )


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``type_files`` table at a location, falling back to the raw files if there is no such table."""
    warehouse = Warehouse(spark, location)
    return (
        warehouse["type_files"]
        if "type_files" in warehouse
        else read_raw_files(spark, location)
    )


def read_landing_for_parsing(spark: SparkSession, location: str) -> DataFrame:
    """Like :func:`read_landing`, but partitioned for parallel parsing.

    Raw files are repartitioned by path before they are read, so each is parsed in the task that reads it.
    """
    warehouse = Warehouse(spark, location)
    return (
        repartition_if_small(warehouse["type_files"], "path")
        if "type_files" in warehouse
        else read_raw_files(spark, location)
    )


def read_api_calls(spark: SparkSession, location: str) -> DataFrame:
    """Read the recorded API calls, partitioned for parallel parsing of their response bodies."""
    return repartition_if_small(
        Warehouse(spark, location)["api_calls"], "run_id", "call_seq"
    )


def repartition_if_small(
    df: DataFrame, *partition_cols: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores if the input splits would use at most half of them; otherwise return ``df`` as is.

    JSON compresses so well that even Spark's smallest Parquet split takes seconds to parse. A stream has no size
    statistics, so its size is estimated from ``scan``, a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimated_bytes(df if scan is None else scan)
        <= num_cores // 2 * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores, *partition_cols) if is_small else df


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))
