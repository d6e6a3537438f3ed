"""Web archive (ISO 28500) reader: splits WARC files into records and parses the records into fields."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    instr,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from planchet.llm.batches import MAX_BATCH_BYTES
from planchet.sources.task_files import open_file

_HEADER_TERMINATOR = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_RAW_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "record": pa.binary(), "error": pa.string()}
)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read ``*.warc`` and ``*.warc.gz`` files recursively, one row per record: ``file``, ``record`` and ``error``.

    Files are streamed, so a task holds only a few records in memory at a time. A corrupt file yields its records up to
    the corruption, followed by one row with a null ``record`` and the failure message in ``error``.
    """
    files = spark.read.load(
        location,
        "binaryFile",
        recursiveFileLookup="true",
        pathGlobFilter="*.{warc,warc.gz}",
    )
    return files.select("path").mapInArrow(
        _read_files, "file string, record binary, error string"
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into fields, producing one output row per input row.

    The WARC header provides ``record_id``, ``type``, ``url``, ``date``, ``profile``, ``etag`` and ``is_truncated``. An
    HTTP response block is parsed into ``status``, ``headers`` (``name`` and ``value``, in order) and ``payload``; any
    other block is used whole as the payload. Missing or malformed fields are null, and a block shorter than its
    Content-Length is marked as truncated. Other columns are ignored.
    """

    def extract_header(data: Column) -> Column:
        return substring_index(data.cast("string"), _HEADER_TERMINATOR, 1)

    def get_raw_field(name: str) -> Column:
        return regexp_substr(col("head"), lit(rf"(?i)(?<=\n{name}:)[^\r\n]*"))

    def get_field(name: str) -> Column:
        return btrim(get_raw_field(name), lit(" \t<>"))

    df = raw_df.select("record", extract_header(col("record")).alias("head"))
    df = df.withColumn("size", get_field("Content-Length").try_cast("int"))
    block_size = least("size", length("record"))
    df = df.withColumn(
        "block",
        substr(
            "record", octet_length("head") + len(_HEADER_TERMINATOR) + 1, block_size
        ),
    )
    df = df.withColumn(
        "http", when(startswith("block", lit(b"HTTP/")), extract_header(col("block")))
    )
    payload_start = coalesce(octet_length("http") + len(_HEADER_TERMINATOR), lit(0)) + 1
    return df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        lower(get_field("WARC-Type")).alias("type"),
        make_valid_utf8(get_field("WARC-Target-URI")).alias("url"),
        get_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Etag").alias("etag"),
        (
            get_raw_field("WARC-Truncated").isNotNull()
            | ~length("block").eqNullSafe(col("size"))
        ).alias("is_truncated"),
        regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_http_headers(make_valid_utf8("http")).alias("headers"),
        substr("block", payload_start).alias("payload"),
    )


def _parse_http_headers(header_text: Column) -> Column:
    def parse_line(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    unfolded = regexp_replace(header_text, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_line
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        rows, batch_bytes = [], 0
        with io.BufferedReader(open_file(path), MAX_BATCH_BYTES) as stream:
            try:
                for record in _iter_records(
                    gzip.open(stream)
                    if stream.peek(2).startswith(_GZIP_MAGIC)
                    else stream
                ):
                    rows.append({"file": path, "record": record})
                    batch_bytes += len(record)
                    if batch_bytes >= MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                rows.append({"file": path, "error": str(exc)})
        yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline(MAX_BATCH_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with a WARC version")
        record = bytearray(line)
        while line.strip(b"\r\n"):
            record += (line := stream.readline(MAX_BATCH_BYTES))
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(record)):
            raise ValueError("A record has no Content-Length")
        record_size = len(record) + int(length_match[1])
        while len(record) < record_size:
            if not (
                data := stream.read(min(record_size - len(record), MAX_BATCH_BYTES))
            ):
                raise EOFError("The file ends within a record")
            record += data
        yield bytes(record)
