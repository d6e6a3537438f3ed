"""Executor-side file I/O on shared storage, for use in tasks, where Spark's readers and writers are unavailable."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle

# Serialize this module with the task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_folder(location: str) -> list[FileInfo]:
    """List a directory non-recursively, including the empty and hidden entries that Spark's listing skips."""
    fs, path = _resolve(location)
    return fs.get_file_info(FileSelector(path))


def open_file(location: str) -> pa.NativeFile:
    """Open a file as a seekable stream of raw bytes, without decompression."""
    fs, path = _resolve(location)
    return fs.open_input_file(path)


def read_file(location: str, offset: int = 0, size: int | None = None) -> bytes:
    """Read ``size`` bytes starting at ``offset``, or to the end of the file if ``size`` is None."""
    with open_file(location) as stream:
        stream.seek(offset)
        return stream.read(size)


def read_files(location: str, paths: Iterable[str]) -> Iterator[bytes]:
    """Yield the bytes of each file under a directory, given its relative path.

    The file system is initialized only once, because that costs more than reading a small file.
    """
    fs, root = _resolve(location)
    for path in paths:
        with fs.open_input_file(f"{root}/{path}") as stream:
            yield stream.read()


def create_file(location: str) -> pa.NativeFile:
    """Open an output stream for a new file, creating its parent directory if needed."""
    fs, path = _resolve(location)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def write_files(location: str, files: Iterable[tuple[str, bytes]]) -> None:
    """Write ``(path, content)`` pairs as new files under a directory, creating each parent directory only once."""
    (fs, root), created_dirs = _resolve(location), set()
    for path, content in files:
        target_path = f"{root}/{path}"
        if (parent_dir := target_path.rpartition("/")[0]) not in created_dirs:
            fs.create_dir(parent_dir)
            created_dirs.add(parent_dir)
        with fs.open_output_stream(target_path, compression=None) as stream:
            stream.write(content)


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to an Arrow file system and path.

    Hadoop locations have a scheme but are not percent-encoded, while Arrow requires a valid URI or a plain path.
    """
    uri = quote(location, safe="/:@").replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(location if location.startswith("/") else uri)
