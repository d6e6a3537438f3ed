"""Tests for the I/O and shuffle cost of a refresh from individual files. All documents are synthetic."""

import re
from planchet.sources import task_files


def test_filesystem_is_resolved_once_per_batch(tmp_path, monkeypatch):
    resolve_calls = []
    original_resolve = task_files._resolve
    monkeypatch.setattr(
        task_files,
        "_resolve",
        lambda location: resolve_calls.append(location) or original_resolve(location),
    )
    location = f"file:{tmp_path}/new landing"
    files = {
        "type_1.json": b"",
        "drop:1/type_2 (%20).json": "é".encode(),
        "drop:1/ü/type_3.json.gz": b"\xff",
    }
    task_files.write_files(location, files.items())
    assert {
        path: (tmp_path / "new landing" / path).read_bytes() for path in files
    } == files
    assert list(task_files.read_files(location, files)) == list(files.values())
    assert resolve_calls == [location, location]
