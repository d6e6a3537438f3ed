"""Field profiling for JSON objects of unknown schema and nesting depth.

Spark expressions cannot recurse, and exploding level by level would shuffle a row for every value. Instead, each Arrow
batch is traversed in Python and pre-aggregated to its few distinct fields before Spark sums the counts.
"""

from __future__ import annotations

import copy
import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per ``field_path`` and ``json_type`` in a column's JSON objects, ignoring all other values.

    A path joins keys with ``.`` and marks array elements with ``[]``. ``value_count`` is the number of values, and
    ``document_count`` is the number of rows with at least one.
    """
    counts_df = df.select(json_col).mapInArrow(
        _count_fields, "field_path string, json_type string, values long, rows long"
    )
    return counts_df.groupBy("field_path", "json_type").agg(
        F.sum("values").alias("value_count"), F.sum("rows").alias("document_count")
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    for batch in batches:
        value_counts, document_counts = Counter(), Counter()
        for text in batch.column(0).drop_null().to_pylist():
            try:
                document = _decode_json(decoder, text)
            except ValueError:
                continue
            if isinstance(document, dict):
                fields = _collect_fields(document)
                value_counts.update(fields)
                document_counts.update(set(fields))
        if value_counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "field_path": _escape_surrogates(path),
                        "json_type": _JSON_TYPES[value_type],
                        "values": count,
                        "rows": document_counts[path, value_type],
                    }
                    for (path, value_type), count in value_counts.items()
                ]
            )


def _decode_json(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON, falling back to the pure-Python scanner for deeply nested documents.

    The C scanner has a fixed maximum depth, while the Python one is bounded only by the recursion limit.
    """
    try:
        return decoder.decode(text)
    except RecursionError:
        fallback_decoder = copy.copy(decoder)
        original_limit = sys.getrecursionlimit()
    fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)
    sys.setrecursionlimit(original_limit + 2 * len(text))
    try:
        return fallback_decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _collect_fields(document: dict) -> list[tuple[str, type]]:
    """Return the path and type of every value below the root, breadth-first. The list is extended during iteration."""
    fields = list(document.items())
    for path, value in fields:
        if type(value) is dict:
            fields += [(f"{path}.{key}", child) for key, child in value.items()]
        elif type(value) is list:
            fields += [(f"{path}[]", child) for child in value]
    return [(path, type(value)) for path, value in fields]


def _escape_surrogates(path: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return path.encode(errors="replace").decode()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
