"""Helpers for evaluating an expensive expression, such as JSON parsing, only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, so downstream operators reuse its result.

    Spark pushes a filter through a plain projection by inlining the expression at every reference. It does not push
    the filter through a generator.
    """
    return explode(array(value))
