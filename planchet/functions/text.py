"""Column expressions for comparing codes and names and for handling comma-separated tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    collate,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_substr,
    split,
    trim,
)

# Default Unicode ordering, case- and accent-insensitive. Whitespace and punctuation are significant.
CI_AI_COLLATION = "UNICODE_CI_AI"

# The collation reserves U+FFFF to sort after every character, for use as the upper bound of a prefix range.
_MAX_SORT_CHAR = chr(0xFFFF)


def collate_ci_ai(text: Column | str) -> Column:
    """Make comparisons, joins, grouping and sorting case- and accent-insensitive. Tables store the text uncollated."""
    return collate(text, CI_AI_COLLATION)


def starts_with_ci_ai(text: Column | str, prefix: str) -> Column:
    """Return whether the text starts with ``prefix``, ignoring case and accents.

    A range comparison stops at the first differing character, whereas a collated ``startswith`` scans the whole text.
    """
    return (collate_ci_ai(text) >= prefix) & (
        collate_ci_ai(text) < prefix + _MAX_SORT_CHAR
    )


def is_non_empty(text: Column | str) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return coalesce(text, lit("")) != ""


def join_tags(tags: Column | str) -> Column:
    """Join a tag array with commas for storage, preserving order and duplicates. Return ``''`` if there are no tags."""
    return concat_ws(",", tags)


def append_tag(tags: Column | str, tag: str) -> Column:
    """Append a tag to a comma-separated list, even if it is already present."""
    return concat_ws(",", nullif(tags, lit("")), lit(tag))


def tag_set(tags: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags, dropping empty ones."""
    return array_remove(array_distinct(split(trim(lower(tags)), " *, *")), "")


def metal_of(composition: Column | str) -> Column:
    """Extract the first metal in a composition: its first run of ASCII letters, lowercased, or null if it has none."""
    return lower(regexp_substr(composition, lit("[A-Za-z]+")))
