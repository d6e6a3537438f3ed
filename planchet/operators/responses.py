"""Parsers for recorded API responses. They need no shuffle, so they also run on streams; duplicate calls are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    substring_index,
    to_json,
    transform,
    when,
)

from planchet.functions.json import (
    array_at,
    variant_at,
    parse_variant,
    string_at,
    to_json_if_truthy,
)
from planchet.functions.numbers import digits_id
from planchet.functions.sharing import bind_once, with_pushdown_barrier

# Call kinds whose ids are added to a crawl's id pool. Probe calls are read only for their result count.
LISTING_KINDS = ("page", "fallback")

# JSON keys that may hold a listing's items and an item's id, in order of precedence.
ITEM_KEYS = ("types", "data", "results", "items")
ID_KEYS = ("id", "type_id", "typeId")

_NON_EMPTY_CONTAINER_PATTERN = r"\A\s*[\[{]\s*[^\s\]}]"


def parse_response() -> Column:
    """Parse the body of a successful call (status 200 with a valid, non-empty object or array); otherwise null."""
    body = col("body")
    return when(
        (col("status") == 200) & body.rlike(_NON_EMPTY_CONTAINER_PATTERN),
        parse_variant(body),
    )


def filter_successful_calls(calls_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the successful calls of the given kinds, with their parsed body as ``response``."""
    ok_calls_df = calls_df.filter(col("kind").isin(*kinds) & (col("status") == 200))
    return ok_calls_df.withColumn(
        "response", with_pushdown_barrier(parse_response())
    ).filter("response IS NOT NULL")


def extract_items(listing: Column | str) -> Column:
    """Return a listing's items: the body itself if it is an array, else the first array under :data:`ITEM_KEYS`."""
    return coalesce(
        array_at(listing, "$"), *(array_at(listing, f"$.{key}") for key in ITEM_KEYS)
    )


def item_id(item: Column) -> Column:
    """Extract an item's id from the first of :data:`ID_KEYS` that has a truthy value.

    A number is truncated to an integer, and a string of digits is parsed as one. Any other value yields null, without
    falling back to later keys.
    """

    def parse_integer(json_text: Column) -> Column:
        digits = nullif(regexp_extract(json_text, r'\A"([+-]?[0-9]+)"\z', 1), lit(""))
        return (
            when(json_text.startswith('"'), digits.try_cast("bigint"))
            .when(
                json_text.contains("E"),
                json_text.try_cast("decimal(38,19)").try_cast("bigint"),
            )
            .otherwise(substring_index(json_text, ".", 1).try_cast("bigint"))
        )

    return bind_once(
        coalesce(*(to_json_if_truthy(variant_at(item, f"$.{key}")) for key in ID_KEYS)),
        parse_integer,
    )


def extract_ids(listing: Column | str) -> Column:
    """Return a listing's non-zero item ids, preserving order and duplicates; an empty array if there are none."""
    ids = F.filter(
        transform(extract_items(listing), item_id), lambda api_id: api_id != 0
    )
    return coalesce(ids, array().cast("array<bigint>"))


def parse_listings(calls_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the successful calls of the given kinds, with the body replaced by an ``ids`` array."""
    return (
        filter_successful_calls(calls_df, *kinds)
        .withColumn("ids", with_pushdown_barrier(extract_ids("response")))
        .drop("body", "response")
    )


def explode_listings(calls_df: DataFrame, *kinds: str) -> DataFrame:
    """Explode the result of :func:`parse_listings` to one row per listed id, as ``api_id``."""
    return (
        parse_listings(calls_df, *kinds)
        .withColumn("api_id", explode("ids"))
        .drop("ids")
    )


def parse_listings_and_fetches(calls_df: DataFrame) -> DataFrame:
    """Return successful listing calls with their ``ids``, and successful detail calls with their ``fetched_id``."""
    is_detail = col("kind") == "detail"
    return filter_successful_calls(calls_df, *LISTING_KINDS, "detail").select(
        "run_id",
        "call_seq",
        "called_at",
        "strategy",
        when(~is_detail, extract_ids("response")).alias("ids"),
        when(is_detail, digits_id(col("value"))).alias("fetched_id"),
    )


def extract_result_count(listing: Column | str) -> Column:
    """Return a search's result count: the length of a top-level array, else a digits-only ``count``, quoted or not."""
    digits = regexp_extract(
        to_json(variant_at(listing, "$.count")), r'\A"?([0-9]+)"?\z', 1
    )
    return coalesce(
        array_size(array_at(listing, "$")), nullif(digits, lit("")).try_cast("bigint")
    )


def issuer_codes(calls_df: DataFrame) -> DataFrame:
    """Return the non-empty codes in issuer listings: ``run_id``, ``call_seq``, ``item_no`` (1-based) and ``code``."""
    issuer_items = coalesce(
        array_at("response", "$"), array_at("response", "$.issuers")
    )
    return (
        filter_successful_calls(calls_df, "issuers")
        .select(
            "run_id",
            "call_seq",
            posexplode(transform(issuer_items, lambda item: string_at(item, "$.code"))),
        )
        .selectExpr("run_id", "call_seq", "pos + 1 AS item_no", "col AS code")
        .filter("code != ''")
    )
