"""Resolve not-modified revisit records in a web archive to their original content.

When a server answers a conditional request with 304, the crawler stores only the response headers. The content comes
from the latest earlier full response for the same URL, provided that their validators match. The original headers are
then updated following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join runs on range-partitioned records without their payloads, so that a URL with many captures is spread
across tasks instead of causing skew. Payloads are joined back in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from planchet.functions.sharing import with_pushdown_barrier
from planchet.operators.ordering import (
    BLOCK_ROWS,
    with_row_number,
    with_running_aggregates,
)
from planchet.operators.rows import union_all
from planchet.operators.skew import lookup
from planchet.session import prepare
from planchet.sources.scratch import materialize, materialize_with_count

# Headers that a 304 never updates: hop-by-hop headers, and those that describe the stored payload's bytes.
PROTECTED_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*?)(?:\?([^#]*?))?(?:#.*)?\s*$"

_MAX_REVISITS_PER_PAYLOAD = 10_000


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it is not an absolute URL.

    Lowercases the scheme and host, and removes the userinfo, default port, fragment and tracking parameters. The
    remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)),
        r"^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(params), "&"), r"^(?=.)", "?")
    return when(
        url.rlike(_URL_PATTERN), concat(origin, regexp_replace(path, "^$", "/"), query)
    )


def resolve_revisits(records: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Match each not-modified record from :func:`planchet.llm.warc.parse_records` to its original response.

    Not-modified records are revisits with the ``server-not-modified`` profile, and revisits or responses with status
    304. Each is matched to the latest strictly earlier, non-truncated 200 response with the same canonical URL. Ties on
    date go to the greatest ``record_id``.

    Returns one row per not-modified record: ``record_id``, ``url``, ``canonical_url``, ``date``, ``outcome``,
    ``original_id``, ``original_date``, the merged ``headers`` and the ``payload``. The last two are null unless the
    outcome is ``validated`` or ``unvalidated``. The possible outcomes are:

    - ``validated``: the ETags match or, if either side has no ETag, the Last-Modified dates match.
    - ``unvalidated``: the two records have no validator type in common.
    - ``validator_mismatch``: the revisit refers to a different version than the latest capture.
    - ``no_original``: there is no matching response, or the revisit has no valid URL or date.

    Duplicate revisits each produce a row, while duplicate responses count once. Null headers are treated as empty.
    Other columns are ignored, and empty input returns no rows.
    """
    prepare(records.sparkSession)
    is_full = expr("type = 'response' AND status = 200 AND is_truncated IS NOT TRUE")
    is_revisit = expr(
        "type = 'revisit' AND endswith(profile, '/server-not-modified') "
        "OR type IN ('revisit', 'response') AND status = 304"
    )
    payload_key = unhex(sha2("payload", 256))
    captures = records.select(
        "record_id",
        "url",
        "date",
        "etag",
        when(is_full, True).when(is_revisit, False).alias("is_full"),
        coalesce("headers", array()).alias("headers"),
        payload_key.alias("payload_key"),
    )
    # Materialize before filtering so that predicate pushdown does not make Spark repeat the parsing.
    captures = materialize(
        captures.withColumn("canonical_url", canonicalize_url(col("url")))
    )
    captures = captures.filter(
        "NOT is_full OR is_full AND canonical_url IS NOT NULL AND date IS NOT NULL"
    )

    # Revisits sort before responses with the same date, so they only match strictly earlier responses.
    sort_cols = [
        "canonical_url",
        "date",
        "is_full",
        "record_id",
        "payload_key",
        "headers",
    ]
    numbered = with_row_number(captures, sort_cols, "place")
    latest_response = (F.max, when(col("is_full"), col("place")))
    revisits = with_running_aggregates(
        numbered, ["canonical_url"], "place", block_rows, latest=latest_response
    ).filter("NOT is_full")
    original = struct("record_id", "date", "etag", "headers", "payload_key").alias(
        "original"
    )
    matched = revisits.join(
        numbered.filter("is_full").select(col("place").alias("latest"), original),
        "latest",
        "left",
    )

    is_resolved = col("outcome").isin("validated", "unvalidated")
    resolved = matched.withColumn("outcome", _revisit_outcome()).select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        when(is_resolved, merge_headers(col("original.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("original.payload_key")).alias("payload_key"),
    )
    payloads = records.select(
        "payload", with_pushdown_barrier(payload_key).alias("payload_key")
    )
    return _join_payloads(
        materialize(resolved), payloads, min(block_rows, _MAX_REVISITS_PER_PAYLOAD)
    ).drop("payload_key")


def _join_payloads(
    resolved: DataFrame, payloads: DataFrame, skew_threshold: int
) -> DataFrame:
    """Join payloads to revisits, shuffling them once. Keys with over ``skew_threshold`` revisits use a skew join."""
    payloads = payloads.dropDuplicates(["payload_key"])
    keyed_revisits = resolved.filter("payload_key IS NOT NULL")
    results = [resolved.filter("payload_key IS NULL")]
    key_counts = keyed_revisits.groupBy("payload_key").count()
    hot_keys, n_hot_keys = materialize_with_count(
        key_counts.filter(col("count") > skew_threshold).drop("count")
    )
    if n_hot_keys:
        results.append(
            lookup(
                keyed_revisits,
                payloads.join(hot_keys, "payload_key"),
                "payload_key",
                "inner",
            )
        )
        keyed_revisits = keyed_revisits.join(hot_keys, "payload_key", "left_anti")
    return union_all([*results, keyed_revisits.join(payloads, "payload_key")])


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert a 304's headers into the stored headers, skipping protected ones. Updated headers go at the end."""
    hop_by_hop = split(
        lower(array_join(_header_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    protected_names = concat(lit(PROTECTED_HEADERS), hop_by_hop)

    def drop_headers(headers: Column, names: Column) -> Column:
        # Bind the names to a lambda variable so they are evaluated once rather than per header.
        def filter_headers(excluded_names: Column) -> Column:
            return F.filter(
                headers,
                lambda header: ~array_contains(excluded_names, lower(header["name"])),
            )

        return transform(array(names), filter_headers)[0]

    updates = drop_headers(new_headers, protected_names)
    return concat(
        drop_headers(
            stored_headers, transform(updates, lambda header: lower(header["name"]))
        ),
        updates,
    )


def _revisit_outcome() -> Column:
    def get_validators(prefix: str) -> tuple[Column, Column]:
        headers = col(f"{prefix}headers")
        etag = coalesce(get(_header_values(headers, "etag"), 0), col(f"{prefix}etag"))
        # A conditional GET uses weak ETag comparison, which ignores the W/ prefix.
        return regexp_replace(etag, "^W/", ""), get(
            _header_values(headers, "last-modified"), 0
        )

    is_match = coalesce(
        *(
            revisit == original
            for revisit, original in zip(
                get_validators(""), get_validators("original.")
            )
        )
    )
    outcome = (
        when(is_match, "validated")
        .when(~is_match, "validator_mismatch")
        .otherwise("unvalidated")
    )
    return when(col("original").isNull(), "no_original").otherwise(outcome)


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]
