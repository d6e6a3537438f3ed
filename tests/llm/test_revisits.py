"""Tests for WARC reading, field parsing and revisit resolution. All records are synthetic."""

import gzip
import random

from pyspark.sql.functions import col

from planchet.llm.revisits import canonicalize_url, resolve_revisits
from planchet.llm.warc import parse_records, read_warc
from tests.support import assert_same_rows

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_id, url, second, status, *headers, body=b"", kind=None, fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers, "\r\n"]).encode() + body
        if status
        else b""
    )
    kind = kind or ("revisit" if status in (304, None) else "response")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"warc-record-id: <{record_id}>",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    lines += [
        f"WARC-Date: 2025-01-01T00:00:{second:02}Z",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "\r\n"]).encode() + block


def collect_resolved_revisits(spark, records, **options):
    parsed_df = parse_records(
        spark.createDataFrame(
            [(raw, "extra") for raw in records], "record binary, head string"
        )
    )
    return resolve_revisits(
        parsed_df.selectExpr("*", "1 AS place", "2 AS outcome"), **options
    ).collect()


def test_read_warc_splits_records_until_first_corruption(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n\r\n"
    records = [
        record(i, "http://example.org/", 1, 200, "X-Long: a", "\tb", body=body)
        for i in range(3)
    ]
    uncompressed = b"".join(raw + b"\r\n\r\n" for raw in records)
    compressed = b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records)
    files = {
        "a b.warc": uncompressed,
        "b.warc.gz": compressed,
        "cut.warc": uncompressed[:-9],
        "cut.warc.gz": compressed[:-40],
        "x.warc": b"?",
    }
    for name, content in (files | {"notes.txt": b"ignored"}).items():
        (tmp_path / name).write_bytes(content)

    raw_df = read_warc(spark, str(tmp_path))
    actual = [
        (row.file.rpartition("/")[2], row.record, row.error is None)
        for row in raw_df.collect()
    ]
    valid_counts = dict(zip(files, [3, 3, 2, 2, 0]))
    expected = [
        (name, content, True)
        for name in files
        for content in records[: valid_counts[name]]
    ]
    assert_same_rows(
        actual,
        expected + [(name, None, False) for name in files if valid_counts[name] < 3],
    )
    parsed = parse_records(raw_df).filter("record_id = '2'").first()
    assert (parsed.status, parsed.headers, parsed.payload, parsed.is_truncated) == (
        200,
        [("X-Long", "a b")],
        body,
        False,
    )


def test_canonicalize_url(spark):
    cases = {
        "HTTP://nobody@Example.ORG:80": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1&#top": "https://example.org/A?a=1&b=2",
        "https://example.org:80/a/?gclid=1": "https://example.org:80/a/",
        " http://example.org?q=a@b ": "http://example.org/?q=a@b",
        "/relative": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_resolve_revisits_checks_validators_and_merges_allowed_headers(spark):
    url = "http://example.org/a"
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    stored_headers = [
        'ETag: "1"',
        last_modified,
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 3",
    ]
    records = [
        *[record("full", url, 10, 200, *stored_headers, body=b"page")] * 2,
        record("error", url, 11, 500, body=b"oops"),
        record("partial", url, 12, 200, body=b"pa", fields=["WARC-Truncated: length"]),
        record("cut off", url, 13, 200, body=b"page")[:-1],
        record("request", url, 14, 304, kind="request"),
        record("same digest", url, 14, 200, kind="revisit"),
        record("merged", "HTTP://EXAMPLE.org:80/a#part", 20, 304, *revisit_headers),
        record("by date", url, 21, 304, last_modified, kind="response"),
        record("by field", url, 22, None, fields=[NOT_MODIFIED, 'WARC-Etag: "1"']),
        *[record("bare", url, 23, None, fields=[NOT_MODIFIED])] * 2,
        record("other tag", url, 24, 304, 'ETag: "2"', last_modified),
        record(
            "other date", url, 25, 304, "Last-Modified: Thu, 02 Jan 2025 00:00:00 GMT"
        ),
        record("same second", url, 10, 304),
        record("no date", url, 99, 304),
        record("no url", "nowhere", 30, 304),
        record("full without url", "nowhere", 1, 200),
        None,
        b"",
        b"\xfe junk",
    ]
    rows = collect_resolved_revisits(spark, records)
    assert_same_rows(
        [(row.record_id, row.outcome, row.original_id, row.payload) for row in rows],
        [
            (record_id, "validated", "full", b"page")
            for record_id in ("merged", "by date", "by field")
        ]
        + [("bare", "unvalidated", "full", b"page")] * 2
        + [
            (record_id, "validator_mismatch", "full", None)
            for record_id in ("other tag", "other date")
        ]
        + [
            (record_id, "no_original", None, None)
            for record_id in ("same second", "no date", "no url")
        ],
    )
    (merged_headers,) = (
        list(map(": ".join, row.headers)) for row in rows if row.record_id == "merged"
    )
    assert merged_headers == [
        last_modified,
        "Content-Length: 4",
        "X-Hop: old",
        'etag: W/"1"',
        "set-cookie: c",
        "Age: 3",
    ]


def test_as_of_join_matches_brute_force_when_skewed_url_spans_blocks(scattered):
    rng = random.Random(8)
    captures = [
        (
            f"{i:03}",
            f"http://example.org/{max(rng.randrange(-20, 20), 0)}",
            rng.randrange(60),
            status,
        )
        for i, status in enumerate(rng.choices([200, 304], [1, 7], k=400))
    ]
    rows = collect_resolved_revisits(
        scattered,
        [record(*capture, body=capture[0].encode() * 999) for capture in captures],
        block_rows=7,
    )
    expected = []
    for record_id, url, second, _ in (
        capture for capture in captures if capture[3] == 304
    ):
        earlier = [
            (other_second, other_id)
            for other_id, other_url, other_second, status in captures
            if (other_url, status) == (url, 200) and other_second < second
        ]
        expected.append(
            (record_id, max(earlier)[1].encode() * 999 if earlier else None)
        )
    assert_same_rows([(row.record_id, row.payload) for row in rows], expected)
