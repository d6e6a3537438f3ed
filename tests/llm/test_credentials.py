"""Test credential scanning against Python's regex engine and an all-pairs comparison. All credentials are fake."""

import random
import re

import pytest

from planchet.llm.credentials import (
    DETECTORS,
    SECRET,
    find_credentials,
    redact_credentials,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp0" * 4
HEX = "0abc" * 6
URL = "https://db.example.org/v1"

CASES = {
    f"{ACCESS} {OPAQUE}": ["access", "opaque"],
    f"{ACCESS}\n \n{OPAQUE}": ["access"],
    f"{ACCESS}{' ' * 256}{OPAQUE}": ["access", "opaque"],
    f"{ACCESS}{' ' * 257}{OPAQUE}": ["access"],
    f"{OPAQUE} pin: 1234": [],
    f"user=nobody {URL} {ACCESS}": ["access"],
    f"user=nobody pwd=1234 {URL}": ["account", "passphrase", "url"],
    f"host: db.example.org\nTOKEN = '{HEX}'": ["host", "assign", "hex"],
    "postgres://nobody:madeup@db.example.org/x": ["url", "url_login"],
    f"{ACCESS[:-1]} {HEX[1:]} secret=12345": [],
    "token=token: madeupvalue": [],
}


def find_base_spans(text):
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_credential_scan(text):
    candidates = [
        (
            match.start(),
            detector_idx,
            match.end(),
            len(re.findall(r"\n[ \t\r]*\n", text[: match.start()])),
        )
        for detector_idx, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.check or "", match[0])
    ]
    for start, detector_idx, end, scope in sorted(candidates):
        is_linked = any(
            (DETECTORS[detector_idx].role == SECRET)
            != (DETECTORS[other_idx].role == SECRET)
            for other_start, other_idx, other_end, other_scope in candidates
            if scope == other_scope and max(other_start - end, start - other_end) <= 256
        )
        if is_linked or not DETECTORS[detector_idx].is_weak:
            yield DETECTORS[detector_idx].kind, start, end, is_linked


@pytest.fixture(scope="module")
def scanned(scattered):
    rng = random.Random(5)
    parts = [
        ACCESS,
        OPAQUE,
        HEX,
        URL,
        "Api_Key",
        '":"',
        "=",
        "pwd=",
        "user: abc",
        " ",
        " ",
        "\n",
        "\n",
        "🪙é",
        "x " * 90,
    ]
    texts = [
        *CASES,
        *EDGE_CASE_TEXTS,
        f"{HEX} {URL} " * 300,
        *("".join(rng.choices(parts, k=30)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, HEX), (None, ACCESS)]
    results = find_credentials(make_documents_df(scattered, rows)).collect()
    assert_same_rows([(row.doc_id, row.text) for row in results], rows)
    return [(row.text or "", list(map(tuple, row.credentials))) for row in results]


def test_weak_candidates_require_complementary_match_in_scope(scanned):
    assert {
        text: [span[0] for span in spans] for text, spans in scanned if text in CASES
    } == CASES


def test_high_confidence_secrets_are_always_reported(scanned):
    for text, spans in scanned:
        assert [
            span[:3] for span in spans if span[0] in ("assign", "access", "hex")
        ] == find_base_spans(text)


def test_interval_join_matches_brute_force(scanned):
    for text, spans in scanned:
        assert spans == list(brute_force_credential_scan(text))


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f"🪙 token={HEX}z, then {ACCESS}.": "🪙 #, then #.",
        HEX: "#",
        URL: URL,
        "": "",
        None: None,
    }
    docs_df = make_documents_df(spark, expected_by_text)
    redacted_df = redact_credentials(docs_df, marker="#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df.collect(),
        make_documents_df(spark, expected_by_text.values()).collect(),
    )
