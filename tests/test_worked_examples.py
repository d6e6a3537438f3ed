"""Boundary and tie-breaking tests for the analytics jobs, using small synthetic inputs and hand-computed results."""

import json
from datetime import datetime
from decimal import Decimal
from math import pi

import pytest

from planchet import jobs
from tests.support import assert_same_rows, write_tables

ISSUERS = [
    {"id": 1, "api_code": "n", "name": "North"},
    {"id": 2, "api_code": "s", "name": "North"},
]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        assert_same_rows(
            job(spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return assert_job_output


def make_numbered_rows(columns, *rows):
    """Build row dicts from space-separated column names, numbering ``id``, ``api_id`` and ``call_seq`` from 1."""
    key_columns = ["id", "api_id", "call_seq"]
    return [
        dict.fromkeys(key_columns, row_number) | dict(zip(columns.split(), row))
        for row_number, row in enumerate(rows, 1)
    ]


def links(*pairs):
    return make_numbered_rows("coin_id mint_id", *pairs)


def make_type_files(*documents):
    return make_numbered_rows(
        "path content",
        *(
            (f"{index}/type_1.json", json.dumps(document))
            for index, document in enumerate(documents)
        ),
    )


def make_api_calls(*rows):
    """Build ``api_calls`` rows for a single run from ``(kind, strategy, status, listed_ids)`` tuples."""
    calls = [
        (1, *row[:3], json.dumps({"types": [{"id": api_id} for api_id in row[3]]}))
        for row in rows
    ]
    return make_numbered_rows("run_id kind strategy status body", *calls)


def test_crawl_stalls_at_exactly_41_consecutive_pages_without_new_ids(check):
    page = ("page", "q", 200, [1])
    failed_page = ("page", "q", 500, [9])
    calls = make_api_calls(
        *[page] * 41, ("page", "q", 200, [2]), failed_page, *[page] * 42
    )
    expected = [(1, seq, seq - 1, False) for seq in range(1, 42)] + [(1, 42, 0, False)]
    check(
        jobs.discovery_stall,
        expected + [(1, 43 + n, n, n == 41) for n in range(1, 43)],
        api_calls=calls,
    )


def test_discovery_curve_counts_only_sampled_pages(check):
    calls = make_api_calls(
        ("probe", "q", 200, [3]),
        ("page", "q", 200, [1, 1, 2]),
        ("page", "q", 200, []),
        ("page", "q", 200, [2, 3]),
    )
    check(
        jobs.discovery_curve,
        [(1, 2, 2, 2), (1, 3, 0, 2), (1, 4, 1, 3)],
        api_calls=calls * 2,
    )


def test_id_is_attributed_to_first_strategy_that_lists_it(check):
    calls = make_api_calls(
        ("probe", "q", 500, []),
        ("page", "q", 200, [1, 2]),
        ("page", "year", 200, [2, 3]),
        ("page", None, 200, [4]),
    )
    expected = [("q", 2, 1, 2, 1, 0.5), ("year", 1, 1, 1, 1, 1.0)]
    check(
        jobs.search_strategy_yield,
        expected,
        api_calls=calls,
        coins=make_numbered_rows("", ()),
    )


def test_terminal_status_ends_retry_sequence(check):
    calls = make_api_calls(
        *(("detail", None, status, [1]) for status in (200, 200, 500))
    )
    calls += [
        call | {"run_id": 2}
        for call in make_api_calls(
            *(("page", "q", status, [1]) for status in (429, None, 404, 503, 200))
        )
    ]
    expected = [("detail", 1, 3, 2, 1), ("page", 3, 1, 0, 0), ("page", 2, 1, 1, 0)]
    check(jobs.crawl_retry_outcomes, expected, api_calls=calls)


def test_mint_partnerships_ignore_dangling_links(check):
    coin_mints = links((1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 9), (9, 1), (9, 2))
    coins = make_numbered_rows("min_year", [None], [1900], [1800])
    mints = make_numbered_rows("name", ["Quay"], ["Quay"])
    check(
        jobs.mint_partnerships,
        [(1, 2, 2, 2 / 3, 1900)],
        coins=coins,
        mints=mints,
        coin_mints=coin_mints,
    )


def test_mint_clusters_merge_on_rename_but_never_match_key_to_name(check):
    mints = make_numbered_rows(
        "api_mint_id name", ("k", "Quay"), (None, "TÓWER"), ("quay", "Vale")
    )
    expected = [(1, "Quay", 1, 2, 1), (2, "TÓWER", 1, 2, 1), (3, "Vale", 3, 1, 1)]
    type_files = make_type_files({"id": 1, "mints": [{"id": "K", "name": "Tower"}]})
    check(jobs.mint_identity_clusters, expected, mints=mints, type_files=type_files)


def test_audit_reconciliation_classifies_each_coin(check):
    action_time = datetime(2024, 1, 1)
    audit_rows = make_numbered_rows(
        "coin_api_id action action_time",
        (1, "insert"),
        (2, "INSERT"),
        (3, "INSERT", action_time),
        (3, "INSERT"),
        (4, "INSERT"),
    )
    expected = [
        (1, 0, None, None, "unaudited"),
        (2, 1, None, None, "ok"),
        (3, 2, action_time, action_time, "reinserted"),
    ]
    check(
        jobs.audit_reconciliation,
        [*expected, (4, 1, None, None, "deleted")],
        coins=make_numbered_rows("", (), (), ()),
        coin_audit=audit_rows,
    )


def test_drift_comparison_is_exact_except_for_weight_rounding(check):
    raw_json = '{"id": 1, "title": "Öre", "weight": 1.00005}'
    coins = make_numbered_rows(
        "raw_json title weight tags demonetized",
        (raw_json, "Öre", Decimal("1.0001"), "", 0),
        (raw_json, "öre", Decimal("1.0001"), None, 0),
        ('{"title": "no id"}', "other"),
    )
    check(jobs.manual_edit_drift, [(2, True, False, True, False)], coins=coins)


def test_completeness_ignores_dangling_links_and_empty_pictures(check):
    columns = "issuer_id min_year max_year value_numeric weight obverse_picture"
    coins = make_numbered_rows(
        columns, (1, 0, 0, 0, 0, "x"), (1, 1900, None, 1, 1, ""), (9,)
    )
    expected = [
        (1, "North", 2, 1, 0, 0, 1, 1, 0.5),
        (2, "North", 0, 0, 0, 0, 0, 0, None),
    ]
    tables = {
        "mints": make_numbered_rows("name", ["Quay"]),
        "coin_mints": links((1, 1), (2, 9)),
    }
    check(jobs.issuer_completeness, expected, issuers=ISSUERS, coins=coins, **tables)


def test_duplicate_detection_ignores_case_but_not_whitespace(check):
    titles_and_sizes = [
        ("Öre", None),
        ("ore", None),
        ("ore ", None),
        ("ore", 20),
        ("", None),
        ("", None),
    ]
    coins = make_numbered_rows(
        "issuer_id min_year title size", *((1, 1900, *row) for row in titles_and_sizes)
    )
    check(
        jobs.duplicate_coin_candidates,
        [(1, "Öre", 1, 2), (2, "ore", 1, 2)],
        coins=coins,
    )


def test_outliers_differ_from_median_by_over_3x_in_groups_of_ten_or_more(check):
    weights = [301, 299, 33, 34, 90, 90, 90, 110, 110, 110]
    rows = [(" Gold", weight, 20, 10) for weight in weights] + [
        ("tin", weight, 20, 10) for weight in weights[:9]
    ]
    expected = [(1, "gold", 301 / pi, 100 / pi), (3, "gold", 33 / pi, 100 / pi)]
    check(
        jobs.weight_outliers,
        expected,
        coins=make_numbered_rows("composition weight size thickness", *rows),
    )


def test_reload_dry_run_compares_against_latest_document(check):
    coins = make_numbered_rows(
        "title weight tags demonetized", ("Same", Decimal("0.5"), None, 0)
    )
    expected = [(1, "weight", "0.5000", None), (1, "tags", None, "")]
    check(
        jobs.reload_change_report,
        expected,
        coins=coins,
        type_files=make_type_files({"id": 1}, {"id": 1, "title": "Same"}, {"id": 2}),
    )


def test_valid_file_with_mismatched_id_still_requires_refetch(check):
    check(
        jobs.refetch_damaged_files,
        [(1, 2, "1/type_1.json", False)],
        type_files=make_type_files({"id": 2}, "not an object"),
    )


def test_reverting_to_earlier_values_creates_new_version(check):
    paths = [f"{index}/type_1.json" for index in range(4)]
    versions = [
        (paths[0], paths[2], "A", 2),
        (paths[2], paths[3], "a", 1),
        (paths[3], None, "A", 1),
    ]
    expected = [
        (1, version_number, *row[:3], None, None, None, row[3])
        for version_number, row in enumerate(versions, 1)
    ]
    check(
        jobs.coin_version_history,
        expected,
        type_files=make_type_files(*({"id": 1, "title": title} for title in "AAaA")),
    )


def test_constraint_limits_are_inclusive(check):
    coins = make_numbered_rows(
        "api_id shape", (2**32 - 1, "🪙" * 80), (2**32, "x" * 80 + " ")
    )
    expected = [
        ("coins", "2", "api_id", "out_of_range"),
        ("coins", "2", "shape", "too_long"),
    ]
    check(
        jobs.check_constraints,
        [*expected, ("coin_mints", "1:9", "mint_id", "dangling")],
        coins=coins,
        coin_mints=links((1, 9)),
    )


def test_rollup_subtotals_count_distinct_coins_and_mints(check):
    coins = make_numbered_rows(
        "issuer_id min_year weight demonetized",
        (1, -1, 2, 1),
        (1, 0, None, 2),
        (9, 0, 8, 1),
    )
    periods = [(-50, 1, 2.0, 1, 2), (0, 1, None, 0, 1), (None, 2, 2.0, 1, 2)]
    expected = [
        ("issuer" if row[0] is None else "issuer_period", 1, "North", *row)
        for row in periods
    ]
    expected += [
        ("total" if row[0] is None else "period", None, None, *row) for row in periods
    ]
    check(
        jobs.issuer_period_rollup,
        expected,
        issuers=ISSUERS,
        coins=coins,
        coin_mints=links((1, 1), (1, 2), (2, 2)),
    )


def test_production_year_range_is_inclusive(check):
    coins = make_numbered_rows(
        "issuer_id min_year max_year",
        (1, 1, 2),
        (1, 2, 2),
        (None, 4, 4),
        (2, 0, 4),
        (2, 3, 2),
    )
    check(
        jobs.types_in_production_by_year,
        [(1, 1, 1, 0, 1), (2, 2, 1, 2, 1), (4, 1, 1, 1, 0)],
        coins=coins,
    )


def test_top_five_tags_break_ties_by_code_point(check):
    coins = make_numbered_rows(
        "issuer_id tags", (1, "é,Z, z,d,c,b,a"), (1, "z"), (1, None), (1, "")
    )
    expected = [
        (1, 1, "North", "z", 2, 0.5),
        *((1, rank, "North", tag, 1, 0.25) for rank, tag in enumerate("abcd", 2)),
    ]
    check(jobs.top_tags_per_issuer, expected, issuers=ISSUERS, coins=coins)


def test_handbook_coverage_counts_all_citations_but_distinct_coins(check):
    raw_json = json.dumps(
        {
            "references": [{"handbook": "KM", "number": "1"}] * 2
            + [{"handbook": "km"}, {"handbook": ""}]
        }
    )
    coins = make_numbered_rows(
        "raw_json issuer_id min_year max_year",
        (raw_json, 1, 1900, None),
        (raw_json, None, 1950, 1960),
    )
    check(
        jobs.handbook_coverage,
        [("KM", 4, 2, 1, 1, 1900, 1960), ("km", 2, 2, 1, 0, 1900, 1960)],
        coins=coins,
    )


def test_exceeding_max_metals_raises_instead_of_truncating(spark, sample_dir):
    with pytest.raises(ValueError, match="more than 2 metals"):
        jobs.classify_coin_metal(spark, sample_dir, max_metals=2)
