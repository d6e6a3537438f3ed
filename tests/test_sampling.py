"""Tests for random sampling: sample size, candidate set, uniformity and reproducibility for a given seed."""

import json
import statistics
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest

from planchet import jobs
from planchet.crosscheck import load_crosscheck_sql, expand_sql
from planchet.plans.crawl.searches import SEARCH_TERMS, SEARCH_YEARS
from planchet.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.support import assert_same_rows, sql_rows, write_tables

CANDIDATES_SQL = """WITH ${responses}, ${landed}
    SELECT DISTINCT run_id, api_id FROM listed ANTI JOIN landed USING (api_id)"""
REQUESTS_SQL = """SELECT run_id, count(DISTINCT call_seq)
    FROM api_calls WHERE status IS NOT NULL AND kind <> 'detail' GROUP BY run_id"""


def group_by_run(rows):
    rows_by_run = defaultdict(list)
    for run_id, *rest in rows:
        rows_by_run[run_id].append(tuple(rest))
    return rows_by_run


@pytest.mark.parametrize(
    "job", [jobs.build_search_pool, jobs.pick_search_pages, jobs.select_detail_fetches]
)
def test_sample_depends_on_seed_but_not_row_order(
    spark, scattered, awkward_dir, tmp_path, job
):
    reordered_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in awkward_tables().items()}
    )
    sampled_rows = job(spark, awkward_dir).collect()
    assert_same_rows(job(scattered, reordered_dir).collect(), sampled_rows)
    assert set(job(spark, awkward_dir, seed=1).collect()) != set(sampled_rows)


def test_search_pool_has_fixed_terms_and_sampled_issuers_per_run(spark, awkward_dir):
    codes_by_run = group_by_run(
        sql_rows(awkward_dir, load_crosscheck_sql(jobs.extract_issuer_codes))
    )
    fixed_searches = [("year", str(year)) for year in SEARCH_YEARS] + [
        ("q", term) for term in [*SEARCH_TERMS, *ascii_lowercase]
    ]
    pools = group_by_run(jobs.build_search_pool(spark, awkward_dir).collect())
    assert set(pools) == set(range(1, 8)) and len(fixed_searches) == 62
    for run_id, searches in pools.items():
        sampled_codes = [
            value for _, strategy, value in searches if strategy == "issuer"
        ]
        assert sorted(slot for slot, _, _ in searches) == list(
            range(1, len(searches) + 1)
        )
        assert sorted(
            search[1:] for search in searches if search[1] != "issuer"
        ) == sorted(fixed_searches)
        assert len(sampled_codes) == min(200, len(codes_by_run[run_id]))
        assert Counter(sampled_codes) <= Counter(
            code for _, _, code in codes_by_run[run_id]
        )
    assert sorted(pools[6]) != sorted(pools[7])


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_page_is_sampled_for_every_probe_with_results(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    sql = "WITH ${responses} SELECT run_id, call_seq, strategy, value, answer FROM successful WHERE kind = 'probe'"
    for *call, response in sql_rows(data_dir, expand_sql(sql)):
        body = json.loads(response)
        total = str(len(body) if isinstance(body, list) else body.get("count"))
        if total.isdigit() and int(total):
            expected.append((*call, int(total), len(range(0, int(total), 100))))
    sampled_pages = jobs.pick_search_pages(spark, data_dir).collect()
    assert_same_rows((row[:-1] for row in sampled_pages), expected)
    assert all(1 <= row.picked_page <= row.pages for row in sampled_pages)


def test_pages_are_sampled_uniformly(spark, tmp_path):
    probe = {"run_id": 1, "kind": "probe", "status": 200, "body": '{"count": 400}'}
    data_dir = write_tables(
        tmp_path, api_calls=[probe | {"call_seq": seq} for seq in range(4000)]
    )
    page_counts = Counter(
        row.picked_page for row in jobs.pick_search_pages(spark, data_dir).collect()
    )
    assert page_counts == {page: pytest.approx(1000, abs=100) for page in (1, 2, 3, 4)}


def test_fetches_are_sampled_from_pending_ids_within_budget(spark, awkward_dir):
    candidates = group_by_run(sql_rows(awkward_dir, expand_sql(CANDIDATES_SQL)))
    request_counts = sql_rows(awkward_dir, REQUESTS_SQL)
    fetches = group_by_run(jobs.select_detail_fetches(spark, awkward_dir).collect())
    for run_id, requests_used in request_counts:
        expected_count = max(
            0, min(len(candidates[run_id]), 1998 - requests_used, 1800)
        )
        assert sorted(slot for slot, _ in fetches[run_id]) == list(
            range(1, expected_count + 1)
        )
        assert (
            len({(api_id,) for _, api_id in fetches[run_id]} & set(candidates[run_id]))
            == expected_count
        )
    assert [len(fetches[run_id]) for run_id in (5, 6, 7)] == [1800, 7, 0]
    assert statistics.mean(
        api_id for slot, api_id in fetches[5] if slot <= 400
    ) == pytest.approx(7000, abs=200)


def test_acquisition_plan_matches_written_pools_and_fetch_lists(
    spark, awkward_dir, out_dir
):
    plan = jobs.plan_acquisition(
        spark, awkward_dir, out_dir, budget=250, target=100
    ).collect()
    output = Warehouse(spark, out_dir)
    pools = group_by_run(
        output["id_pools"].select("run_id", "api_id", "saved").collect()
    )
    fetches = group_by_run(output["fetch_lists"].collect())
    for run in plan:
        pending_ids = {api_id for api_id, saved in pools[run.run_id] if not saved}
        assert (len(pools[run.run_id]), len(pending_ids)) == (
            run.pool_size,
            run.pending,
        )
        assert run.to_fetch == max(0, min(run.pending, 248 - run.requests_used, 100))
        assert (
            len(fetches[run.run_id])
            == len({api_id for _, api_id in fetches[run.run_id]} & pending_ids)
            == run.to_fetch
        )
    assert [(run.sampled_ids, run.pool_size) for run in plan if run.run_id == 4] == [
        (101, 1005)
    ]
