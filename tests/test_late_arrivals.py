"""Tests for late, duplicate and out-of-order files, API calls, audit entries and edits. All documents are synthetic."""

import json
from datetime import datetime

import pytest

from planchet import jobs
from planchet.sources.warehouse import Warehouse
from tests.support import write_tables


def write_landing_files(landing_dir, **documents):
    for name, document in documents.items():
        (landing_dir / f"{name}.json").parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / f"{name}.json").write_text(
            json.dumps(document) if document else ""
        )
    return str(landing_dir)


def make_detail_call(run_id, api_id, month, title):
    call = {
        "run_id": run_id,
        "call_seq": api_id,
        "kind": "detail",
        "value": str(api_id),
        "status": 200,
    }
    return call | {
        "called_at": datetime(2025, month, 1),
        "body": json.dumps({"id": api_id, "title": title}),
    }


def read_titles(spark, warehouse_dir):
    return dict(
        Warehouse(spark, warehouse_dir)["coins"].select("api_id", "title").collect()
    )


def test_second_crawl_merges_documents_keeping_latest(spark, tmp_path, out_dir):
    first_crawl = [
        make_detail_call(1, 1, 2, "kept"),
        make_detail_call(1, 2, 2, "replaced"),
        make_detail_call(1, 3, 2, "newer"),
    ]
    second_crawl = [
        make_detail_call(2, 2, 3, "fetched again"),
        make_detail_call(2, 3, 1, "older"),
    ]
    jobs.land_detail_documents(
        spark, write_tables(tmp_path / "first", api_calls=first_crawl), out_dir
    )
    landed_df = jobs.land_detail_documents(
        spark, write_tables(tmp_path / "second", api_calls=second_crawl), out_dir
    )
    assert dict(landed_df.select("api_id", "title").collect()) == {
        1: "kept",
        2: "fetched again",
        3: "newer",
    }
