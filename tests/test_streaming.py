"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from planchet import jobs
from planchet.sources import warehouse
from planchet.sources.warehouse import Warehouse
from planchet.streaming.journal import TriggerConfig
from tests.awkward import awkward_tables
from tests.support import assert_matches_sql, write_rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAM_SOURCES = {
    jobs.stream_call_health: "api_calls",
    jobs.stream_fetch_queue: "api_calls",
    jobs.stream_fetch_latency: "api_calls",
    jobs.stream_load_sessions: "coin_audit",
    jobs.stream_title_edits: "coin_edits",
    jobs.stream_year_buckets: "type_files",
    jobs.stream_load_catalog: "type_files",
}


def test_long_stream_applies_each_batch_exactly_once(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_FOLDERS", 4)
    data_dir = str(tmp_path / "in")
    for part in range(11):
        write_rows(
            f"{data_dir}/coin_audit.parquet/{part}.parquet",
            "coin_audit",
            awkward_tables()["coin_audit"][part::11],
        )
    for _ in range(2):
        sessions_df = jobs.stream_load_sessions(
            spark, data_dir, out_dir, pace=ONE_FILE_PER_BATCH
        )
    assert_matches_sql(jobs.stream_load_sessions, data_dir, sessions_df)
    assert Warehouse(spark, out_dir).version == 11


def test_running_stream_ingests_new_json_files_from_landing_dir(
    spark, tmp_path, out_dir
):
    landing_dir = tmp_path / "landing"

    def write_landing_file(path, year):
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        temp_file = tmp_path / "draft"
        temp_file.write_text(f'{{\n  "id": 1,\n  "min_year": {year}\n}}')
        temp_file.rename(landing_dir / path)

    def wait_for_period(period):
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline and not stream_future.done():
            tables = Warehouse(spark, out_dir)
            report = (
                tables["year_buckets"].filter("cnt > 0").collect()
                if tables.version
                else []
            )
            if [row.decade_group for row in report] == [period]:
                return
            time.sleep(0.2)
        pytest.fail(f"The report never showed the period {period}")

    write_landing_file("drop_1/type_1.json", 1820)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            jobs.stream_year_buckets,
            spark,
            str(landing_dir),
            out_dir,
            TriggerConfig(every="200 milliseconds"),
        )
        try:
            wait_for_period(1800)
            write_landing_file("drop_2/type_1.json", 1920)
            wait_for_period(1900)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert stream_future.result().collect() == [(1900, 1, None)]
