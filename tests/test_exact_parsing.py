"""Check that jobs parse JSON losslessly without Planchet's session settings. The edge-case documents are synthetic."""

import json

import pytest

from planchet import jobs
from planchet.session import REQUIRED_SETTINGS, TUNING_SETTINGS
from tests.support import write_tables


@pytest.fixture
def plain(spark):
    session = spark.newSession()
    for key in REQUIRED_SETTINGS | TUNING_SETTINGS:
        session.conf.unset(key)
    return session


def write_type_file_tables(data_dir, contents):
    return write_tables(
        data_dir,
        type_files=[
            {"path": f"type_{n}.json", "content": text}
            for n, text in enumerate(contents)
        ],
    )


def write_api_call_tables(data_dir, kind, body):
    return write_tables(
        data_dir,
        api_calls=[
            dict(run_id=1, call_seq=1, kind=kind, value="1", status=200, body=body)
        ],
    )


def collect_sorted_by_path(df, *columns):
    return df.orderBy("path").select(*columns).collect()


def test_fractional_ids_are_truncated_and_duplicate_keys_use_last_value(
    plain, tmp_path
):
    data_dir = write_api_call_tables(
        tmp_path, "page", '[{"id": 12.99999999999999999999999}, {"id": 1, "id": 2}]'
    )
    assert sorted(
        row.api_id for row in jobs.discovered_id_pool(plain, data_dir).collect()
    ) == [2, 12]


def test_landing_unescapes_unicode_and_preserves_other_content(plain, tmp_path):
    unchanged_suffix = f', "stays": {json.dumps(chr(0xD800) + chr(1) + json.dumps("é"))}, "a": 1, "a": 1e400, "b": {10**42 + 1}}}'
    landed_df = jobs.land_detail_documents(
        plain,
        write_api_call_tables(
            tmp_path, "detail", '{"title": ' + json.dumps("Öre 🪙") + unchanged_suffix
        ),
    )
    assert landed_df.first().content == '{"title": "Öre 🪙"' + unchanged_suffix


def test_field_profile_handles_deeply_nested_json(plain, tmp_path):
    data_dir = write_type_file_tables(
        tmp_path, ['{"a": ' + "[" * 11_000 + "]" * 11_000 + "}"]
    )
    assert jobs.document_field_profile(plain, data_dir).count() == 11_000
