"""Tests for the token store: lossless round trip, shard file layout and perfect hash function."""

from pathlib import Path

import numpy as np
import pytest

from planchet.llm.perfect_hash import PerfectHash
from planchet.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_BPE,
    make_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

TEXTS = dict(enumerate(EDGE_CASE_TEXTS)) | {
    (-7) ** power: generate_text(power, 40) for power in range(2, 23)
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "token store"
    rows = [
        *TEXTS.items(),
        (None, "no key"),
        (4, "a"),
        (4, "sorts after the first text"),
    ]
    write_token_store(
        make_documents_df(spark, rows),
        WORD_BPE,
        2,
        str(store_dir),
        shard_tokens=200,
        index_keys=3,
    )
    return store_dir


@pytest.fixture(scope="module")
def expected():
    return dict(
        sorted(
            (doc_id, [*ids, 2])
            for doc_id, ids in zip(TEXTS, reference_token_ids(WORD_BPE, TEXTS.values()))
        )
    )


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 977 - 5000
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 4 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 2, 1]))


def test_read_returns_all_documents_with_offsets(spark, folder, expected):
    rows = sorted(TokenStore(str(folder)).read(spark).collect())
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == list(
        expected.items()
    )
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, expected.values()))
    ).tolist()


def test_shards_contain_only_token_ids_in_key_order(folder, expected):
    shards = TokenStore(str(folder)).manifest.shard_files
    assert len(shards) > 8
    stored_ids = np.frombuffer(
        b"".join(Path(folder, name).read_bytes() for name in shards), "<u2"
    )
    assert stored_ids.tolist() == sum(expected.values(), [])


def test_fingerprints_distinguish_stored_from_missing_keys(spark, folder, expected):
    store = TokenStore(str(folder))
    assert {key: store.get(key).tolist() for key in expected} == expected
    assert all(store.get(key) is None for key in range(100, 1100))
    keys_df = spark.createDataFrame([(49,), (49,), (50,), (None,), (0,)], "doc_id long")
    assert sorted(row.doc_id for row in store.fetch(keys_df).collect()) == [0, 49, 49]


def test_large_token_ids_are_stored_as_uint32(spark, out_dir):
    store = write_token_store(
        make_documents_df(spark, [None]), WORD_BPE, 70_000, out_dir
    )
    assert (store.manifest.id_type, store.get(0).tolist()) == ("<u4", [70_000])
