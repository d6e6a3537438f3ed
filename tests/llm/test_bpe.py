"""Test forced-boundary BPE against the tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from planchet.llm import bpe
from planchet.llm.batches import FragmentCache
from planchet.llm.boundaries import find_forced_boundaries, find_unmergeable_pairs
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    make_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def assert_like_library():
    tokenizer = bpe.ByteBpe(BYTE_BPE)
    reference = Tokenizer.from_file(BYTE_BPE)
    cache = FragmentCache(tokenizer.merge)

    def check(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()), cache)
        for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1])):
            assert (
                actual_ids.tolist()
                == reference.encode(text, add_special_tokens=False).ids
            ), repr(text)
        assert tokenizer.decode(ids, offsets).to_pylist() == texts

    return check


def test_forces_boundaries_at_unmergeable_byte_pairs():
    boundaries = find_forced_boundaries(
        np.frombuffer(b"abcabxab", np.uint8),
        np.array([0, 7, 8]),
        find_unmergeable_pairs([b"abc", b"x"]),
    )
    assert np.flatnonzero(boundaries).tolist() == [0, 3, 5, 6, 7, 8]


def test_matches_library_on_mixed_contractions_whitespace_and_special_tokens(
    assert_like_library,
):
    parts = [*"'''strevmld   \n\n\tA7.!é  ٣🪙", "<|endoftext|>", "<|", "ll", "aa"]
    rng = random.Random(2)
    assert_like_library(
        ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=8))
def test_matches_library_on_arbitrary_unicode(assert_like_library, texts):
    assert_like_library(texts)


def test_matches_library_on_long_fragments_with_overlapping_pairs(assert_like_library):
    assert_like_library(
        ["a" * 1001, "-" * 517, "0" * 333, generate_text(1, 900).replace(" ", "")]
    )


def test_edge_case_rows_round_trip(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a"), (4, "another text")]
    encoded_df = bpe.encode(make_documents_df(spark, rows), BYTE_BPE, with_decoded=True)
    expected = zip(rows, reference_token_ids(BYTE_BPE, [text for _, text in rows]))
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, unpack_token_ids(row.ids), row.decoded)
            for row in encoded_df.collect()
        ],
        [(doc_id, len(ids), ids, text or "") for (doc_id, text), ids in expected],
    )
    assert_same_rows(
        bpe.decode(encoded_df, BYTE_BPE).collect(),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_matches_library_on_arbitrary_ids(spark):
    rng = random.Random(3)
    reference = Tokenizer.from_file(BYTE_BPE)
    id_lists = [rng.choices([*range(90, 260), 50256, 60000], k=9) for _ in range(200)]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(id_lists)
    ] + [(-1, None)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), BYTE_BPE
    )
    assert dict(decoded_df.collect()) == {-1: ""} | dict(
        enumerate(reference.decode_batch(id_lists, skip_special_tokens=False))
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(WORD_BPE)
