"""Tests for the table-level queries and the corpus pipeline. The credential used here is fake."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from planchet.llm import queries
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support import assert_matches_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SECRET = "password=" + "0abc" * 6
TEXT = "é" * 101 + SECRET


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(tokenizer_path, *suffix_ids):
    return np.array(
        [*reference_token_ids(tokenizer_path, [TEXT])[0], *suffix_ids], "<u4"
    ).tobytes()


def expected_rows():
    """Return each query's expected column values for a single document and a single vector."""
    n_tokens = len(pack_token_ids(WORD_BPE, 1)) // 4
    byte_ids = pack_token_ids(BYTE_BPE)
    spans = "assign:101:134,hex:110:134"
    return {
        queries.packed_pieces: {
            "start": 0,
            "length": n_tokens,
            "ids_crc32": zlib.crc32(pack_token_ids(WORD_BPE, 1)),
        },
        queries.bpe_round_trip: {
            "ids_sha256": sha256(byte_ids),
            "decoded_sha256": sha256(TEXT.encode()),
        },
        queries.repeated_bytes: {
            "n_bytes": 235,
            "n_removed": 202,
            "n_spans": 1,
            "kept_sha256": sha256(SECRET.encode()),
        },
        queries.stored_token_ids: {
            "start": 0,
            "n_tokens": n_tokens,
            "ids_crc32": zlib.crc32(pack_token_ids(WORD_BPE, 2)),
        },
        queries.credential_report: {
            "n_assign": 1,
            "n_access": 0,
            "base_sha256": sha256(spans.encode()),
            "spans": spans,
        },
        queries.near_duplicate_vectors: {
            "vec_id": 0,
            "n_links": 0,
            "component_id": 0,
            "kept": True,
        },
        queries.predicted_languages: {"held_out": False, "lang_pred": "xx"},
        queries.near_duplicate_documents: {
            "doc_id": 0,
            "n_shingles": 1,
            "component_id": 0,
            "kept": True,
        },
    }


def write_corpus(data_dir, texts=(), vectors=()):
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "xx", "n_chars": len(text or "")}
        for doc_id, text in enumerate(texts)
    ]
    rows = {
        "documents": docs,
        "embeddings": [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name], schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_queries_concurrently(spark, data_dir, query_fns):
    with ThreadPoolExecutor(4) as pool:
        return list(
            pool.map(
                lambda query_fn: query_fn(spark.newSession(), data_dir).collect(),
                query_fns,
            )
        )


def test_query_digests_match_reference_outputs(spark, tmp_path):
    expected = expected_rows()
    results = run_queries_concurrently(
        spark, write_corpus(tmp_path, [TEXT], [[1.0]]), expected
    )
    for (row,), expected_row in zip(results, expected.values()):
        assert {column: row[column] for column in expected_row} == expected_row


def test_empty_tables_return_no_rows(spark, tmp_path):
    query_fns = [corpus_pipeline.run, *expected_rows(), queries.top_inner_products]
    assert not any(run_queries_concurrently(spark, write_corpus(tmp_path), query_fns))


def test_top_inner_products_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_inner_products,
        sample_dir,
        queries.top_inner_products(spark, sample_dir),
    )


def test_pipeline_applies_all_stages_and_resumes_after_partial_run(
    spark, tmp_path, out_dir, monkeypatch
):
    original = generate_text(1, 300)
    passage = generate_text(2, 60)
    unique_texts = {seed: generate_text(seed, 150) for seed in range(10, 20)}
    cleaned_by_input = {
        original: original,
        f"{unique_texts[10]}:{passage}": f"{unique_texts.pop(10)}:",
        f"{passage};{unique_texts[11]}": f";{unique_texts.pop(11)}",
        f"{unique_texts[12]} {SECRET} end": f"{unique_texts.pop(12)} [REDACTED] end",
    } | {text: text for text in [*unique_texts.values(), generate_text(3, 30_000)]}
    dropped_texts = [
        original,
        original + " and more",
        None,
        "",
        "12 34",
        "Это совсем другой язык",
    ]
    data_dir = write_corpus(tmp_path, [*cleaned_by_input, *dropped_texts[:-1]])
    extra_docs = pa.Table.from_pylist(
        [{"doc_id": 99, "text": dropped_texts[-1]}, {"text": generate_text(4, 50)}],
        SCHEMAS["documents"],
    )
    base_docs = pq.read_table(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.concat_tables([base_docs, base_docs.slice(5, 1), extra_docs]),
        f"{data_dir}/documents.parquet",
    )

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:4])
    cleaned_df = corpus_pipeline.run(spark, data_dir, out_dir)
    assert cleaned_df.columns == SCHEMAS["documents"].names
    expected = [
        (doc_id, text, "xx", None, len(text))
        for doc_id, text in enumerate(cleaned_by_input.values())
    ]
    assert sorted(cleaned_df.collect()) == expected

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in stages[:4]] + stages[4:]
    )
    pieces = sorted(corpus_pipeline.run(spark, data_dir, out_dir).collect())
    expected_ids = [
        token
        for ids in reference_token_ids(WORD_BPE, cleaned_by_input.values())
        for token in [*ids, 1]
    ]
    assert unpack_token_ids(b"".join(piece.ids for piece in pieces)) == expected_ids
