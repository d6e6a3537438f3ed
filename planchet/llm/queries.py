"""Queries that run each operator on a full table in a data directory, hashing large outputs so runs can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from planchet.llm import bpe, language_id
from planchet.llm.credentials import DETECTORS, find_credentials
from planchet.llm.cross_polytope import find_near_duplicate_vectors
from planchet.llm.kd_search import search_top_k
from planchet.llm.minhash import MinHashConfig, find_near_duplicates
from planchet.llm.packing import pack_documents
from planchet.llm.repeats import find_repeats, strip_repeated_bytes
from planchet.llm.token_store import write_token_store
from planchet.llm.tokenizing import vocabulary_path
from planchet.llm.vectors import is_finite
from planchet.sources.landing import repartition_if_small
from planchet.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced 2048-token sequences (EOS id 1) and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, vocabulary_path(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    tokenizer_path = vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        _read_documents(spark, data_dir), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans covered by repeated 200-byte substrings per document, and hash the remaining bytes."""
    n_removed = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(strip_repeated_bytes(col("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store (EOS id 2) and read them back through its index."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    store = write_token_store(
        docs, tokenizer_path, end_id=2, location=out_dir or new_scratch_path(spark)
    )
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of each high-confidence secret kind, a digest of their spans, and all reported spans.

    Spans are formatted as ``kind:start:end`` and cover the full match. ``n_linked`` counts parts of multipart
    credentials.
    """
    findings = find_credentials(_read_documents(spark, data_dir))
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.is_weak]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("credentials").alias("spans"),
        size(F.filter("credentials", lambda span: span["is_linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its duplicate group, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, after quantizing down to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantized = transform("embedding", lambda value: floor(256 * value.cast("double")))
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language and score, using a model trained without the ``held_out`` third of the data."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_docs = read_table(spark, data_dir, "documents").filter(~is_held_out)
    model = language_id.train_language_model(
        train_docs, vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    predictions = language_id.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group at a word-bigram similarity of 0.8, and whether it is retained."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=2, threshold=0.8)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return repartition_if_small(docs.select("doc_id", "text"), "doc_id", scan=docs)
