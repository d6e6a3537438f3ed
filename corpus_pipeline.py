"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the document schema. This script is part of :mod:`planchet.llm`.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from planchet.llm import language_id
from planchet.llm.credentials import redact_credentials
from planchet.llm.minhash import MinHashConfig, drop_near_duplicates
from planchet.llm.packing import pack_documents
from planchet.llm.queries import PIECE_VOCABULARY, WORD_TOKENIZER, read_table
from planchet.llm.repeats import remove_repeats
from planchet.llm.steps import eager_shuffle_cleanup
from planchet.llm.tokenizing import vocabulary_path
from planchet.session import build_session
from planchet.sources.folders import HadoopFolder
from planchet.sources.scratch import new_scratch_path, temporary_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts that it cannot classify confidently.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are scored like any other.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs, vocabulary_path(PIECE_VOCABULARY))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Duplicate rows are kept once and rows with a null ``doc_id`` are dropped. Texts without words never match others.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of every duplicated 200-byte substring, and drop documents that become blank.

    Null, empty and shorter texts are left unchanged.
    """
    return remove_repeats(docs, min_bytes=200)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, and the weak matches linked to them, with a redaction marker. No rows are dropped."""
    return redact_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into cost-balanced 2048-token sequences. Id 1 ends every text, even a null one."""
    return pack_documents(
        docs, vocabulary_path(WORD_TOKENIZER), end_id=1, capacity=2048
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the segments of the packed sequences.

    Each stage writes its output to its own directory under ``out_dir``, and the next stage reads it back. ``out_dir``
    defaults to a new directory under ``spark.checkpoint.dir``. Rerunning with the same ``out_dir`` resumes after the
    last completed stage.
    """
    output_folder = HadoopFolder(spark, out_dir or new_scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        success_marker = f"{stage_number}_{name}.done"
        if not output_folder.exists(success_marker):
            attempt_dir = f"{stage_number}_{name}-{uuid.uuid4().hex[:12]}"
            with eager_shuffle_cleanup(spark), temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(output_folder / attempt_dir)
            output_folder.publish_text(success_marker, attempt_dir)
        docs = spark.read.parquet(
            output_folder / output_folder.read_text(success_marker)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args()
    packed_df = run(build_session(args.master), args.data_dir, args.out_dir)
    summary_exprs = [
        "count_if(start = 0) AS documents",
        "count_if(offset = 0) AS sequences",
        "sum(length) AS tokens",
    ]
    packed_df.selectExpr(summary_exprs).show()


if __name__ == "__main__":
    main()
