"""Small test corpora and helpers. All text is synthetic."""

import random

import numpy as np
from tokenizers import Tokenizer

from planchet.llm.queries import BYTE_TOKENIZER, PIECE_VOCABULARY, WORD_TOKENIZER
from planchet.llm.tokenizing import vocabulary_path

WORD_BPE, BYTE_BPE, PIECES = map(
    vocabulary_path, (WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_VOCABULARY)
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n",
    "a",
    "Don't   stop; they'll've gone.. 'tis 12,345.6 o'clock?!'s  \n\n next ",
    "ΟΔΟΣ İstanbul straße é J̌ ́x 中文没有空格 🪙🪙   wide gap\x1c\x85end",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>  <|endoftext|><|endoftext|>'s <|endof",
    "\x00nul\x7f",
    "a" * 3001,
    "ab " * 20_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "row",
    "rest",
    "start",
    "ids",
    "bucket",
    "kept",
    "repeats",
    "credentials",
    "a.b",
]


def make_documents_df(spark, texts, partitions=2):
    """Build documents from ``(doc_id, text)`` pairs or plain texts, with extra columns to expose name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        partitions
    )
    return docs_df.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def make_embeddings_df(spark, rows, element_type="float"):
    vectors_df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)
    return vectors_df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("id", "vector", "shard", "score", "kept")),
    )


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
