"""Join keys and helpers for joining findings from document text back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, xxhash64

# ``id`` is the doc_id, or a hash of the text if doc_id is null. ``version`` distinguishes texts with the same id.
DOC_KEY = ["id", "version"]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOC_KEY` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        *_key_columns(col("doc_id"), col("text")),
        _coalesce_text(col("text")).alias("text"),
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join wide document rows to their narrow findings, using a shuffle hash join to avoid sorting the text.

    Findings grow with the corpus and have no size bound, so they are never broadcast. A test run on a small corpus
    therefore uses the same plan as a large one.
    """
    return docs.join(findings.hint("shuffle_hash"), on, how)


def attach_findings(
    docs: DataFrame, findings: DataFrame, column_name: str, array_type: str
) -> DataFrame:
    """Add an array column from ``findings`` (one row per :data:`DOC_KEY`). Unmatched documents get an empty array."""
    keyed = docs.drop(column_name).select(
        struct("*").alias("row"), *_key_columns(col("doc_id"), col("text"))
    )
    keyed = join_findings(keyed, findings, DOC_KEY, "left")
    return keyed.select(
        "row.*", coalesce(column_name, array().cast(array_type)).alias(column_name)
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``rest`` struct that protects all other columns from being overwritten."""
    non_text_columns = [
        col(_quote_identifier(name)) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*non_text_columns).alias("rest"))


def unwrap_documents(
    wrapped: DataFrame, original: DataFrame, edited_text: Column | None = None
) -> DataFrame:
    """Reverse :func:`wrap_documents`. A non-null ``edited_text`` replaces ``text`` and updates ``n_chars``."""
    columns = {
        name: col("text") if name == "text" else col("rest")[name]
        for name in original.columns
    }
    if edited_text is not None:
        # Use a separate projection; otherwise a lambda in ``edited_text`` would resolve ``text`` to the new value.
        wrapped = wrapped.withColumn("edited", edited_text)
        columns["text"] = coalesce("edited", "text")
        if "n_chars" in columns:
            length = F.length("edited").cast(original.schema["n_chars"].dataType)
            columns["n_chars"] = coalesce(length, columns["n_chars"])
    return wrapped.select(*(column.alias(name) for name, column in columns.items()))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _key_columns(doc_id: Column, text: Column) -> list[Column]:
    text = _coalesce_text(text)
    return [
        coalesce(doc_id.cast("long"), xxhash64(text)).alias("id"),
        F.hash(text).alias("version"),
    ]


def _coalesce_text(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))
