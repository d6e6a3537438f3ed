"""Parse landed JSON files into validated, flat, typed coin rows. Parsing needs no shuffle, so it supports streaming."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, length, max_by, struct, when

from planchet.functions.dates import full_date, partial_year
from planchet.functions.json import (
    parse_object,
    quote_non_integer_numbers,
    to_json_if_truthy,
)
from planchet.functions.numbers import face_value, face_value_warning, round_to_decimal
from planchet.functions.sharing import with_pushdown_barrier
from planchet.functions.text import is_non_empty, join_tags
from planchet.schemas import COINS, ISSUERS, MAX_API_ID, MINTS, Field
from planchet.sources.landing import is_type_file, read_landing_for_parsing

VERDICT_OK = "ok"

# Numbers are read as strings so that a value that overflows its column can be distinguished from a missing one.
DOCUMENT_SCHEMA = """
    id string, url string, title string, category string, min_year string, max_year string,
    issuer struct<code string, name string, wikidata_id string>,
    value struct<text string, numeric_value string, currency struct<name string>>,
    weight string, size string, thickness string, shape string, orientation string,
    composition struct<text string>, technique struct<text string>,
    demonetization struct<is_demonetized variant, demonetization_date string>,
    obverse struct<picture string>, reverse struct<picture string>,
    comments string, tags array<string>, mints array<struct<id string, name string>>
"""

# Coin text columns that are copied verbatim, mapped to their field paths in the document.
TEXT_PATHS = {
    "url": "url",
    "title": "title",
    "category": "category",
    "value_text": "value.text",
    "currency_name": "value.currency.name",
    "shape": "shape",
    "composition": "composition.text",
    "technique": "technique.text",
    "orientation": "orientation",
    "obverse_picture": "obverse.picture",
    "reverse_picture": "reverse.picture",
    "comments": "comments",
}
YEAR_COLUMNS = ("min_year", "max_year")
MEASURE_COLUMNS = ("weight", "size", "thickness")


def with_parsed_document(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a new ``doc`` column, which is null unless the input is a single valid JSON object."""
    quoted_json = quote_non_integer_numbers(
        col(json_col), "numeric_value", *MEASURE_COLUMNS
    )
    return df.withColumn(
        "doc", with_pushdown_barrier(parse_object(quoted_json, DOCUMENT_SCHEMA))
    )


def demonetized_flag() -> Column:
    """Return the ``demonetized`` value to store for ``doc``: 0 if missing, null, false, 0 or empty, otherwise 1."""
    return (
        to_json_if_truthy(col("doc.demonetization.is_demonetized"))
        .isNotNull()
        .cast("tinyint")
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each type file in ``files`` (``path``, ``content``) into one row.

    Each row has the ``path``, every coins column that is derived from the document, and:

    - ``verdict``: ``ok`` if the file can be loaded, otherwise the first validation rule that it fails;
    - ``issuer_code`` verbatim, and ``issuer``, a struct that is null unless both code and name are non-empty;
    - ``mints``: the mint references, as ``(api_mint_id, name)``, that have a key or a name;
    - ``raw_value``, ``value_warning`` and ``raw_date``: the face value and date before cleaning.

    ``raw_json`` is the original file content, so unknown keys and full numeric precision are preserved.
    """
    return with_parsed_document(files.filter(is_type_file("path")), "content").select(
        "path", *_parsed_columns()
    )


def read_documents(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the type files at ``landing_path`` and parse them with :func:`parse_documents`."""
    return parse_documents(read_landing_for_parsing(spark, landing_path))


def filter_loadable(documents: DataFrame) -> DataFrame:
    return documents.filter(col("verdict") == VERDICT_OK)


def filter_rejected(documents: DataFrame) -> DataFrame:
    """The files that cannot be loaded, as the quarantine keeps them."""
    return documents.filter(col("verdict") != VERDICT_OK).select(
        "path", col("raw_json").alias("content"), "verdict"
    )


def get_latest_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the last loadable document per ``api_id``, ordered by path, as the struct ``latest``."""
    return (
        filter_loadable(documents)
        .groupBy("api_id")
        .agg(max_by(struct(*columns), "path").alias("latest"))
    )


@cache
def _parsed_columns() -> list[Column]:
    parsed_id = col("doc.id").try_cast("bigint")
    raw_value = col("doc.value.numeric_value")
    raw_date = col("doc.demonetization.demonetization_date")
    issuer = col("doc.issuer").cast(
        "struct<api_code string, name string, wikidata_id string>"
    )
    mint_refs = col("doc.mints").cast("array<struct<api_mint_id string, name string>>")
    columns = {
        "api_id": when(parsed_id.between(0, MAX_API_ID), parsed_id),
        **{column: col(f"doc.{path}") for column, path in TEXT_PATHS.items()},
        **{
            column: col(f"doc.{column}").try_cast(COINS[column].type)
            for column in YEAR_COLUMNS
        },
        **{
            column: round_to_decimal(col(f"doc.{column}"), COINS[column].type)
            for column in MEASURE_COLUMNS
        },
        "raw_value": raw_value,
        "value_numeric": face_value(raw_value),
        "value_warning": face_value_warning(raw_value),
        "demonetized": demonetized_flag(),
        "raw_date": raw_date,
        "demonetization_date": full_date(raw_date),
        "demonetization_year": partial_year(raw_date),
        "tags": join_tags("doc.tags"),
        "raw_json": col("content"),
        "issuer_code": col("doc.issuer.code"),
        "issuer": when(
            is_non_empty("doc.issuer.code") & is_non_empty("doc.issuer.name"), issuer
        ),
        "mints": F.filter(
            mint_refs,
            lambda mint: mint["api_mint_id"].isNotNull() | is_non_empty(mint["name"]),
        ),
    }
    return [
        value.alias(name)
        for name, value in {"verdict": _validation_verdict(columns), **columns}.items()
    ]


def _validation_verdict(columns: dict[str, Column]) -> Column:
    def is_too_long(text: Column, field: Field) -> Column:
        return length(text) > field.width

    def is_mint_too_long(mint: Column) -> Column:
        return is_too_long(mint["id"], MINTS["api_mint_id"]) | is_too_long(
            mint["name"], MINTS["name"]
        )

    oversize_checks = [
        *(
            is_too_long(columns[name], COINS[name])
            for name in TEXT_PATHS
            if COINS[name].width
        ),
        *(
            col(f"doc.{name}").isNotNull() & columns[name].isNull()
            for name in YEAR_COLUMNS + MEASURE_COLUMNS
        ),
        *(
            is_too_long(columns["issuer"][field.name], field)
            for field in ISSUERS.fields
            if field.width
        ),
        exists("doc.mints", is_mint_too_long),
    ]
    return (
        when(col("doc").isNull(), "bad_json")
        .when(columns["api_id"].isNull(), "bad_id")
        .when(exists("doc.tags", lambda tag: tag.isNull()), "null_tag")
        .when(
            exists(
                "doc.mints", lambda mint: mint["id"].isNotNull() & mint["name"].isNull()
            ),
            "nameless_mint",
        )
        .when(reduce(or_, oversize_checks), "oversize")
        .otherwise(VERDICT_OK)
    )
