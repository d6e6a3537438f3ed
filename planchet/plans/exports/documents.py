"""Export the catalogue as nested JSON documents in the loader's input schema."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    nullif,
    split,
    struct,
    to_json,
    when,
)

from planchet.operators.documents import (
    MEASURE_COLUMNS,
    TEXT_PATHS,
    YEAR_COLUMNS,
    with_parsed_document,
)
from planchet.operators.skew import lookup
from planchet.sources.landing import type_file_name
from planchet.sources.warehouse import Replace, Warehouse


def export_catalog_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every stored coin, including manual edits, as a JSON document and return the documents read back.

    ``out_dir`` can be used as a landing directory, so the catalogue can be shared and loaded elsewhere. Local ids,
    timestamps, nulls, empty objects and arrays, and dangling references are omitted.
    """
    catalog = Warehouse(spark, data_dir)
    export = Warehouse.side_output(spark, out_dir, data_dir)
    issuers = catalog["issuers"].selectExpr(
        "id AS issuer_id", "struct(api_code AS code, name, wikidata_id) AS issuer"
    )
    mints = catalog["mints"].selectExpr(
        "id AS mint_id", "struct(api_mint_id AS id, name) AS mint"
    )
    mints_by_coin = (
        catalog["coin_mints"]
        .distinct()
        .join(mints, "mint_id")
        .groupBy(col("coin_id").alias("id"))
    )
    mints_by_coin = mints_by_coin.agg(
        expr("sort_array(collect_list(struct(mint_id, mint))).mint AS mints")
    )
    coins = lookup(
        catalog["coins"].join(issuers, "issuer_id", "left"), mints_by_coin, "id"
    )

    content = to_json(
        _build_nested_struct(_document_fields()), {"ignoreNullFields": "true"}
    ).alias("content")
    path = type_file_name(col("api_id")).alias("path")
    files = coins.select(
        path, expr("CAST(NULL AS timestamp_ntz) AS landed_at"), content
    )
    export.commit({"type_files": Replace(files, "json")})
    return with_parsed_document(export["type_files"], "content").selectExpr(
        "bigint(doc.id) AS api_id",
        "path AS file_name",
        "doc.title",
        "doc.issuer.code AS issuer_code",
        "doc.demonetization.demonetization_date",
        "coalesce(array_size(doc.tags), 0) AS tag_count",
        "coalesce(array_size(doc.mints), 0) AS mint_count",
        "content",
    )


def _document_fields() -> dict[str, Column]:
    """Map each dotted document path to the column expression for its value."""
    year = col("demonetization_year").cast("int")
    year_only_date = when(
        year.isNotNull(),
        format_string("%s%04d-00-00", when(year < 0, "-").otherwise(""), F.abs(year)),
    )
    return {
        "id": col("api_id"),
        **{path: col(column) for column, path in TEXT_PATHS.items()},
        **{
            column: col(column)
            for column in (*YEAR_COLUMNS, *MEASURE_COLUMNS, "issuer", "mints")
        },
        "value.numeric_value": col("value_numeric"),
        "demonetization.is_demonetized": col("demonetized") != 0,
        "demonetization.demonetization_date": coalesce(
            col("demonetization_date").cast("string"), year_only_date
        ),
        "tags": split(nullif("tags", lit("")), ","),
    }


def _build_nested_struct(fields: dict[str, Column]) -> Column:
    """Build a nested struct from columns keyed by dotted path. The struct is null if all of its values are null."""
    members = {}
    for key in dict.fromkeys(path.split(".")[0] for path in fields):
        subfields = {
            path.removeprefix(f"{key}."): value
            for path, value in fields.items()
            if path.startswith(f"{key}.")
        }
        members[key] = _build_nested_struct(subfields) if subfields else fields[key]
    any_not_null = reduce(or_, (value.isNotNull() for value in fields.values()))
    return when(
        any_not_null, struct(*(value.alias(key) for key, value in members.items()))
    )
