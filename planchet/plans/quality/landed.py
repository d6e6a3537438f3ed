"""Data quality checks on the landed files, standalone or against the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, exists, lit, when

from planchet.functions.text import collate_ci_ai
from planchet.operators.documents import (
    get_latest_documents,
    filter_loadable,
    read_documents,
)
from planchet.operators.json_profile import profile_json_fields
from planchet.operators.ordering import collapse_streaks
from planchet.operators.skew import flag_matches
from planchet.sources.landing import (
    is_type_file,
    get_landed_ids,
    read_landing_for_parsing,
    read_landing,
)
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Replace, Warehouse

COMPARED_COLUMNS = (
    "title",
    "category",
    "min_year",
    "max_year",
    "weight",
    "tags",
    "demonetized",
)
VERSIONED_COLUMNS = ("title", "min_year", "max_year", "weight")


def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning one row per stored value that the coin's latest document would overwrite.

    Values are compared exactly and returned as strings. New coins and stored coins without a document are excluded.
    """
    latest_documents = get_latest_documents(
        read_documents(spark, data_dir), *COMPARED_COLUMNS
    )
    stack_args = ", ".join(
        f"'{column}', string({column}), string(latest.{column})"
        for column in COMPARED_COLUMNS
    )
    return (
        Warehouse(spark, data_dir)["coins"]
        .join(latest_documents, "api_id")
        .selectExpr(
            "api_id",
            f"stack({len(COMPARED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def stale_mint_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coin-mint links missing from the coin's latest document, matching by key, or by name if it has no key.

    Loads only append links, so stale links remain until they are removed manually.
    """
    catalog = Warehouse(spark, data_dir)
    latest_documents = get_latest_documents(read_documents(spark, data_dir), "mints")

    def matches_stored_mint(mint_ref: Column) -> Column:
        name_matches = collate_ci_ai(mint_ref["name"]) == collate_ci_ai("mint_name")
        key_matches = collate_ci_ai(mint_ref["api_mint_id"]) == collate_ci_ai(
            "api_mint_id"
        )
        return when(mint_ref["api_mint_id"].isNull(), name_matches).otherwise(
            key_matches
        )

    return (
        catalog["coins"]
        .selectExpr("id AS coin_id", "api_id")
        .join(latest_documents, "api_id")
        .join(catalog["coin_mints"], "coin_id")
        .join(
            catalog["mints"].selectExpr(
                "id AS mint_id", "api_mint_id", "name AS mint_name"
            ),
            "mint_id",
        )
        .filter(~coalesce(exists("latest.mints", matches_stored_mint), lit(False)))
        .select("api_id", "mint_id", "mint_name")
        .distinct()
    )


def refetch_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that appear in a landed file name but not in any loadable document.

    A crawl treats these ids as downloaded and never retries them. Their files may be truncated, empty, an error page,
    or a document for a different id.
    """
    loadable_ids = (
        filter_loadable(read_documents(spark, data_dir)).select("api_id").distinct()
    )
    corrupt_ids = get_landed_ids(read_landing(spark, data_dir)).join(
        loadable_ids, "api_id", "left_anti"
    )
    return flag_matches(
        corrupt_ids, Warehouse(spark, data_dir)["coins"], ["api_id"], "in_catalog"
    )


def coin_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each coin's version history (SCD Type 2) from its repeated downloads and write it to ``coin_versions``.

    A new version starts when the title, years or weight change between consecutive documents. ``to_path`` is the start
    of the next version, and is null for the current version.
    """
    documents = materialize(
        filter_loadable(read_documents(spark, data_dir)).select(
            "api_id", "path", *VERSIONED_COLUMNS
        )
    )
    history = collapse_streaks(
        documents, "api_id", "path", VERSIONED_COLUMNS
    ).selectExpr(
        "api_id",
        "int(streak_no) AS version_no",
        "starts_at AS from_path",
        "next_starts_at AS to_path",
        *VERSIONED_COLUMNS,
        "length AS document_count",
    )
    output = Warehouse.output(spark, out_dir)
    output.commit({"coin_versions": Replace(history)})
    return output["coin_versions"]


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the landed documents by JSON type to detect schema drift.

    The loader reads a fixed set of fields and would not detect new keys or type changes. Paths such as ``mints[].id``
    refer to array elements, and an explicit null counts as a value.
    """
    return profile_json_fields(
        read_landing_for_parsing(spark, data_dir).filter(is_type_file("path")),
        "content",
    )
