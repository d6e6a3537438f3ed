"""Denormalized view of coins with their issuers and mints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, get, sort_array, struct

from planchet.functions.sharing import bind_once
from planchet.functions.text import collate_ci_ai

OVERVIEW_COLUMNS = "coin_pk api_id title min_year max_year issuer_name mints value_text value_numeric".split()
MINT_SEPARATOR = "; "


def filter_issuers_by_code(issuers_df: DataFrame, code: str) -> DataFrame:
    return issuers_df.filter(collate_ci_ai("api_code") == code)


def select_issuer_names(issuers_df: DataFrame) -> DataFrame:
    """Select ``issuer_id`` and ``issuer_name`` for joining to coins."""
    return issuers_df.selectExpr("id AS issuer_id", "name AS issuer_name")


def select_mint_names(mints_df: DataFrame) -> DataFrame:
    """Select ``mint_id`` and ``mint_name`` for joining to links."""
    return mints_df.selectExpr("id AS mint_id", "name AS mint_name")


def canonicalize_mint_names(mints_df: DataFrame) -> DataFrame:
    """Map each distinct ``mint_name`` to its ``common_name``: the equivalent spelling that sorts first.

    Case- and accent-insensitive comparison is slow, so it runs once per name here, and the much larger link table
    compares plain strings.
    """
    spellings_df = select_mint_names(mints_df).select("mint_name").distinct()
    return spellings_df.withColumn(
        "common_name",
        F.min("mint_name").over(Window.partitionBy(collate_ci_ai("mint_name"))),
    )


def build_overview(
    coins_df: DataFrame, issuers_df: DataFrame, links_df: DataFrame, mints_df: DataFrame
) -> DataFrame:
    """Return one row per coin with its issuer name and its sorted, concatenated mint names (null if it has none).

    Names that differ only in case or accents are deduplicated, keeping the spelling that sorts first. Links are
    aggregated to one row per coin before the join, so the coin columns are neither duplicated nor grouped on.
    """
    named_links_df = links_df.join(select_mint_names(mints_df), "mint_id").join(
        canonicalize_mint_names(mints_df), "mint_name"
    )
    names = sort_array(collect_list(struct("common_name", "mint_name")))
    mints_by_coin_df = named_links_df.groupBy(col("coin_id").alias("id")).agg(
        bind_once(names, _concat_distinct_names).alias("mints")
    )
    return (
        coins_df.join(select_issuer_names(issuers_df), "issuer_id", "left")
        .join(mints_by_coin_df, "id", "left")
        .withColumnRenamed("id", "coin_pk")
        .select(OVERVIEW_COLUMNS)
    )


def _concat_distinct_names(names: Column) -> Column:
    """Deduplicate sorted (common name, spelling) pairs by common name, then sort and concatenate the spellings."""
    distinct_names = F.filter(
        names,
        lambda name, index: ~name["common_name"].eqNullSafe(
            get(names, index - 1)["common_name"]
        ),
    )
    return array_join(sort_array(distinct_names["mint_name"]), MINT_SEPARATOR)
