"""Detect likely data errors: duplicate coins and weight outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from planchet.functions.text import collate_ci_ai
from planchet.operators.skew import lookup
from planchet.operators.statistics import with_median
from planchet.sources.warehouse import Warehouse


def duplicate_coin_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins with the same issuer, first year, diameter and title, along with each group's lowest source id.

    Exact duplicates are pre-aggregated to one row per title spelling. Only those rows are compared ignoring case and
    accents, and the group statistics are then joined back, which avoids pairwise comparisons at any group size.
    """
    coins = Warehouse(spark, data_dir)["coins"].filter(
        "issuer_id IS NOT NULL AND min_year IS NOT NULL AND title != ''"
    )
    coins = coins.withColumn("any_size", expr("coalesce(string(size), '')"))
    match_keys = ["issuer_id", "min_year", "any_size"]
    spellings = coins.groupBy(*match_keys, "title").agg(
        F.min("api_id").alias("lowest"), count("*").alias("copies")
    )
    group_window = Window.partitionBy(*match_keys, collate_ci_ai("title"))
    groups = spellings.withColumns(
        {
            "keeper_api_id": F.min("lowest").over(group_window),
            "group_size": F.sum("copies").over(group_window),
        }
    )
    duplicates = lookup(
        coins, groups.filter("group_size > 1"), [*match_keys, "title"], "inner"
    )
    return duplicates.select("api_id", "title", "keeper_api_id", "group_size")


def weight_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0, min_group: int = 10
) -> DataFrame:
    """Return coins whose density is more than ``factor`` times above or below the median for their composition.

    Density is in grams per cubic centimeter, modeling the coin as a cylinder. Compositions with fewer than
    ``min_group`` coins are skipped because the sample is too small.
    """
    measured_coins = Warehouse(spark, data_dir)["coins"].filter(
        "composition IS NOT NULL AND weight IS NOT NULL AND size > 0 AND thickness > 0"
    )
    densities = measured_coins.selectExpr(
        "id",
        "api_id",
        "trim(lower(composition)) AS composition",
        "4000 * double(weight) / (pi() * double(size * size) * double(thickness)) AS density",
    )
    density = col("density")
    median = col("median")
    return (
        with_median(densities, "composition", "density", unique="id")
        .filter(
            (col("group_size") >= min_group)
            & ((density > median * factor) | (density < median / factor))
        )
        .selectExpr("api_id", "composition", "density", "median AS median_density")
    )
