"""Tag frequency analytics. Tags are trimmed, lowercased and deduplicated per coin before counting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from planchet.functions.text import tag_set
from planchet.operators.overview import select_issuer_names
from planchet.operators.skew import top_n_per_group
from planchet.sources.warehouse import Warehouse

# Tracking this many tags bounds the sketch's count error at 0.04 percent of all tag occurrences.
_MAX_TRACKED_TAGS = 10_000


def top_tags_per_issuer(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each issuer's most frequent tags and the share of its coins with each. Ties are broken by tag, ascending."""
    catalog = Warehouse(spark, data_dir)
    coins = catalog["coins"].filter("issuer_id IS NOT NULL")
    coin_tags = coins.select("issuer_id", explode(tag_set("tags")).alias("tag"))
    tag_counts = coin_tags.groupBy("issuer_id", "tag").agg(
        count("*").alias("coin_count")
    )
    return (
        top_n_per_group(tag_counts, ["issuer_id"], [-col("coin_count"), "tag"], top)
        .join(coins.groupBy("issuer_id").agg(count("*").alias("coins")), "issuer_id")
        .join(select_issuer_names(catalog["issuers"]), "issuer_id")
        .selectExpr(
            "issuer_id",
            "rank AS tag_rank",
            "issuer_name",
            "tag",
            "coin_count",
            "coin_count / coins AS coin_share",
        )
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Return the tags that make up roughly ``min_share`` or more of all tag occurrences, with estimated counts.

    A fixed-size frequent-items sketch is built in a single pass, so the long tail of rare tags is never shuffled.
    """
    coin_tags = Warehouse(spark, data_dir)["coins"].select(
        explode(tag_set("tags")).alias("tag")
    )
    k = math.ceil(1 / min_share)
    top_k = coin_tags.selectExpr(
        f"approx_top_k(tag, {k}, {max(_MAX_TRACKED_TAGS, 10 * k)}) AS top",
        "count(*) AS uses",
    )
    tag_counts = top_k.selectExpr("inline(top) AS (tag, coin_count)", "uses")
    return tag_counts.filter(col("coin_count") >= min_share * col("uses")).drop("uses")
