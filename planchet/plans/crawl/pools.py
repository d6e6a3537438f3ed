"""Jobs that build and analyse the pools of ids discovered by crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from planchet.operators.discovery import (
    TARGET_POOL_SIZE,
    MAX_STALE_PAGES,
    MIN_POOL_SIZE,
    get_first_listings,
    compute_pool_growth,
    find_stalls,
    add_fallback_pages,
)
from planchet.operators.responses import LISTING_KINDS, parse_listings, explode_listings
from planchet.sources.landing import read_api_calls
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Replace, Warehouse

# 2^14 registers: at most 16 kB per day, for a standard error of 0.8 percent.
_SKETCH_BITS = 14


def read_listings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the successful sampled pages and fallback pages, parsed once and materialized for reuse."""
    listings = parse_listings(read_api_calls(spark, data_dir), *LISTING_KINDS)
    listings = materialize(listings.select("kind", "run_id", "call_seq", "page", "ids"))
    return listings.filter("kind = 'page'"), listings.filter("kind = 'fallback'")


def discovered_id_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids on each run's sampled pages, with the first call that lists each and its mention count.

    :mod:`planchet.operators.responses` handles the different listing formats. Duplicate calls are counted once.
    """
    pages = (
        parse_listings(read_api_calls(spark, data_dir), "page")
        .select("run_id", "call_seq", "ids")
        .distinct()
    )
    return (
        pages.withColumn("api_id", explode("ids"))
        .groupBy("run_id", "api_id")
        .agg(F.min("call_seq").alias("first_seq"), count("*").alias("mentions"))
    )


def discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new ids and the cumulative pool size for each sampled page of each run.

    Pages are ordered by ``call_seq``. A curve that flattens early indicates that the crawl is spending requests on ids
    it has already discovered.
    """
    return compute_pool_growth(
        get_first_listings(parse_listings(read_api_calls(spark, data_dir), "page"))
    ).drop("streak")


def discovery_stall(
    spark: SparkSession, data_dir: str, patience: int = MAX_STALE_PAGES
) -> DataFrame:
    """Count consecutive pages without a new id at each sampled page, and flag where each run should have stopped.

    ``stop_here`` marks a run's first page whose ``streak`` exceeds ``patience``. Failed calls neither extend nor reset
    a streak.
    """
    pool_growth = compute_pool_growth(
        get_first_listings(parse_listings(read_api_calls(spark, data_dir), "page"))
    )
    stalls = find_stalls(pool_growth, patience).selectExpr(
        "run_id", "stall_seq AS call_seq", "true AS stop_here"
    )
    flagged_pages = pool_growth.join(stalls, ["run_id", "call_seq"], "left").fillna(
        {"stop_here": False}
    )
    return flagged_pages.select("run_id", "call_seq", "streak", "stop_here")


def top_up_pool(
    spark: SparkSession,
    data_dir: str,
    min_size: int = MIN_POOL_SIZE,
    target_size: int = TARGET_POOL_SIZE,
) -> DataFrame:
    """Extend small pools with fallback pages and return each run's pool, with the page that added each id.

    If a pool has fewer than ``min_size`` ids, whole unfiltered pages are added in page order until it exceeds
    ``target_size``. ``fallback_page`` is null for ids found on the sampled pages.
    """
    pages, fallback_pages = read_listings(spark, data_dir)
    sampled_ids = materialize(
        pages.selectExpr("run_id", "explode(ids) AS api_id").distinct()
    )
    return add_fallback_pages(sampled_ids, fallback_pages, min_size, target_size)


def approx_discovered_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct listed ids.

    The ``daily_id_sketches`` table stores one HyperLogLog sketch per day, so any date range can be counted later
    without rescanning the calls.
    """
    listed_ids = explode_listings(
        read_api_calls(spark, data_dir).filter("called_at IS NOT NULL"), *LISTING_KINDS
    )
    by_day = listed_ids.groupBy(col("called_at").cast("date").alias("call_day"))
    output = Warehouse.output(spark, out_dir)
    output.commit(
        {
            "daily_id_sketches": Replace(
                by_day.agg(hll_sketch_agg("api_id", _SKETCH_BITS).alias("sketch"))
            )
        }
    )

    # An unpartitioned window is safe here: there is one row per calendar day, regardless of call volume.
    cumulative_window = Window.orderBy("call_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return output["daily_id_sketches"].select(
        "call_day",
        hll_sketch_estimate("sketch").alias("day_ids"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "ids_to_date"
        ),
    )
