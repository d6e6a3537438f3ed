"""Crawl id discovery: id pool growth, stall detection, fallback pages, and sampling of the ids to fetch.

Every function processes all runs at once, and none requires a whole run to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from planchet.functions.numbers import seeded_random
from planchet.operators.ordering import with_row_number, with_running_aggregates
from planchet.operators.rows import union_all
from planchet.operators.skew import lookup, top_n_per_group
from planchet.sources.landing import get_landed_ids
from planchet.sources.scratch import materialize

# Crawl limits. Sampling stops after more than MAX_STALE_PAGES consecutive pages without a new id. A pool with fewer
# than MIN_POOL_SIZE ids is extended with fallback pages 1 to FALLBACK_PAGES until it exceeds TARGET_POOL_SIZE. A run
# may send REQUEST_BUDGET requests, leaves RESERVED_REQUESTS of them unused, and fetches at most FETCH_TARGET documents.
MAX_STALE_PAGES = 40
MIN_POOL_SIZE = 200
TARGET_POOL_SIZE = 1000
FALLBACK_PAGES = 20
REQUEST_BUDGET = 2000
RESERVED_REQUESTS = 2
FETCH_TARGET = 1800


def get_first_listings(pages: DataFrame) -> DataFrame:
    """Return the first ``call_seq`` that lists each ``api_id`` in the pages' ``ids``, per ``run_id``.

    Each page also gets a sentinel row with a null ``api_id``, which retains pages with no new ids without reparsing.
    """
    listings = pages.selectExpr(
        "run_id", "call_seq", "explode(array_append(ids, NULL)) AS api_id"
    )
    sentinel_key = when(col("api_id").isNull(), col("call_seq")).alias("_page")
    return (
        listings.groupBy("run_id", "api_id", sentinel_key)
        .agg(F.min("call_seq").alias("call_seq"))
        .drop("_page")
    )


def compute_pool_growth(first_listings: DataFrame) -> DataFrame:
    """Compute each page's ``new_ids`` and the running ``pool_size`` and ``streak`` from :func:`get_first_listings`.

    ``streak`` is the number of consecutive pages without a new id, up to and including the current page.
    """
    pages = first_listings.groupBy("run_id", "call_seq").agg(
        count("api_id").alias("new_ids")
    )
    page_no = col("page_no")
    new_ids = col("new_ids")
    growth_df = with_running_aggregates(
        with_row_number(pages, ["run_id", "call_seq"], "page_no"),
        ["run_id"],
        "page_no",
        pool_size=(F.sum, new_ids),
        before_run=(F.min, page_no - 1),
        last_fruitful=(F.max, when(new_ids > 0, page_no)),
    )
    streak = page_no - coalesce("last_fruitful", "before_run")
    return growth_df.select(
        "run_id", "call_seq", "new_ids", "pool_size", streak.alias("streak")
    )


def find_stalls(
    growth_df: DataFrame, max_stale_pages: int = MAX_STALE_PAGES
) -> DataFrame:
    """Return ``stall_seq`` for each stalled run: the first page whose streak exceeds ``max_stale_pages``."""
    return (
        growth_df.filter(col("streak") > max_stale_pages)
        .groupBy("run_id")
        .agg(F.min("call_seq").alias("stall_seq"))
    )


def add_fallback_pages(
    pool: DataFrame,
    fallbacks: DataFrame,
    min_size: int = MIN_POOL_SIZE,
    target_size: int = TARGET_POOL_SIZE,
) -> DataFrame:
    """Add whole fallback pages to each pool with fewer than ``min_size`` ids, until it exceeds ``target_size``.

    ``pool`` must be unique on ``run_id`` and ``api_id``, and is scanned several times. The result also has
    ``fallback_page``, the page that added each id.
    """
    pool_sizes = materialize(pool.groupBy("run_id").agg(count("*").alias("start_size")))
    eligible_pages = fallbacks.filter(col("page").between(1, FALLBACK_PAGES)).join(
        pool_sizes, "run_id", "left"
    )
    candidates = (
        eligible_pages.fillna(0, "start_size")
        .filter(col("start_size") < min_size)
        .withColumn("api_id", explode("ids"))
    )
    small_pools = pool.join(
        pool_sizes.filter(col("start_size") < min_size), "run_id", "left_semi"
    )
    new_ids = (
        candidates.groupBy("run_id", "api_id")
        .agg(
            F.min(struct("page", "call_seq")).alias("call"),
            F.min("start_size").alias("start_size"),
        )
        .join(small_pools, ["run_id", "api_id"], "left_anti")
    )
    # Ids from the same call tie, so their rank is one more than the number of ids added by earlier calls.
    added_ids = top_n_per_group(new_ids, ["run_id"], ["call"], target_size + 1).filter(
        col("start_size") + col("rank") - 1 <= target_size
    )
    return union_all(
        [pool, added_ids.selectExpr("run_id", "api_id", "call.page AS fallback_page")]
    )


def pending(ids: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``api_id`` does not match the name of any landed file."""
    return lookup(ids, get_landed_ids(files).select("api_id"), "api_id", "left_anti")


def compute_fetch_allowances(
    calls: DataFrame, budget: int = REQUEST_BUDGET, target: int = FETCH_TARGET
) -> DataFrame:
    """Compute each run's ``requests_used``, excluding detail calls, and its remaining document fetch ``allowance``.

    Calls that failed with a network error never reached the API, so they do not count against the budget.
    """
    charged_call_seq = when(
        col("status").isNotNull() & (col("kind") != "detail"), col("call_seq")
    )
    usage_df = calls.groupBy("run_id").agg(
        count_distinct(charged_call_seq).alias("requests_used")
    )
    remaining = budget - RESERVED_REQUESTS - col("requests_used")
    return usage_df.withColumn(
        "allowance", greatest(lit(0), least(remaining, lit(target)))
    )


def sample_fetches(
    candidates: DataFrame, runs: DataFrame, target: int, seed: int
) -> DataFrame:
    """Sample up to ``allowance`` of each run's distinct candidates, capped at ``target`` and numbered by ``slot``."""
    sampled_df = top_n_per_group(
        candidates,
        ["run_id"],
        [seeded_random(seed, "run_id", "api_id"), "api_id"],
        target,
    )
    allowed_df = sampled_df.join(runs, "run_id").filter("rank <= allowance")
    return allowed_df.selectExpr("run_id", "rank AS slot", "api_id")
