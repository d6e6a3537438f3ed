"""Jobs that plan a crawl's searches, sample result pages, and measure how effective strategies and retries are."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, expr, pmod, row_number

from planchet.functions.numbers import seeded_random, page_count
from planchet.operators.discovery import get_first_listings
from planchet.operators.ordering import collapse_streaks
from planchet.operators.responses import (
    issuer_codes,
    parse_listings,
    parse_response,
    extract_result_count,
    filter_successful_calls,
)
from planchet.operators.rows import union_all
from planchet.operators.skew import flag_matches, top_n_per_group
from planchet.sources.landing import read_api_calls
from planchet.sources.warehouse import Warehouse

# Every crawl searches for these years and terms, each letter of the alphabet, and a sample of issuers.
SEARCH_YEARS = (
    2024,
    2023,
    2020,
    2010,
    2000,
    1990,
    1980,
    1970,
    1950,
    1900,
    1800,
    1600,
    100,
    0,
)
SEARCH_TERMS = """
    eagle king queen cent dollar franc penny crown sovereign rupee dinar lei lira real centavo rand yen won shilling
    imperial empire republic
""".split()
ISSUER_SAMPLE_SIZE = 200

# The number of items on a page of search results.
PAGE_SIZE = 100


def extract_issuer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the issuer codes from recorded issuer listings, with each code's position in the list.

    Issuer searches are sampled from these codes. A code that appears twice in a listing produces two rows.
    """
    return issuer_codes(read_api_calls(spark, data_dir)).distinct()


def build_search_pool(
    spark: SparkSession, data_dir: str, issuers: int = ISSUER_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return each run's searches in random order: the fixed years and terms, plus a sample of the issuers it listed.

    Interleaving the strategies spreads a crawl across the whole catalogue even if it ends early. ``slot`` is the
    1-based search order. Both the sample and the order are deterministic for a given ``seed``.
    """
    codes = extract_issuer_codes(spark, data_dir)
    position_cols = ["call_seq", "item_no"]
    sampled_codes = top_n_per_group(
        codes,
        ["run_id"],
        [seeded_random(seed, "run_id", *position_cols), *position_cols],
        issuers,
    )
    issuer_searches = sampled_codes.selectExpr(
        "run_id", "'issuer' AS strategy", "code AS value", "rank"
    )

    fixed_searches = [("year", year) for year in SEARCH_YEARS] + [
        ("q", term) for term in (*SEARCH_TERMS, *ascii_lowercase)
    ]
    stack_args = ", ".join(
        f"'{strategy}', '{value}'" for strategy, value in fixed_searches
    )
    runs = Warehouse(spark, data_dir)["api_calls"].select("run_id").distinct()
    searches = union_all(
        [
            runs.selectExpr(
                "run_id",
                f"stack({len(fixed_searches)}, {stack_args}) AS (strategy, value)",
            ),
            issuer_searches,
        ]
    )

    # Each run now has only its fixed searches and sampled issuers, so the window partitions are small.
    key_cols = ["strategy", "value", "rank"]
    random_order_window = Window.partitionBy("run_id").orderBy(
        seeded_random(seed, "run_id", *key_cols), *key_cols
    )
    return searches.select(
        "run_id",
        row_number().over(random_order_window).alias("slot"),
        "strategy",
        "value",
    )


def pick_search_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE, seed: int = 0
) -> DataFrame:
    """Return the page count and one randomly selected page for each probe with at least one result.

    Always reading page 1 would find the same ids in every run. The selection is deterministic for a given ``seed``.
    """
    probes = filter_successful_calls(read_api_calls(spark, data_dir), "probe")
    return (
        probes.select(
            "run_id",
            "call_seq",
            "strategy",
            "value",
            extract_result_count("response").alias("total"),
        )
        .filter("total > 0")
        .distinct()
        .withColumn("pages", page_count(col("total"), page_size))
        .withColumn(
            "picked_page", pmod(seeded_random(seed, "run_id", "call_seq"), "pages") + 1
        )
    )


def search_strategy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids each search strategy found first within a run, and its yield of uncatalogued ids per request.

    Probes and failed calls count as requests because they also consume the request budget.
    """
    catalog = Warehouse(spark, data_dir)
    is_search = "kind IN ('probe', 'page') AND strategy IS NOT NULL"
    requests = (
        catalog["api_calls"]
        .filter(is_search)
        .select("run_id", "call_seq", "strategy")
        .distinct()
    )

    first_listings = get_first_listings(
        parse_listings(read_api_calls(spark, data_dir).filter(is_search), "page")
    )
    page_stats = (
        flag_matches(first_listings, catalog["coins"], ["api_id"], "stored")
        .groupBy("run_id", "call_seq")
        .agg(count("api_id").alias("found"), count_if("stored").alias("known"))
    )
    return (
        requests.join(page_stats, ["run_id", "call_seq"], "left")
        .groupBy("strategy")
        .agg(
            count("*").alias("requests"),
            count("found").alias("good_pages"),
            expr("coalesce(sum(found), 0) AS new_ids"),
            expr("coalesce(sum(found - known), 0) AS uncatalogued_ids"),
        )
        .withColumn("yield_per_request", col("uncatalogued_ids") / col("requests"))
    )


def crawl_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and their outcomes by request kind and number of attempts.

    Consecutive calls in a run with the same parameters are attempts at one request as long as they fail with a
    retryable error (rate limit, server error or network error). Any other status ends the request; a request that never
    gets one counts as ``given_up``. Attempts consume the budget, so this shows whether later retries are worthwhile.
    """
    request_cols = ["kind", "strategy", "value", "page"]
    is_retryable = "status IS NULL OR status = 429 OR status >= 500"
    calls = read_api_calls(spark, data_dir).select(
        "run_id",
        "call_seq",
        *request_cols,
        "status",
        parse_response().isNotNull().alias("ok"),
    )
    return (
        collapse_streaks(
            calls.distinct(),
            "run_id",
            "call_seq",
            request_cols,
            is_final=f"NOT ({is_retryable})",
        )
        .groupBy("kind", col("length").alias("attempts"))
        .agg(
            count("*").alias("requests"),
            count_if("ok").alias("succeeded"),
            expr(f"count_if({is_retryable}) AS given_up"),
        )
    )
