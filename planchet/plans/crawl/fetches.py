"""Jobs that find pending ids, plan fetches within each run's request budget, and persist fetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    format_string,
    least,
    lit,
    replace,
    struct,
)

from planchet.functions.json import parse_variant, string_at, unescape_unicode
from planchet.functions.numbers import digits_id
from planchet.operators.discovery import (
    FETCH_TARGET,
    REQUEST_BUDGET,
    compute_fetch_allowances,
    sample_fetches,
    get_first_listings,
    compute_pool_growth,
    pending,
    find_stalls,
    add_fallback_pages,
)
from planchet.operators.documents import VERDICT_OK, read_documents
from planchet.operators.responses import (
    LISTING_KINDS,
    explode_listings,
    filter_successful_calls,
)
from planchet.operators.rows import union_all
from planchet.operators.skew import flag_matches
from planchet.plans.crawl.pools import read_listings
from planchet.sources.landing import (
    type_file_name,
    landed_id,
    get_landed_ids,
    read_api_calls,
    read_landing,
)
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Replace, Warehouse


def pending_ids(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Return the discovered ids that have not been saved yet, with the number of runs that listed each.

    A restarted crawl fetches only these ids. Whether an id is saved is determined by file name only; use
    ``refetch_damaged_files`` to find ids whose file is unusable.
    """
    listed_ids = explode_listings(read_api_calls(spark, data_dir), *LISTING_KINDS)
    discovered_ids = listed_ids.groupBy("api_id").agg(
        count_distinct("run_id").alias("run_count")
    )
    return pending(discovered_ids, read_landing(spark, landing or data_dir))


def select_detail_fetches(
    spark: SparkSession,
    data_dir: str,
    budget: int = REQUEST_BUDGET,
    target: int = FETCH_TARGET,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample each run's pending ids, up to its remaining request budget.

    Sampling is uniform, so a crawl that cannot fetch every id still gets an unbiased sample. ``slot`` is the 1-based
    fetch order. The sample is deterministic for a given ``seed``.
    """
    listed_ids = (
        explode_listings(read_api_calls(spark, data_dir), *LISTING_KINDS)
        .select("run_id", "api_id")
        .distinct()
    )
    allowances = compute_fetch_allowances(
        Warehouse(spark, data_dir)["api_calls"], budget, target
    )
    return sample_fetches(
        pending(listed_ids, read_landing(spark, data_dir)), allowances, target, seed
    )


def plan_acquisition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    budget: int = REQUEST_BUDGET,
    target: int = FETCH_TARGET,
    seed: int = 0,
) -> DataFrame:
    """Build a fetch plan from each run's recorded calls and return one row of metrics per run.

    Ids are collected from sampled pages until discovery stalls, and small pools are extended with fallback pages. Saved
    ids are then excluded and the rest are randomly sampled within the request budget. The ids are written to the
    ``id_pools`` and ``fetch_lists`` tables.
    """
    pages, fallback_pages = read_listings(spark, data_dir)
    first_listings = materialize(get_first_listings(pages))
    runs = compute_fetch_allowances(
        Warehouse(spark, data_dir)["api_calls"], budget, target
    )
    runs = materialize(
        runs.join(find_stalls(compute_pool_growth(first_listings)), "run_id", "left")
    )

    sampled_ids = first_listings.filter("api_id IS NOT NULL").join(
        runs, "run_id", "left"
    )
    sampled_ids = sampled_ids.filter("stall_seq IS NULL OR call_seq <= stall_seq")
    pools = add_fallback_pages(sampled_ids.select("run_id", "api_id"), fallback_pages)
    pools = materialize(
        flag_matches(
            pools,
            get_landed_ids(read_landing(spark, landing or data_dir)),
            ["api_id"],
            "saved",
        )
    )
    fetches = sample_fetches(pools.filter("NOT saved"), runs, target, seed)
    Warehouse.output(spark, out_dir).commit(
        {"id_pools": Replace(pools), "fetch_lists": Replace(fetches)}
    )

    pool_sizes = pools.groupBy("run_id").agg(
        expr("count_if(fallback_page IS NULL) AS sampled_ids"),
        expr("count(*) AS pool_size"),
        expr("count_if(NOT saved) AS pending"),
    )
    return (
        runs.join(pool_sizes, "run_id", "left")
        .fillna(0, ["sampled_ids", "pool_size", "pending"])
        .withColumn("to_fetch", least("pending", "allowance"))
        .select(
            "run_id",
            "stall_seq",
            "sampled_ids",
            "pool_size",
            "pending",
            "requests_used",
            "to_fetch",
        )
    )


def get_latest_fetches(
    calls: DataFrame, previous_fetches: DataFrame | None = None
) -> DataFrame:
    """Return the latest successful detail call per id as a ``type_files`` row with ``api_id``, ``run_id``, ``call_seq``.

    Rows in ``previous_fetches`` are included in the deduplication. Each path uses the drop folder for the call date, so
    it sorts chronologically among the landed files. Unicode escapes for non-ASCII text are decoded; the content is
    otherwise unchanged.
    """
    calls_with_id = calls.withColumn("api_id", digits_id(col("value"))).filter(
        "api_id IS NOT NULL"
    )
    details = filter_successful_calls(calls_with_id, "detail").select(
        "api_id", "called_at", "run_id", "call_seq", "body"
    )
    details = details.withColumn(
        "body", unescape_unicode(col("body"))
    ).withColumnRenamed("body", "content")
    if previous_fetches is not None:
        details = details.union(
            previous_fetches.select(
                "api_id", "landed_at", "run_id", "call_seq", "content"
            )
        )
    latest = details.groupBy("api_id").agg(
        F.max(struct("called_at", "run_id", "call_seq", "content")).alias("call")
    )
    call_date = coalesce(
        replace(col("call.called_at").cast("date").cast("string"), lit("-")),
        lit("00000000"),
    )
    return latest.select(
        format_string(
            "drop_%s/fetched/%s", call_date, type_file_name(col("api_id"))
        ).alias("path"),
        col("call.called_at").alias("landed_at"),
        "call.content",
        "api_id",
        "call.run_id",
        "call.call_seq",
    )


def land_detail_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest fetched document for each id and return the documents read back from the output.

    Documents are written as JSON Lines rather than one file each, and ``out_dir`` can be used as the loader's landing
    directory. Documents from previous crawls are retained unless a later call supersedes them.
    """
    landing = Warehouse.side_output(spark, out_dir, data_dir)
    previous_fetches = (
        landing["type_files"] if "type_files" in landing.committed else None
    )
    landing.commit(
        {
            "type_files": Replace(
                get_latest_fetches(read_api_calls(spark, data_dir), previous_fetches),
                "json",
            )
        }
    )
    return landing["type_files"].select(
        "api_id",
        type_file_name(col("api_id")).alias("file_name"),
        "run_id",
        "call_seq",
        string_at(parse_variant(col("content")), "$.title").alias("title"),
        "content",
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts: ids discovered, saved and pending, files found, and loadable documents and coins.

    The differences show where ids drop out of the pipeline between search and catalogue. All six counts are computed in
    one pass over the calls and one over the files.
    """
    listing_events = explode_listings(
        read_api_calls(spark, data_dir), *LISTING_KINDS
    ).selectExpr("api_id", "'listed' AS event")
    files = read_documents(spark, data_dir).withColumn("named_id", landed_id("path"))
    # Each file emits two events: 'saved' for the id in its name, and the validation verdict for the id in its content.
    file_events = files.selectExpr(
        "stack(2, named_id, 'saved', api_id, verdict) AS (api_id, event)"
    )
    event_counts = [
        count_if(col("event") == event).alias(event)
        for event in ("listed", "saved", VERDICT_OK)
    ]
    counts_by_id = (
        union_all([listing_events, file_events]).groupBy("api_id").agg(*event_counts)
    )
    return counts_by_id.selectExpr(
        "count_if(listed > 0) AS ids_discovered",
        "count_if(saved > 0 AND api_id IS NOT NULL) AS ids_saved",
        "count_if(listed > 0 AND saved = 0) AS ids_pending",
        "coalesce(sum(saved), 0) AS files_found",
        f"coalesce(sum({VERDICT_OK}), 0) AS documents_loadable",
        f"count_if({VERDICT_OK} > 0) AS coins_loadable",
    )
