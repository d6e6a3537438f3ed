"""Streaming jobs that monitor running crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, window

from planchet.functions.dates import seconds_between
from planchet.operators.responses import parse_listings_and_fetches, parse_response
from planchet.operators.skew import lookup
from planchet.sources.landing import get_landed_ids, read_landing
from planchet.sources.warehouse import Append, Changes, Warehouse
from planchet.streaming.journal import (
    TriggerConfig,
    RunningAggregate,
    run_stream,
    stream_table_for_parsing,
)

CALL_KEY = ["run_id", "call_seq"]
OUTCOMES = (
    "successful",
    "bad_body",
    "rate_limited",
    "server_errors",
    "network_errors",
    "other_errors",
)

CALL_HEALTH = RunningAggregate(
    "call_health", ["hour_start", "kind"], dict.fromkeys(("calls", *OUTCOMES), F.sum)
)
FETCH_QUEUE = RunningAggregate(
    "fetch_queue",
    ["api_id"],
    {"listings": F.sum, "first_listed_at": F.min, "done": F.max},
)
FIRST_LISTINGS = RunningAggregate(
    "first_listings", ["run_id", "api_id"], {"first_seq": F.min}
)


def stream_call_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count calls by hour and kind: successful, empty or truncated, rate-limited, and server, network or other errors.

    Calls are deduplicated and counted under exactly one of :data:`OUTCOMES`, by event time, no matter how late they
    arrive. The counts are stored in the ``call_health`` table.
    """
    warehouse = Warehouse.output(spark, out_dir)
    status = col("status")
    outcome = (
        when(parse_response().isNotNull(), "successful")
        .when(status == 200, "bad_body")
        .when(status == 429, "rate_limited")
        .when(status.between(500, 599), "server_errors")
        .when(status.isNull(), "network_errors")
        .otherwise("other_errors")
    )
    calls_df = stream_table_for_parsing(spark, data_dir, "api_calls", pace).filter(
        "called_at IS NOT NULL"
    )
    calls_df = calls_df.select(
        *CALL_KEY, "called_at", "kind", outcome.alias("outcome")
    ).dropDuplicates(CALL_KEY)

    def process_batch(batch_df: DataFrame) -> Changes:
        counts_df = batch_df.select(
            window("called_at", "1 hour")["start"].alias("hour_start"),
            "kind",
            expr("1L AS calls"),
            *(expr(f"bigint(outcome = '{name}') AS {name}") for name in OUTCOMES),
        )
        return CALL_HEALTH.fold(warehouse, counts_df)

    run_stream(calls_df, warehouse, "call_health", process_batch, pace)
    return warehouse["call_health"]


def stream_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the queue of ids to fetch: listings enqueue ids; landed files and successful detail calls dequeue them.

    Each micro-batch appends its partial aggregates to the ``fetch_queue`` table. Completed ids remain there, marked
    ``done``, so that a late listing cannot re-enqueue them. Landed files are ingested at startup, not per micro-batch.
    """
    warehouse = Warehouse.output(spark, out_dir)
    landed_df = get_landed_ids(read_landing(spark, data_dir))
    if FETCH_QUEUE.name in warehouse.committed:
        landed_df = landed_df.join(
            warehouse[FETCH_QUEUE.name].filter("done"), "api_id", "left_anti"
        )
    landed_df = landed_df.selectExpr(
        "api_id",
        "0L AS listings",
        "CAST(NULL AS timestamp_ntz) AS first_listed_at",
        "true AS done",
    )
    if not landed_df.isEmpty():
        warehouse.commit(FETCH_QUEUE.append(landed_df))
    calls_df = parse_listings_and_fetches(
        stream_table_for_parsing(spark, data_dir, "api_calls", pace)
    ).dropDuplicates(CALL_KEY)

    def process_batch(batch_df: DataFrame) -> Changes:
        events_df = batch_df.selectExpr(
            "explode(coalesce(array_distinct(ids), array_compact(array(fetched_id)))) AS api_id",
            "bigint(ids IS NOT NULL) AS listings",
            "nvl2(ids, called_at, NULL) AS first_listed_at",
            "ids IS NULL AS done",
        )
        return FETCH_QUEUE.append(events_df)

    run_stream(calls_df, warehouse, "fetch_queue", process_batch, pace)
    return FETCH_QUEUE.read(warehouse).filter("NOT done").drop("done")


def stream_fetch_latency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each fetched document to the call that first listed it in the same run, and compute the latency.

    A listing may arrive after the fetch it triggered, so calls and first listings are stored separately and joined on
    read. Processing a call is idempotent, so this stream needs no deduplication state.
    """
    warehouse = Warehouse.output(spark, out_dir)

    def process_batch(batch_df: DataFrame) -> Changes:
        listings_df = batch_df.selectExpr(
            "run_id", "explode(ids) AS api_id", "call_seq AS first_seq"
        )
        return FIRST_LISTINGS.append(listings_df) | {
            "successful_calls": Append(batch_df.drop("ids").distinct())
        }

    run_stream(
        parse_listings_and_fetches(
            stream_table_for_parsing(spark, data_dir, "api_calls", pace)
        ),
        warehouse,
        "fetch_latency",
        process_batch,
        pace,
    )

    calls_df = warehouse["successful_calls"].distinct()
    fetches_df = calls_df.filter("fetched_id IS NOT NULL").selectExpr(
        *CALL_KEY, "fetched_id AS api_id", "called_at"
    )
    origin_calls_df = calls_df.selectExpr(
        "run_id",
        "call_seq AS origin_seq",
        "strategy AS origin_strategy",
        "called_at AS listed_at",
    )
    return (
        lookup(fetches_df, FIRST_LISTINGS.read(warehouse), ["run_id", "api_id"])
        .withColumn("origin_seq", expr("if(first_seq < call_seq, first_seq, NULL)"))
        .join(origin_calls_df, ["run_id", "origin_seq"], "left")
        .withColumn("wait_seconds", seconds_between(col("listed_at"), col("called_at")))
        .select(*CALL_KEY, "api_id", "origin_seq", "origin_strategy", "wait_seconds")
    )
