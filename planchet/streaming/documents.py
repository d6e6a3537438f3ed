"""Incrementally update the catalogue and its 50-year report as documents land.

For each coin, the document with the greatest path takes precedence, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from planchet.functions.dates import period_start
from planchet.operators.audit import with_audit_count
from planchet.operators.documents import filter_loadable, parse_documents
from planchet.operators.ids import get_id_high_water_mark
from planchet.operators.incremental import IncrementalLoader, provenance
from planchet.sources.landing import stream_raw_files
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Changes, Warehouse
from planchet.streaming.journal import (
    TriggerConfig,
    RunningAggregate,
    run_stream,
    build_stream_reader,
    stream_table_for_parsing,
)

LATEST_DOCUMENTS = RunningAggregate("latest_documents", ["api_id"], {"latest": F.max})
YEAR_BUCKETS = RunningAggregate(
    "year_buckets", ["decade_group"], dict.fromkeys(("cnt", "weighed", "grams"), F.sum)
)


def stream_documents(
    spark: SparkSession, landing: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Stream parsed documents from a location's ``type_files`` table, falling back to its raw files if it has none."""
    warehouse = Warehouse(spark, landing)
    if "type_files" in warehouse:
        return parse_documents(
            stream_table_for_parsing(spark, landing, "type_files", pace)
        )
    return parse_documents(
        stream_raw_files(build_stream_reader(spark, pace), warehouse.folder)
    )


def stream_load_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load documents into the catalogue as they land, and return the coins that the stream has written.

    Each micro-batch commits issuers, coins, mints, links, audit rows and quarantined records atomically. ``stored_id``
    and ``new_audit_rows`` are relative to the state of the catalogue when the stream first started.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    if "ids_before_stream" not in catalog.progress:
        catalog.commit(
            {},
            {
                "ids_before_stream": {
                    table: get_id_high_water_mark(catalog, table)
                    for table in ("coins", "coin_audit")
                }
            },
        )

    def process_batch(batch_df: DataFrame) -> Changes:
        return IncrementalLoader(catalog).prepare(batch_df).changes

    run_stream(
        stream_documents(spark, landing or data_dir, pace),
        catalog,
        "documents",
        process_batch,
        pace,
    )

    initial_max_ids = catalog.progress["ids_before_stream"]
    coins_df = catalog["coins"].join(provenance(catalog, "coins"), "id")
    coins_df = coins_df.withColumn(
        "stored_id", when(col("id") <= initial_max_ids["coins"], col("id"))
    )
    new_audit_df = catalog["coin_audit"].filter(
        col("id") > initial_max_ids["coin_audit"]
    )
    return with_audit_count(coins_df, new_audit_df, "new_audit_rows").select(
        "api_id",
        "stored_id",
        "seen.path",
        "title",
        "min_year",
        "max_year",
        "weight",
        "tags",
        "new_audit_rows",
    )


def stream_year_buckets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the count and average weight of documented coins per 50-year period.

    For each coin in a micro-batch, its previous contribution is retracted and its current one is added. A corrected
    document can therefore move a coin to another period without a full recomputation of the report.
    """
    warehouse = Warehouse.output(spark, out_dir)
    documents_df = filter_loadable(stream_documents(spark, data_dir, pace))
    documents_df = documents_df.selectExpr(
        "api_id", "struct(path, min_year, weight) AS latest"
    )

    def compute_deltas(coins_df: DataFrame, sign: int) -> DataFrame:
        return coins_df.filter("latest.min_year IS NOT NULL").select(
            period_start(col("latest.min_year")).alias("decade_group"),
            expr(f"{sign}L AS cnt"),
            expr(f"nvl2(latest.weight, {sign}L, 0L) AS weighed"),
            expr(f"CAST({sign} * latest.weight AS decimal(28,4)) AS grams"),
        )

    def process_batch(batch_df: DataFrame) -> Changes:
        previous_df = batch_df.limit(0)
        if LATEST_DOCUMENTS.name in warehouse.committed:
            history_df = warehouse[LATEST_DOCUMENTS.name].join(
                batch_df.select("api_id").distinct(), "api_id", "left_semi"
            )
            previous_df = materialize(LATEST_DOCUMENTS.reduce(history_df))
        deltas_df = compute_deltas(
            LATEST_DOCUMENTS.reduce(batch_df.union(previous_df)), 1
        ).union(compute_deltas(previous_df, -1))
        return YEAR_BUCKETS.fold(warehouse, deltas_df) | LATEST_DOCUMENTS.append(
            batch_df
        )

    run_stream(documents_df, warehouse, "year_buckets", process_batch, pace)
    non_empty_buckets_df = warehouse["year_buckets"].filter("cnt > 0")
    return non_empty_buckets_df.selectExpr(
        "decade_group", "cnt", "try_divide(double(grams), weighed) AS avg_wt"
    )
