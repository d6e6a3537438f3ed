"""Apply title corrections as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from planchet.schemas import COIN_KEY
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Changes, Update, Warehouse
from planchet.streaming.journal import (
    TriggerConfig,
    RunningAggregate,
    run_stream,
    stream_table,
)

TITLE_EDITS = RunningAggregate(
    "title_edits", COIN_KEY, {"before": F.min, "edit": F.max, "edit_count": F.sum}
)


def stream_title_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply ``retitle`` edits to the stored coins, and return each edited coin's old and new title.

    Edits may be duplicated or arrive out of order. The ``title_edits`` table tracks each coin's highest ``edit_id``, so
    a late edit with a lower id is counted but does not overwrite the title.
    """
    catalog = Warehouse.output(spark, out_dir, data_dir)
    edits_df = stream_table(spark, data_dir, "coin_edits", pace).filter(
        "op = 'retitle' AND api_id IS NOT NULL"
    )
    edits_df = edits_df.dropDuplicates(["edit_id"]).selectExpr(
        "api_id", "struct(edit_id, title) AS edit"
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        coins_df = catalog["coins"]
        batch_edits_df = batch_df.groupBy("api_id").agg(
            F.max("edit").alias("edit"), count("*").alias("edit_count")
        )
        # The title recorded at the lowest commit version is the original, from before the stream started.
        previous_titles_df = coins_df.selectExpr(
            "id", "api_id", f"struct({catalog.version} AS version, title) AS before"
        )
        matched_edits_df = all_edits_df = materialize(
            batch_edits_df.join(previous_titles_df, "api_id")
        )
        if TITLE_EDITS.name in catalog:
            all_edits_df = matched_edits_df.unionByName(
                catalog[TITLE_EDITS.name].join(
                    matched_edits_df.select("id"), "id", "left_semi"
                )
            )
        latest_edits_df = TITLE_EDITS.reduce(all_edits_df).select(*COIN_KEY, "edit")
        return {
            "coins": Update(latest_edits_df, COIN_KEY, {"title": col("edit.title")})
        } | TITLE_EDITS.append(matched_edits_df)

    run_stream(edits_df, catalog, "title_edits", process_batch, pace)
    edited_coins_df = catalog["coins"].join(TITLE_EDITS.read(catalog), list(COIN_KEY))
    return edited_coins_df.selectExpr(
        "api_id",
        "before.title AS old_title",
        "title",
        "edit.edit_id AS last_edit_id",
        "edit_count",
    )
