"""Sessionize the audit log stream to reconstruct individual load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lag, window

from planchet.operators.skew import lookup
from planchet.sources.warehouse import Append, Changes, Warehouse
from planchet.streaming.journal import (
    TriggerConfig,
    RunningAggregate,
    run_stream,
    stream_table,
)

AUDIT_SLOTS = RunningAggregate(
    "audit_slots",
    ["slot"],
    {"first_time": F.min, "last_time": F.max, "audit_rows": F.sum},
)


def stream_load_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gap_minutes: int = 30,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Split the audit log into sessions at gaps longer than ``gap_minutes``, and count rows and coins per session.

    An unkeyed session window would send every row through one task. Instead, rows are pre-aggregated into tumbling
    windows (slots) of the gap's length, so no slot contains a session boundary. Sessions are then built from the slots,
    whose number depends only on the time range. A late row merges two sessions by filling the slot between them.
    """
    warehouse = Warehouse.output(spark, out_dir)
    gap_duration = f"{gap_minutes} minutes"
    audit_df = stream_table(spark, data_dir, "coin_audit", pace).filter(
        "action_time IS NOT NULL"
    )
    audit_df = audit_df.select(
        window("action_time", gap_duration)["start"].alias("slot"),
        "action_time",
        "coin_api_id",
    )

    def process_batch(batch_df: DataFrame) -> Changes:
        events_df = batch_df.selectExpr(
            "slot",
            "action_time AS first_time",
            "action_time AS last_time",
            "1L AS audit_rows",
        )
        slot_changes = AUDIT_SLOTS.fold(warehouse, events_df)
        return slot_changes | {
            "audit_slot_coins": Append(
                batch_df.select("slot", "coin_api_id").distinct()
            )
        }

    run_stream(audit_df, warehouse, "load_sessions", process_batch, pace)

    window_spec = Window.orderBy("slot")
    is_new_session = col("first_time") - lag("last_time").over(window_spec) > expr(
        f"INTERVAL {gap_duration}"
    )
    slots_df = warehouse["audit_slots"].withColumn("after_pause", is_new_session)
    slots_df = slots_df.withColumn("session", count_if("after_pause").over(window_spec))
    sessions_df = slots_df.groupBy("session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("audit_rows").alias("audit_rows"),
    )
    coins_df = lookup(
        warehouse["audit_slot_coins"],
        slots_df.select("slot", "session"),
        "slot",
        "inner",
    )
    coins_df = coins_df.groupBy("session").agg(
        count_distinct("coin_api_id").alias("coin_count")
    )
    return sessions_df.join(coins_df, "session").drop("session")
