"""Time-series analytics on the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    percentile_approx,
    sequence,
    when,
)

from planchet.functions.dates import PERIOD_YEARS, period_start
from planchet.operators.overview import select_issuer_names
from planchet.operators.rows import union_all
from planchet.sources.warehouse import Warehouse

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def issuer_period_rollup(
    spark: SparkSession, data_dir: str, years: int = PERIOD_YEARS
) -> DataFrame:
    """Aggregate coin count, average weight, demonetized count and distinct mints by issuer and period.

    The result includes subtotals per issuer and per period, and a grand total. Coins are pre-aggregated by issuer and
    period, and links are deduplicated by issuer, period and mint, before the rows are expanded to the four grains.
    """
    catalog = Warehouse(spark, data_dir)
    coins = catalog["coins"].filter("min_year IS NOT NULL AND issuer_id IS NOT NULL")
    coins = coins.withColumn("period_start", period_start(col("min_year"), years))
    group_cols = ["issuer_id", "period_start"]
    coin_totals = coins.groupBy(group_cols).agg(
        count("*").alias("coins"),
        F.sum("weight").alias("grams"),
        count("weight").alias("weighed"),
        expr("count_if(demonetized = 1) AS flagged"),
    )
    mints = (
        coins.join(catalog["coin_mints"], col("id") == col("coin_id"))
        .select(*group_cols, "mint_id")
        .distinct()
    )
    pre_aggregated = union_all([coin_totals, mints]).join(
        select_issuer_names(catalog["issuers"]), "issuer_id"
    )

    measures = [
        expr("coalesce(sum(coins), 0) AS coin_count"),
        expr("try_divide(double(sum(grams)), sum(weighed)) AS avg_weight"),
        expr("coalesce(sum(flagged), 0) AS demonetized_count"),
        count_distinct("mint_id").alias("mint_count"),
    ]
    keys = ["issuer_id", "issuer_name", "period_start"]
    subtotals = pre_aggregated.groupingSets([keys, keys[:2], keys[2:]], *keys).agg(
        *measures
    )
    # An empty grouping set returns no row for an empty catalogue, so the grand total is aggregated separately.
    rollup = union_all([subtotals, pre_aggregated.agg(*measures)])
    grain = concat_ws(
        "_",
        expr("nvl2(issuer_id, 'issuer', NULL)"),
        expr("nvl2(period_start, 'period', NULL)"),
    )
    return rollup.select(
        when(grain == "", "total").otherwise(grain).alias("grain"), "*"
    )


def types_in_production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coin types in production, the types started and ended, and the active issuers for each year.

    Each coin emits a +1 event in its first year and a -1 event after its last, so its cost is independent of the length
    of its year range. Years are smallints, so each window partition below has at most 32,768 rows.
    """
    dated_coins = Warehouse(spark, data_dir)["coins"].filter(
        "min_year > 0 AND max_year >= min_year"
    )
    events = dated_coins.selectExpr(
        "issuer_id",
        "stack(2, int(min_year), 1, 0, int(max_year) + 1, 0, 1) AS (year, opens, closes)",
    )
    events = events.groupBy("issuer_id", "year").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes")
    )

    type_delta = col("opens") - col("closes")
    active_types = F.sum(type_delta).over(
        Window.partitionBy("issuer_id").orderBy("year")
    )
    issuer_delta = (active_types > 0).cast("int") - (
        active_types - type_delta > 0
    ).cast("int")
    yearly_deltas = (
        events.withColumn(
            "issuers", when(col("issuer_id").isNotNull(), issuer_delta).otherwise(0)
        )
        .groupBy("year")
        .agg(
            *(F.sum(column).alias(column) for column in ("opens", "closes", "issuers"))
        )
    )

    year_window = Window.orderBy("year")
    intervals = yearly_deltas.select(
        "year",
        "opens",
        F.sum(type_delta).over(year_window).alias("type_count"),
        F.sum("issuers").over(year_window).alias("issuer_count"),
        (lead("year").over(year_window) - 1).alias("last_year"),
        lead("closes").over(year_window).alias("closing"),
    )
    return (
        intervals.filter("type_count > 0")
        .withColumn("coin_year", explode(sequence("year", "last_year")))
        .selectExpr(
            "coin_year",
            "type_count",
            "if(coin_year = year, opens, 0) AS started",
            "if(coin_year = last_year, closing, 0) AS ended",
            "issuer_count",
        )
    )


def approx_weight_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of weight per 50-year period.

    Percentiles are robust to outliers caused by unit errors. Each estimate is an observed weight from the period, and
    its relative rank error is at most ``rank_error``.
    """
    coins_with_weight = Warehouse(spark, data_dir)["coins"].filter(
        "min_year IS NOT NULL AND weight IS NOT NULL"
    )
    quantiles = percentile_approx(
        "weight", list(QUANTILES.values()), round(1 / rank_error)
    )
    return coins_with_weight.groupBy(
        period_start(col("min_year")).alias("period_start")
    ).agg(
        count("*").alias("coin_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
