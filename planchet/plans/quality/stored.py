"""Data quality checks that read only the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from planchet.functions.numbers import round_to_decimal
from planchet.functions.text import is_non_empty, join_tags
from planchet.operators.audit import INSERT_ACTION
from planchet.operators.constraints import violations
from planchet.operators.documents import demonetized_flag, with_parsed_document
from planchet.operators.overview import select_issuer_names, select_mint_names
from planchet.sources.landing import repartition_if_small
from planchet.sources.warehouse import Warehouse


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row and column that violates a key, foreign key, length or range constraint.

    ``rule`` is one of ``missing``, ``too_long``, ``out_of_range``, ``duplicate`` or ``dangling``. The result is empty
    for a valid catalog.
    """
    return violations(Warehouse(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged inserts with stored coins, labeling each id ``ok``, ``unaudited``, ``reinserted`` or ``deleted``.

    Audit rows are retained when a coin is deleted, so an id that is logged but not stored was deleted, and a stored id
    logged more than once was reinserted.
    """
    catalog = Warehouse(spark, data_dir)
    audit_inserts = catalog["coin_audit"].filter(
        (col("action") == INSERT_ACTION) & col("coin_api_id").isNotNull()
    )
    events = audit_inserts.selectExpr(
        "coin_api_id AS api_id", "action_time", "false AS stored"
    ).unionByName(
        catalog["coins"].selectExpr("api_id", "true AS stored"),
        allowMissingColumns=True,
    )
    insert_count = count_if(~col("stored"))
    finding = (
        when(~F.max("stored"), "deleted")
        .when(insert_count == 0, "unaudited")
        .when(insert_count == 1, "ok")
    )
    return events.groupBy("api_id").agg(
        insert_count.alias("inserts"),
        F.min("action_time").alias("first_insert"),
        F.max("action_time").alias("last_insert"),
        finding.otherwise("reinserted").alias("finding"),
    )


def manual_edit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coins whose title, weight, tags or demonetized flag differ from their raw JSON.

    These are manual edits that a reload would overwrite. The JSON is parsed as in a load and compared exactly. Coins
    whose JSON has no id were never loaded from a document and are excluded.
    """
    coins = with_parsed_document(
        repartition_if_small(Warehouse(spark, data_dir)["coins"], "id"), "raw_json"
    ).filter("doc.id IS NOT NULL")
    comparisons = {
        "title_edited": ("title", col("doc.title")),
        "weight_edited": (
            "weight",
            round_to_decimal(col("doc.weight"), "decimal(38,4)"),
        ),
        "tags_edited": ("tags", join_tags("doc.tags")),
        "flag_edited": ("demonetized", demonetized_flag()),
    }
    edit_flags = [
        (~value.eqNullSafe(col(column))).alias(name)
        for name, (column, value) in comparisons.items()
    ]
    return coins.select("api_id", *edit_flags).filter(" OR ".join(comparisons))


def issuer_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each issuer's coins that are missing years, a face value, a weight, a picture or a mint.

    ``complete_share`` is the fraction of coins missing none of these. A low share shows which issuers to prioritize for
    the next crawl or manual entry.
    """
    catalog = Warehouse(spark, data_dir)
    mint_links = catalog["coin_mints"].join(
        select_mint_names(catalog["mints"]), "mint_id", "left_semi"
    )
    coins_with_mint = mint_links.selectExpr(
        "coin_id AS id", "false AS no_mint"
    ).distinct()
    coins = catalog["coins"].select(
        "id",
        "issuer_id",
        expr("min_year IS NULL OR max_year IS NULL AS no_years"),
        expr("value_numeric IS NULL AS no_value"),
        expr("weight IS NULL AS no_weight"),
        (~is_non_empty("obverse_picture") & ~is_non_empty("reverse_picture")).alias(
            "no_picture"
        ),
    )
    missing_flags = ["no_years", "no_value", "no_weight", "no_picture", "no_mint"]
    totals = (
        coins.join(coins_with_mint, "id", "left")
        .fillna({"no_mint": True})
        .groupBy("issuer_id")
        .agg(
            count("*").alias("coin_count"),
            *(count_if(flag).alias(flag) for flag in missing_flags),
            expr(
                f"count_if(NOT ({' OR '.join(missing_flags)})) / count(*) AS complete_share"
            ),
        )
    )
    return (
        select_issuer_names(catalog["issuers"])
        .join(totals, "issuer_id", "left")
        .fillna(0, ["coin_count", *missing_flags])
    )
