"""Analysis of handbook citations, which exist only in the archived JSON and have no column of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, transform

from planchet.functions.json import array_at, parse_variant, string_at
from planchet.functions.sharing import with_pushdown_barrier
from planchet.sources.landing import repartition_if_small
from planchet.sources.warehouse import Warehouse


def handbook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of the catalogue is covered by each handbook cited in the coins' archived JSON.

    A coin's first citation of a handbook is identified within its own row, so counting distinct coins needs no extra
    shuffle.
    """

    def parse_citation(reference: Column) -> Column:
        return struct(
            *(
                string_at(reference, f"$.{key}").alias(key)
                for key in ("handbook", "number")
            )
        )

    citations = transform(
        array_at(parse_variant(col("raw_json")), "$.references"), parse_citation
    )
    return (
        repartition_if_small(Warehouse(spark, data_dir)["coins"], "id")
        .withColumn("cited", with_pushdown_barrier(citations))
        .selectExpr("*", "posexplode(cited) AS (place, citation)")
        .filter("citation.handbook != ''")
        .groupBy("citation.handbook")
        .agg(
            count("*").alias("citations"),
            expr(
                "count_if(array_position(cited.handbook, citation.handbook) = place + 1) AS coin_count"
            ),
            count_distinct("issuer_id").alias("issuer_count"),
            count_distinct("citation.number").alias("number_count"),
            F.min("min_year").alias("first_year"),
            F.max("max_year").alias("last_year"),
        )
    )
