"""Graph analyses of the relations between coin types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from planchet.operators.graph import connected_components, page_rank, shortest_hops
from planchet.operators.merge import resolve_ids
from planchet.operators.overview import select_issuer_names, filter_issuers_by_code
from planchet.operators.skew import flag_matches, lookup
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Warehouse


def build_relation_edges(catalog: Warehouse) -> DataFrame:
    """Return the relations of stored coins as edges between source ids. An edge's target may not be in the catalog."""
    source_nodes = catalog["coins"].selectExpr("id AS coin_id", "api_id AS src")
    return (
        catalog["related_types"]
        .join(source_nodes, "coin_id")
        .selectExpr("src", "related_api_id AS dst")
    )


def related_type_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group types into families (connected components), each identified by its lowest source id.

    Edges are undirected and may pass through ids that are not in the catalog. A coin with no relations is a singleton.
    """
    catalog = Warehouse(spark, data_dir)
    components = connected_components(build_relation_edges(catalog)).toDF(
        "api_id", "component"
    )
    families = components.groupBy("component").agg(
        F.min("api_id").alias("lowest"), count("*").alias("members")
    )
    stored_ids = catalog["coins"].selectExpr("api_id", "true AS stored").distinct()
    return (
        lookup(components, families, "component")
        .join(stored_ids, "api_id", "full")
        .selectExpr(
            "api_id",
            "coalesce(lowest, api_id) AS family_id",
            "coalesce(members, 1) AS family_size",
            "stored IS NOT NULL AS in_catalog",
        )
    )


def related_type_distance(
    spark: SparkSession, data_dir: str, code: str = "quelmira"
) -> DataFrame:
    """Return every type reachable from an issuer's coins, with its minimum hop count and whether it is in the catalog.

    Edges are directed and there is no depth limit. Types not yet in the catalog are candidates for the next crawl.
    """
    catalog = Warehouse(spark, data_dir)
    coins = catalog["coins"]
    seed_coins = coins.join(
        select_issuer_names(filter_issuers_by_code(catalog["issuers"], code)),
        "issuer_id",
        "left_semi",
    )
    distances = shortest_hops(
        build_relation_edges(catalog), seed_coins.selectExpr("api_id AS node")
    )
    return flag_matches(
        distances.toDF("api_id", "hops"), coins, ["api_id"], "in_catalog"
    )


def related_type_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for all stored coins over the distinct relations between them, excluding self-loops.

    A high ``score`` means that many other types reference the type, directly or transitively. Scores sum to 1.
    """
    catalog = Warehouse(spark, data_dir)
    coins = catalog["coins"]
    relations = resolve_ids(
        catalog["related_types"], "related_api_id", coins, "api_id", "dst"
    )
    relations = relations.selectExpr("coin_id AS src", "dst").filter("src != dst")
    edges = materialize(
        relations.join(coins.selectExpr("id AS src"), "src", "left_semi").distinct()
    )
    in_degrees = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("in_degree")
    )
    nodes = coins.selectExpr("id AS node", "api_id")
    scores = nodes.join(page_rank(nodes, edges, iterations, damping), "node")
    return scores.join(in_degrees, "node", "left").fillna({"in_degree": 0}).drop("node")
