"""Mint co-occurrence and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, count, expr, sort_array

from planchet.functions.text import collate_ci_ai
from planchet.operators.documents import filter_loadable, read_documents
from planchet.operators.graph import connected_components
from planchet.operators.overview import select_mint_names
from planchet.operators.rows import union_all
from planchet.operators.skew import lookup
from planchet.sources.scratch import materialize
from planchet.sources.warehouse import Warehouse


def mint_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of mints that struck the same coins, with their shared coin count, Jaccard overlap and first year.

    Coins are pre-aggregated by their set of mints. Pairs are generated only within a set, so every generated pair
    appears in the result. Set size is bounded by the mints table, and a mint's coins are never self-joined, however
    many it has.
    """
    catalog = Warehouse(spark, data_dir)
    mint_sets = materialize(
        catalog["coin_mints"]
        .join(select_mint_names(catalog["mints"]), "mint_id", "left_semi")
        .groupBy("coin_id")
        .agg(sort_array(collect_set("mint_id")).alias("team"))
        .join(catalog["coins"].selectExpr("id AS coin_id", "min_year"), "coin_id")
        .groupBy("team")
        .agg(count("*").alias("coins"), F.min("min_year").alias("since"))
    )
    exploded_mints = mint_sets.selectExpr("*", "posexplode(team) AS (place, mint_a)")
    coins_per_mint = exploded_mints.groupBy("mint_a").agg(F.sum("coins"))
    return (
        exploded_mints.withColumn(
            "mint_b", expr("explode(slice(team, place + 2, size(team)))")
        )
        .groupBy("mint_a", "mint_b")
        .agg(F.sum("coins").alias("shared_coins"), F.min("since").alias("first_year"))
        .transform(lookup, coins_per_mint.toDF("mint_a", "coins_a"), "mint_a")
        .transform(lookup, coins_per_mint.toDF("mint_b", "coins_b"), "mint_b")
        .withColumn(
            "overlap", expr("shared_coins / (coins_a + coins_b - shared_coins)")
        )
        .select("mint_a", "mint_b", "shared_coins", "overlap", "first_year")
    )


def mint_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored mints that are ambiguous by key or name, following renames and shared names transitively.

    Keys and names are graph nodes, and each key-name pair in the mints table, the manual entries or a document is an
    edge. Records are never compared pairwise, so the cost of a common name is linear in its occurrences.
    """
    catalog = Warehouse(spark, data_dir)
    document_mints = filter_loadable(read_documents(spark, data_dir)).selectExpr(
        "inline(mints)"
    )
    key_node = expr("'key:' || api_mint_id")
    name_node = expr("'name:' || nullif(name, '')")
    edge_columns = [
        coalesce(key_node, name_node).alias("src"),
        coalesce(name_node, key_node).alias("dst"),
    ]
    edges = union_all(
        df.select(edge_columns)
        for df in (catalog["mints"], catalog["mint_entries"], document_mints)
    )
    edges = materialize(edges.filter("src IS NOT NULL").distinct())

    # Link spellings that differ only in case or accents to a canonical node, the lexicographically smallest.
    spellings = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    canonical_nodes = materialize(
        spellings.groupBy(collate_ci_ai("src"))
        .agg(F.min("src").alias("dst"))
        .select("dst")
    )
    components = connected_components(
        edges.unionByName(
            spellings.join(
                canonical_nodes, collate_ci_ai("src") == collate_ci_ai("dst")
            )
        )
    )

    mints = (
        catalog["mints"]
        .select("id", "name", coalesce(key_node, name_node).alias("node"))
        .transform(lookup, components, "node")
    )
    mint_keys = components.join(
        canonical_nodes.filter("startswith(dst, 'key:')").toDF("node"), "node"
    )
    clusters = (
        union_all([mints, mint_keys])
        .groupBy("component")
        .agg(
            F.min("id").alias("lowest"),
            count("id").alias("mints"),
            expr("count_if(id IS NULL) AS keys"),
        )
    )
    return lookup(mints, clusters, "component").selectExpr(
        "id AS mint_id",
        "name",
        "coalesce(lowest, id) AS cluster_id",
        "coalesce(mints, 1) AS cluster_size",
        "coalesce(keys, 0) AS key_count",
    )
