"""Similarity search and clustering by weight and dimensions. Distances are in log space, so they measure ratios."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr

from planchet.functions.numbers import decimal_mean
from planchet.operators.neighbors import nearest_neighbors
from planchet.sources.scratch import materialize_with_count
from planchet.sources.warehouse import Warehouse

# A fixed partition count makes centroid initialization reproducible on any Spark cluster.
_TRAINING_PARTITIONS = 4


def lookalike_coins(
    spark: SparkSession, data_dir: str, neighbors: int = 5
) -> DataFrame:
    """Return the exact nearest neighbors of each measured coin by weight, diameter and thickness."""
    measured_coins = Warehouse(spark, data_dir)["coins"].filter(
        "weight > 0 AND size > 0 AND thickness > 0"
    )
    points = measured_coins.selectExpr(
        "api_id AS id",
        *(f"ln({axis}) AS {axis}" for axis in ("weight", "size", "thickness")),
    )
    return nearest_neighbors(points, neighbors).toDF(
        "api_id", "neighbor_no", "neighbor_api_id", "distance"
    )


def cluster_coin_standards(
    spark: SparkSession, data_dir: str, clusters: int = 12, seed: int = 0
) -> DataFrame:
    """Cluster measured coins by weight and diameter with k-means, numbering clusters by ascending weight.

    Coins are pre-aggregated into a grid with 1% steps. K-means is trained on the weighted grid points, whose count does
    not grow with the catalog, and a second pass assigns each coin to its nearest centroid.
    """
    measured_coins = Warehouse(spark, data_dir)["coins"].filter(
        "weight > 0 AND size > 0"
    )
    points = measured_coins.selectExpr("api_id", "ln(weight) AS x", "ln(size) AS y")
    centroids = _fit_centroids(points, clusters, seed) or [(0.0, 0.0)]
    candidates_sql = ", ".join(
        f"struct(pow(x - ({x}D), 2) + pow(y - ({y}D), 2) AS gap, {cluster_no} AS cluster_no, {x}D AS x, {y}D AS y)"
        for cluster_no, (x, y) in enumerate(centroids, 1)
    )
    return points.selectExpr(
        "api_id", f"array_min(array({candidates_sql})) AS centre"
    ).selectExpr(
        "api_id",
        "centre.cluster_no",
        "exp(centre.x) AS center_weight",
        "exp(centre.y) AS center_size",
    )


def _fit_centroids(
    points: DataFrame, clusters: int, seed: int
) -> list[tuple[float, float]]:
    """Fit k-means centroids on grid cell means. Exact decimal sums make the means independent of summation order."""
    cells = points.groupBy(expr("rint(x * 100)"), expr("rint(y * 100)"))
    cell_mean = array(
        [decimal_mean(col(axis).cast("decimal(12,9)")) for axis in ("x", "y")]
    )
    grid = cells.agg(cell_mean.alias("point"), count("*").alias("coins"))
    grid, cell_count = materialize_with_count(grid.select("point", "coins"))
    if cell_count <= clusters:
        return sorted(tuple(row.point) for row in grid.collect())
    train_df = grid.repartition(_TRAINING_PARTITIONS, "point").sortWithinPartitions(
        "point"
    )
    kmeans = KMeans(k=clusters, seed=seed, weightCol="coins", tol=0.01)
    model = kmeans.fit(train_df.withColumn("features", array_to_vector("point")))
    return sorted(
        (round(float(x), 9), round(float(y), 9)) for x, y in model.clusterCenters()
    )
