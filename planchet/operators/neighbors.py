"""Exact k-nearest-neighbour search in low-dimensional space, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
)

from planchet.operators.neighbor_tasks import SpacePartitioner, search_cell
from planchet.operators.skew import lookup, top_n_per_group
from planchet.sources.scratch import materialize, materialize_with_count

POINTS_PER_CELL = 100_000

# These bound the size of the sample collected to choose the splits, and of the partitioner sent to every task.
_MAX_DEPTH = 16
_SAMPLE_PER_CELL = 32


def nearest_neighbors(
    points_df: DataFrame, k: int, cell_points: int = POINTS_PER_CELL
) -> DataFrame:
    """Return each row's ``k`` nearest other rows: ``id``, ``neighbor_no`` (1-based), ``neighbor_id`` and ``distance``.

    ``points_df`` has a unique bigint ``id``; its other columns are finite coordinates. Space is partitioned into cells
    of about ``cell_points`` points. Each location is searched in its own cell first, which bounds the search radius,
    and then only in the cells within that radius. Rows with identical coordinates share one search, and only ``k + 1``
    of them are needed as candidates, so heavily duplicated points add no search cost.
    """
    coord_cols = [column for column in points_df.columns if column != "id"]
    k_with_self = k + 1
    candidates_df, num_candidates = materialize_with_count(
        top_n_per_group(points_df, coord_cols, ["id"], k_with_self)
    )
    partitioner = _partition_space(
        candidates_df.select(coord_cols), num_candidates, cell_points
    )
    # Cells still too large at maximum depth are hashed into buckets. Every query bucket is paired with every
    # candidate bucket.
    num_buckets = max(1, -(-num_candidates // (cell_points << partitioner.depth)))
    hash_bucket = pmod(F.hash(*coord_cols), lit(num_buckets))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=partitioner.home(batch[coord_cols].to_numpy()))

    def replicate_to_nearby_cells(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            indexes, cells = partitioner.others_within(
                *(batch[cols].to_numpy() for cols in (coord_cols, "radius", "cell"))
            )
            yield batch.iloc[indexes].assign(cell=cells)

    def search_cells(queries_df: DataFrame) -> DataFrame:
        queries_df = queries_df.select("cell", *coord_cols).toDF("cell", *coord_cols)
        output_schema = (
            f"{queries_df.schema.toDDL()}, ids array<bigint>, distances array<double>"
        )
        salted_queries_df = queries_df.select(
            "*", hash_bucket.alias("asking"), all_buckets.alias("living")
        )
        salted_candidates_df = candidates_df.select(
            "*", all_buckets.alias("asking"), hash_bucket.alias("living")
        )
        cogrouped = salted_queries_df.groupBy("cell", "asking", "living").cogroup(
            salted_candidates_df.groupBy("cell", "asking", "living")
        )
        return cogrouped.applyInPandas(
            lambda queries, candidates: search_cell(
                queries[["cell", *coord_cols]], candidates, coord_cols, k_with_self
            ),
            output_schema,
        )

    candidates_df = materialize(
        candidates_df.mapInPandas(
            assign_cells, f"{candidates_df.schema.toDDL()}, cell bigint"
        )
    )
    home_matches_df = materialize(search_cells(candidates_df.where("rank = 1")))
    bounds_df = (
        home_matches_df.groupBy("cell", *coord_cols)
        .agg(F.min(array_max("distances")).alias("radius"))
        .where("radius > 0")
    )
    nearby_matches_df = search_cells(
        bounds_df.mapInPandas(replicate_to_nearby_cells, bounds_df.schema)
    )

    sorted_hits = sort_array(flatten(collect_list(arrays_zip("distances", "ids"))))
    nearest_df = (
        home_matches_df.unionByName(nearby_matches_df)
        .groupBy(coord_cols)
        .agg(F.slice(sorted_hits, 1, k_with_self).alias("hits"))
    )
    neighbors = F.filter(
        "hits",
        lambda hit: (hit["ids"] != col("id")) & (hit["distances"] < float("inf")),
    )
    return (
        lookup(points_df, nearest_df, coord_cols, "inner")
        .select("id", posexplode(F.slice(neighbors, 1, k)))
        .selectExpr(
            "id",
            "pos + 1 AS neighbor_no",
            "col.ids AS neighbor_id",
            "col.distances AS distance",
        )
    )


def _partition_space(
    coords_df: DataFrame, num_points: int, cell_points: int
) -> SpacePartitioner:
    """Partition space into balanced cells, at least one per core. Sampling affects only the balance, never results."""
    cell_count = max(
        coords_df.sparkSession.sparkContext.defaultParallelism,
        num_points // cell_points,
    )
    depth = min((cell_count - 1).bit_length(), _MAX_DEPTH)
    sample = coords_df.sample(
        fraction=min(1.0, _SAMPLE_PER_CELL * 2**depth / max(num_points, 1)), seed=0
    ).toArrow()
    return SpacePartitioner(
        np.column_stack([column.to_numpy() for column in sample.columns]), depth
    )
