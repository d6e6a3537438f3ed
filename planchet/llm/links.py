"""Shared helpers for near-duplicate detection: tiled pairwise comparison within buckets, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    when,
)

from planchet.llm.batches import run_start_mask
from planchet.operators.graph import connected_components
from planchet.operators.skew import lookup
from planchet.sources.scratch import materialize, materialize_with_count

_TILE_ROWS_PER_TASK = 50_000

Tile = tuple[np.ndarray, np.ndarray]


def assign_tiles(entries: DataFrame, payload: DataFrame, tile_rows: int) -> DataFrame:
    """Assign rows to tiles so that each ``is_probe``/``is_member`` pair in a ``bucket`` shares exactly one tile.

    A bucket's probes and members are hashed into blocks of about ``tile_rows`` rows, and each ``tile`` pairs one probe
    block with one member block. This splits large buckets across tasks and avoids materialising pairs as rows. Buckets
    with nothing to compare are dropped before ``payload`` is joined on ``id``. An optional ``weight`` column sets how
    many rows an entry counts as, and other columns are passed through. Read the result with :func:`rebatch_by_tile`.
    """
    weight = col("weight") if "weight" in entries.columns else lit(1)

    def count_blocks(role: str) -> Column:
        return ceil(F.sum(when(col(role), least(weight, lit(tile_rows)))) / tile_rows)

    bucket_sizes = entries.groupBy("bucket").agg(
        count_blocks("is_probe").alias("high"),
        count_blocks("is_member").alias("wide"),
        count("*").alias("size"),
    )
    grid_entries = lookup(
        entries,
        bucket_sizes.filter("size > 1 AND high > 0 AND wide > 0"),
        "bucket",
        "inner",
    )
    grid_entries = grid_entries.withColumns(
        {"down": expr("pmod(hash(id), high)"), "across": expr("pmod(hash(id), wide)")}
    )
    probe_tiles = expr(
        "IF(is_probe, sequence(down * wide, down * wide + wide - 1), array())"
    )
    member_tiles = expr(
        "IF(is_member, sequence(across, high * wide - 1, wide), array())"
    )
    tiles, num_rows = materialize_with_count(
        grid_entries.withColumn(
            "tile", explode(array_union(probe_tiles, member_tiles))
        ).selectExpr(
            *entries.drop("is_probe", "is_member", "weight").columns,
            "tile",
            "is_probe AND tile div wide = down AS is_probe",
            "is_member AND tile % wide = across AS is_member",
        )
    )
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        num_rows // _TILE_ROWS_PER_TASK,
    )
    return (
        tiles.join(payload, "id")
        .repartition(num_partitions, "bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Tile]]]:
    """Rebatch :func:`assign_tiles` output on tile boundaries, with each tile's probe and member row indices."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if last_tile_start := _tile_starts(buffer)[-1]:
            yield _split_tiles_by_role(buffer[:last_tile_start])
            buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield _split_tiles_by_role(buffer)


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in ``edges`` (``src``, ``dst``) with its component's smallest id as ``component_id``."""
    labels = materialize(connected_components(edges))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(labels, min_ids, "component", "inner").selectExpr(
        "node AS id", "component_id"
    )


def with_components(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` and ``kept`` columns. A row whose ``key`` has no edges forms a singleton component."""
    joined = df.join(components.withColumnRenamed("id", key), key, "left")
    component_id = coalesce("component_id", key)
    return joined.withColumns(
        {"component_id": component_id, "kept": col(key) == component_id}
    )


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    return np.flatnonzero(
        run_start_mask(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
    ).tolist()


def _split_tiles_by_role(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, list[Tile]]:
    boundaries = _tile_starts(batch)[1:]
    rows_by_role = (
        np.flatnonzero(batch[role].to_numpy(zero_copy_only=False))
        for role in ("is_probe", "is_member")
    )
    return batch, list(
        zip(
            *(
                np.split(rows, np.searchsorted(rows, boundaries))
                for rows in rows_by_role
            )
        )
    )
