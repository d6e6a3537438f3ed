"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH (Andoni, Indyk et al., 2015).

Each hash function applies a pseudo-random rotation (three rounds of sign flips and a fast Hadamard transform) and
returns the nearest signed axis. A bucket key combines several such hashes. Each vector belongs to one bucket per table
and also probes the next closest buckets. Colliding vectors are compared exactly.

Identical vectors are deduplicated first. Only bucket IDs are shuffled until a bucket is known to contain a candidate
pair, and each task returns a count and one edge per vector rather than the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, expr, posexplode, size, when

from planchet.llm.batches import splitmix64
from planchet.llm.links import (
    label_components,
    assign_tiles,
    rebatch_by_tile,
    with_components,
)
from planchet.llm.steps import eager_shuffle_cleanup
from planchet.llm.vectors import as_matrix, is_finite
from planchet.operators.graph_tasks import find_component_roots
from planchet.sources.scratch import materialize, new_scratch_path, temporary_scratch

# Hadamard rotations mix poorly in fewer dimensions than this.
_MIN_DIMENSIONS = 64

_BUCKETS_PER_VECTOR = 16
_VALUES_PER_CHUNK = 1 << 16
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """An LSH index for ``width``-dimensional vectors, with ``tables`` hash tables of ``hashes`` hash functions each."""

    width: int
    hashes: int
    probes: int
    tables: int = 1
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        width: int,
        threshold: float,
        miss_rate: float,
        probes: int,
    ) -> CrossPolytopeLsh:
        """Size the index so that unrelated vectors rarely collide and pairs at ``threshold`` meet ``miss_rate``.

        The per-table collision probability is estimated from random pairs. It does not depend on the data.
        """
        hashes = math.ceil(
            math.log(
                _BUCKETS_PER_VECTOR * max(num_vectors, 1),
                2 * max(width, _MIN_DIMENSIONS),
            )
        )
        lsh = cls(width, hashes, min(probes, 1 << hashes))
        left, noise = np.random.default_rng(lsh.seed).standard_normal(
            (2, _CALIBRATION_PAIRS, lsh.axes), np.float32
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        noise -= left * (left * noise).sum(axis=1, keepdims=True)
        right = threshold * left + math.sqrt(
            1 - threshold**2
        ) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
        collision_prob = (
            _pairs_collide(lsh.buckets(left)[:, 0], lsh.buckets(right)[:, 0]).sum() + 1
        ) / (_CALIBRATION_PAIRS + 2)
        return replace(lsh, tables=math.ceil(math.log(miss_rate, 1 - collision_prob)))

    @property
    def axes(self) -> int:
        return max(_MIN_DIMENSIONS, 1 << (self.width - 1).bit_length())

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, starting with the vector's home bucket."""
        shape = (self.tables, self.hashes, 3, self.axes, 1)
        signs = np.random.default_rng([self.seed, 1]).choice(
            np.array([-1, 1], np.float32), shape
        )
        buckets = np.empty((len(vectors), self.tables, self.probes), np.int64)
        chunk_size = max(1, _VALUES_PER_CHUNK // self.axes)
        for start in range(0, len(vectors), chunk_size):
            padded = np.pad(
                vectors[start : start + chunk_size],
                ((0, 0), (0, self.axes - vectors.shape[1])),
            )
            columns = np.ascontiguousarray(padded.T, np.float32)
            for table in range(self.tables):
                buckets[start : start + chunk_size, table] = self._probe(
                    columns, signs[table], table
                )
        return buckets

    def _probe(self, columns: np.ndarray, signs: np.ndarray, table: int) -> np.ndarray:
        """Return the lowest-cost bucket keys, where each hash contributes its nearest or second-nearest axis."""
        vector_idx = np.arange(columns.shape[1])
        keys, costs = np.full((len(vector_idx), 1), table, np.uint64), np.zeros(
            (len(vector_idx), 1), np.float32
        )
        for rotation in signs:
            rotated = columns
            for flips in rotation:
                rotated = hadamard_transform(rotated * flips)
            magnitudes, vertices, top_magnitudes = np.abs(rotated), [], []
            for _ in range(2):
                axes = magnitudes.argmax(axis=0)
                vertices.append(
                    (2 * axes + (rotated[axes, vector_idx] < 0)).astype(np.uint64)[
                        :, None
                    ]
                )
                top_magnitudes.append(magnitudes[axes, vector_idx][:, None])
                magnitudes[axes, vector_idx] = -1
            keys = np.hstack([splitmix64(keys) + vertex for vertex in vertices])
            costs = np.hstack(
                [costs, costs + (top_magnitudes[0] - top_magnitudes[1]) ** 2]
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = np.take_along_axis(keys, best, 1), np.take_along_axis(
                costs, best, 1
            )
        return keys.view(np.int64)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform to each column."""
    for level in range(len(columns).bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        butterfly = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=butterfly[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=butterfly[:, 1])
        columns = butterfly.reshape(columns.shape)
    return columns


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    probes: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. The false negative
    rate is about ``miss_rate`` at the threshold and far lower for more similar pairs; there are no false positives.
    ``component_id`` is the smallest ``vec_id`` in the connected component, and only that vector is marked ``kept``.

    An ``embedding`` that is null, empty or all zeros, or contains a null, NaN or infinity, has no links. Shorter vectors
    are zero-padded. Rows with a null ``vec_id`` are dropped, and rows that share one are deduplicated by taking the
    minimum valid vector. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    spark = embeddings.sparkSession
    is_valid = is_finite("embedding") & exists("embedding", lambda value: value != 0)
    vectors = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    output_path = new_scratch_path(spark)
    with eager_shuffle_cleanup(spark), temporary_scratch(spark):
        vectors = materialize(
            vectors.filter("vec_id IS NOT NULL")
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        valid = vectors.filter("vector IS NOT NULL")
        num_vectors, width = valid.agg(count("*"), F.max(size("vector"))).first()
        index = CrossPolytopeLsh.sized_for(
            num_vectors, width or 1, threshold, miss_rate, probes
        )

        distinct = valid.groupBy("vector").agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        )
        schema = f"vector {vectors.schema['vector'].dataType.simpleString()}, id long, copies long, buckets array<long>"
        hashed = materialize(
            distinct.mapInArrow(partial(_hash_partition, index), schema)
        )
        entries = hashed.select("id", posexplode("buckets").alias("place", "bucket"))
        entries = entries.selectExpr(
            "id",
            "bucket",
            "true AS is_probe",
            f"place % {index.probes} = 0 AS is_member",
        )
        compare = partial(_compare_tiles, index, threshold)
        edges = materialize(
            assign_tiles(entries, hashed, tile_rows).mapInArrow(
                compare, "src long, dst long, links long"
            )
        )

        link_counts = edges.groupBy(col("src").alias("id")).agg(
            F.sum("links").alias("links")
        )
        groups = hashed.drop("buckets").join(link_counts, "id", "left")
        groups = with_components(
            groups, label_components(edges.select("src", "dst").distinct()), "id"
        )
        n_links = expr("copies - 1 + coalesce(links, 0) AS n_links")
        clustered = valid.join(groups, "vector").select(
            "vec_id", n_links, "component_id"
        )
        invalid = vectors.filter("vector IS NULL").selectExpr("vec_id", "0L", "vec_id")
        return materialize(
            clustered.union(invalid).withColumn("kept", expr("vec_id = component_id")),
            output_path,
        )


def _rescale_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert to float64 and scale each vector by a power of two to avoid overflow and underflow."""
    matrix = as_matrix(vectors, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _probes_home_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Given each pair's buckets in one table, return whether the left vector probes the right one's home bucket."""
    return (left == right[:, :1]).any(axis=1)


def _pairs_collide(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _probes_home_bucket(left, right) | _probes_home_bucket(right, left)


def _hash_partition(
    index: CrossPolytopeLsh, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        buckets = index.buckets(_rescale_vectors(batch["vector"], index.width))
        offsets = np.arange(len(batch) + 1) * buckets[0].size
        yield batch.append_column(
            "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
        )


def _compare_tiles(
    index: CrossPolytopeLsh, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked vector ``src`` in a tile, yield its link count (including copies) and component root ``dst``."""
    for batch, tiles in rebatch_by_tile(batches):
        ids, copies, bucket_ids = (
            batch[name].to_numpy() for name in ("id", "copies", "bucket")
        )
        buckets = (
            batch["buckets"]
            .flatten()
            .to_numpy()
            .reshape(-1, index.tables, index.probes)
        )
        tables = (buckets == bucket_ids[:, None, None]).any(axis=2).argmax(axis=1)
        vectors = _rescale_vectors(batch["vector"], index.width)
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for probes, members in tiles:
            is_similar = (
                vectors[probes]
                @ vectors[members].T
                / (norms[probes, None] * norms[members])
                >= threshold
            )
            left, right = np.nonzero(is_similar & (probes[:, None] != members))
            if not len(left):
                continue
            left, right = _deduplicate_collisions(
                buckets, ids, probes[left], members[right], tables[probes[0]]
            )
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            start = min(probes[0], members[0])
            end = max(probes[-1], members[-1]) + 1
            roots[start:end] = start + find_component_roots(
                end - start, np.stack([left, right]) - start
            )
        rows = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {"src": ids[rows], "dst": ids[roots[rows]], "links": link_counts[rows]}
        )


def _deduplicate_collisions(
    buckets: np.ndarray,
    ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep each pair only in the first table where it collides, and in one direction only, so it is counted once."""
    for prev_table in range(table):
        if not len(left):
            break
        is_new = ~_pairs_collide(buckets[left, prev_table], buckets[right, prev_table])
        left, right = left[is_new], right[is_new]
    is_canonical = (ids[left] < ids[right]) | ~_probes_home_bucket(
        buckets[right, table], buckets[left, table]
    )
    return left[is_canonical], right[is_canonical]
