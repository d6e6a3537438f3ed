"""Exact top-k search with one KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size. A task builds a tree from its shard using median splits,
stores a tight bounding box for each node, and runs a best-first traversal. A node is pruned for any query whose k-th
score exceeds the node's upper bound.

Each query first searches a single shard. The k-th score from that shard is then used as a score threshold on all other
shards, which return only the results that meet it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from planchet.llm.batches import run_start_mask
from planchet.llm.vectors import as_matrix, is_finite
from planchet.sources.scratch import materialize

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_QUERY_BATCH_SIZE = 2048
_INT64_INFO = np.iinfo(np.int64)


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    shard_values: int = 1 << 22,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id. The score is the inner
    product or the negative squared distance, with ties broken by the smaller ``vec_id``. If both inputs have integer
    embeddings, scores are exact longs that saturate on overflow. Each shard holds about ``shard_values`` vector
    elements.

    Rows are skipped if the id or vector is null, or if the vector contains a null, NaN or infinity. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"k must be positive, and metric one of {INNER_PRODUCT} and {EUCLIDEAN}"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors, queries = (
        materialize(_select_valid_vectors(df, numeric_type))
        for df in (vectors, queries)
    )
    num_vectors = vectors.count()
    width = vectors.union(queries).agg(F.max(size("vector"))).first()[0] or 1
    num_shards = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        -(-num_vectors * width // shard_values),
    )
    primary_shard = pmod(xxhash64("id"), lit(num_shards))

    def search(sharded_queries: DataFrame) -> DataFrame:
        points = vectors.withColumns({"shard": primary_shard, "is_query": lit(False)})
        rows = points.unionByName(
            sharded_queries.withColumn("is_query", lit(True)), allowMissingColumns=True
        )
        rows = rows.repartitionById(
            num_shards, col("shard").cast("int")
        ).sortWithinPartitions("shard", "is_query")
        search_partition = partial(_search_shards, k, metric, width, leaf_rows)
        return rows.mapInArrow(
            search_partition, f"query_id long, vec_id long, score {numeric_type}"
        )

    first_pass = materialize(
        search(
            queries.withColumns(
                {"shard": primary_shard, "floor": lit(None).cast(numeric_type)}
            )
        )
    )
    thresholds = first_pass.groupBy(col("query_id").alias("id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    replicated_queries = queries.join(thresholds, "id", "left").withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    candidates = first_pass.union(
        search(replicated_queries.filter(col("shard") != primary_shard))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class KdTree:
    """An array-backed KD-tree rooted at node 0.

    Node ``i`` covers the points in ``spans[i]``, with a bounding box from ``lows[i]`` to ``highs[i]``.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: str, leaf_rows: int
    ):
        order = np.arange(len(points))
        lows = []
        highs = []
        self.spans = [slice(0, len(points))]
        self.children = []
        for span in self.spans:
            node_points = points[order[span]].astype(np.float64)
            mid = (span.stop - span.start) // 2
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            self.children.append(
                [len(self.spans), len(self.spans) + 1]
                if len(node_points) > leaf_rows
                else []
            )
            if len(node_points) > leaf_rows:
                order[span] = order[span][
                    np.argpartition(
                        node_points[:, (highs[-1] - lows[-1]).argmax()], mid
                    )
                ]
                self.spans += [
                    slice(span.start, span.start + mid),
                    slice(span.start + mid, span.stop),
                ]
        self.ids = ids[order]
        self.points = points[order]
        self.metric = metric
        self.lows = np.array(lows)
        self.highs = np.array(highs)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` points that meet each query's score threshold, using one traversal for all queries."""
        float_queries = queries.astype(np.float64)
        magnitude_bound = np.abs(float_queries).max() + max(
            np.abs(self.lows[0]).max(), np.abs(self.highs[0]).max()
        )
        max_abs_score = queries.shape[1] * magnitude_bound**2
        # Doubles add integers exactly only up to 2**53, so use Python ints beyond that. Bounds get a rounding tolerance.
        exact_queries = (
            queries.astype(object)
            if queries.dtype.kind == "i" and max_abs_score >= 1 << 53
            else float_queries
        )
        tolerance = max_abs_score * 1e-12

        top_k = _TopKBuffer(thresholds, k)
        heap = [(-np.inf, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, rows, bounds = heapq.heappop(heap)
            rows = rows[bounds >= top_k.scores[rows, -1]]
            if not len(rows):
                continue
            for child in self.children[node]:
                bounds = self.bounds(child, float_queries[rows]) + tolerance
                heapq.heappush(heap, (-bounds.max(), child, rows, bounds))
            if not self.children[node]:
                ids = self.ids[self.spans[node]]
                scores = self.scores(node, exact_queries[rows])
                query_idx, point_idx = np.nonzero(
                    (scores >= top_k.scores[rows, -1:]) & (query_ids[rows, None] != ids)
                )
                top_k.offer(
                    rows[query_idx], ids[point_idx], scores[query_idx, point_idx]
                )
        rows, slots = np.nonzero(top_k.is_found)
        result_columns = {
            "vec_id": top_k.ids[rows, slots],
            "score": top_k.scores[rows, slots],
        }
        return pa.record_batch({"query_id": query_ids[rows]} | result_columns)

    def bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the node's bounding box."""
        low, high = self.lows[node], self.highs[node]
        if self.metric == INNER_PRODUCT:
            return queries @ low + np.maximum(queries, 0) @ (high - low)
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)

    def scores(self, node: int, queries: np.ndarray) -> np.ndarray:
        points = self.points[self.spans[node]].astype(queries.dtype)
        if self.metric == INNER_PRODUCT:
            scores = queries @ points.T
        else:
            scores = np.stack(
                [-((queries - point) ** 2).sum(axis=1) for point in points], axis=1
            )
        return (
            np.clip(scores, -_INT64_INFO.max, _INT64_INFO.max)
            if scores.dtype == object
            else scores
        ).astype(self.points.dtype)


class _TopKBuffer:
    """The running top-k results for each query, sorted best first. Empty slots hold the query's score threshold."""

    def __init__(self, thresholds: np.ndarray, k: int):
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.ids, self.is_found = np.zeros(self.scores.shape, np.int64), np.zeros(
            self.scores.shape, bool
        )

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows = rows[run_start_mask(rows)]
        k = self.scores.shape[1]
        is_found = np.append(self.is_found[updated_rows], np.ones(len(rows), bool))
        rows = np.append(np.repeat(updated_rows, k), rows)
        ids = np.append(self.ids[updated_rows], ids)
        scores = np.append(self.scores[updated_rows], scores)
        order = np.lexsort((ids, ~is_found, -scores, rows))
        top_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        (
            self.ids[updated_rows],
            self.scores[updated_rows],
            self.is_found[updated_rows],
        ) = (ids[top_idx], scores[top_idx], is_found[top_idx])


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    df = df.filter(col("vec_id").isNotNull() & is_finite("embedding"))
    vector = F.min(col("embedding").cast(f"array<{numeric_type}>"))
    return df.groupBy(col("vec_id").cast("long").alias("id")).agg(
        vector.alias("vector")
    )


def _search_shards(
    k: int, metric: str, width: int, leaf_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each shard's tree once and stream its queries. Input must be sorted by shard, points before queries."""
    tree, tree_shard = None, None
    for (shard, is_query), blocks in groupby(
        _split_by_shard_and_role(batches), _shard_and_role
    ):
        if not is_query:
            points = pa.concat_batches(list(blocks))
            tree = KdTree(
                points["id"].to_numpy(),
                as_matrix(points["vector"], width),
                metric,
                leaf_rows,
            )
            tree_shard = shard
        elif shard == tree_shard:
            for block in blocks:
                thresholds = block["floor"].fill_null(
                    -_INT64_INFO.max
                    if pa.types.is_integer(block["floor"].type)
                    else -np.inf
                )
                yield tree.search(
                    block["id"].to_numpy(),
                    as_matrix(block["vector"], width),
                    thresholds.to_numpy(),
                    k,
                )


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_start = run_start_mask(
            batch["shard"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
        )
        is_start[::_QUERY_BATCH_SIZE] = True
        starts = np.flatnonzero(is_start).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _shard_and_role(block: pa.RecordBatch) -> tuple[int, bool]:
    return block["shard"][0].as_py(), block["is_query"][0].as_py()
