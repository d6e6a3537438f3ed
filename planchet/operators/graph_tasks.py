"""Task-local graph algorithms for bounded sets of edges. :mod:`planchet.operators.graph` partitions the graph."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def propose_leaders(
    batches: Iterator[pd.DataFrame], seed: int, task_edges: int, with_places: bool
) -> Iterator[pd.DataFrame]:
    """Assign each node a leader within chunks of about ``task_edges`` edges.

    The leader is the node with the lowest seeded hash (``ticket``) in the connected component. ``with_places`` also
    sets ``place`` to the node's position in a depth-first traversal, which keeps neighbours close together.
    """
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), task_edges):
            buffer.append(batch.iloc[start : start + task_edges])
            if sum(map(len, buffer)) >= task_edges:
                yield _assign_leaders(pd.concat(buffer), seed, with_places)
                buffer = []
    if buffer:
        yield _assign_leaders(pd.concat(buffer), seed, with_places)


def _assign_leaders(edges: pd.DataFrame, seed: int, with_places: bool) -> pd.DataFrame:
    codes, nodes = pd.factorize(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    )
    hashes = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
        np.int64
    )
    hash_order = np.argsort(hashes)
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    endpoints = np.argsort(hash_order)[codes].reshape(2, -1)
    roots = find_component_roots(len(nodes), endpoints)
    positions = _traversal_positions(len(nodes), endpoints) if with_places else 0
    return pd.DataFrame(
        {
            "node": nodes,
            "leader": nodes[roots],
            "ticket": hashes[roots],
            "place": positions,
        }
    )


def _traversal_positions(num_nodes: int, endpoints: np.ndarray) -> list[int]:
    adjacency: list[list[int]] = [[] for _ in range(num_nodes)]
    for src, dst in zip(*endpoints.tolist()):
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    positions, stack = {}, list(range(num_nodes))
    while stack:
        if (node := stack.pop()) not in positions:
            positions[node] = len(positions)
            stack += adjacency[node]
    return [positions[node] for node in range(num_nodes)]


def find_component_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's connected component.

    Nodes are numbered 0 to ``num_nodes - 1``. Each column of ``endpoints`` is an edge.
    """
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def search_block(edges: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum ``hops`` to each reachable ``node`` in one block of edges, from seeds with known ``hops``."""
    adjacency: dict[object, list] = {}
    for src, dst in zip(edges["src"].tolist(), edges["dst"].tolist()):
        adjacency.setdefault(src, []).append(dst)
    hops = {}
    queue = sorted(zip(seeds["hops"].tolist(), seeds["node"].tolist()))
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in hops:
            hops[node] = distance
            for neighbor in adjacency.get(node, ()):
                heapq.heappush(queue, (distance + 1, neighbor))
    return pd.DataFrame(
        {
            "node": list(hops),
            "hops": list(hops.values()),
            "searched": seeds["block"].iloc[0],
        }
    )
