"""Connected components, shortest paths and PageRank over a DataFrame of edges (``src``, ``dst``).

Each iteration is materialized to shared scratch storage. This truncates lineage, tolerates executor loss, and makes
every join read plain scans, so adaptive query execution can split a skewed, high-degree node across several tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by

from planchet.operators import graph_tasks
from planchet.operators.ordering import with_row_number
from planchet.operators.rows import union_all
from planchet.operators.skew import lookup
from planchet.sources.scratch import materialize, materialize_with_count

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_TASK = 1_000_000

_STEPS_PER_QUERY = 5
_TABLES_PER_UNION = 16


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by an arbitrary member node.

    Uses randomized graph contraction until no edges remain. Each node gets a random priority (``ticket``) and merges
    into the best-priority node that any task finds connected to it. This shrinks even a long chain by about half or
    more, so the number of passes is logarithmic in the graph's size rather than proportional to its diameter, and each
    pass processes less data than the previous one.
    """
    leader_mappings = [
        leaders.drop("place")
        for leaders in _contract_graph(edges, task_edges, with_places=False)
    ]
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = lookup(leaders, labels.toDF("leader", "final"), "leader")
        labels = labels.select("node", coalesce("final", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _contract_graph(
    edges: DataFrame, task_edges: int, with_places: bool
) -> list[DataFrame]:
    """Return one DataFrame per pass, mapping each remaining ``node`` to its ``leader`` and position (``place``)."""
    node_type = edges.schema["src"].dataType.simpleString()
    proposal_schema = (
        f"node {node_type}, leader {node_type}, ticket bigint, place bigint"
    )
    edges, edge_count = materialize_with_count(edges.select("src", "dst"))
    leader_mappings = []
    while True:
        propose = partial(
            graph_tasks.propose_leaders,
            seed=len(leader_mappings),
            task_edges=task_edges,
            with_places=with_places,
        )
        if edge_count <= task_edges:
            # A graph that fits in one task is fully contracted, so the proposals cannot conflict and no edges remain.
            return [
                *leader_mappings,
                materialize(
                    edges.coalesce(1)
                    .mapInPandas(propose, proposal_schema)
                    .drop("ticket")
                ),
            ]
        proposals = edges.mapInPandas(propose, proposal_schema)
        best_proposal_aggs = (
            min_by(column, "ticket").alias(column) for column in ("leader", "place")
        )
        leader_mappings.append(
            materialize(proposals.groupBy("node").agg(*best_proposal_aggs))
        )
        leaders = leader_mappings[-1].drop("place")
        edges, edge_count = materialize_with_count(
            edges.join(leaders.toDF("src", "one"), "src")
            .join(leaders.toDF("dst", "other"), "dst")
            .where("one != other")
            .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
            .distinct()
        )


def shortest_hops(
    edges: DataFrame, sources: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the minimum ``hops`` along directed edges from any ``node`` in ``sources`` to each reachable ``node``.

    Edges are partitioned into blocks of ``task_edges`` that keep neighbouring nodes together. In each pass, every block
    with an improved distance is searched by a single task, and only the improvements are written. The number of passes
    therefore depends on how often a shortest path crosses block boundaries, not on its length.
    """
    self_loops = sources.selectExpr("node AS src", "node AS dst")
    blocks = _assign_edge_blocks(
        materialize(edges.select("src", "dst").union(self_loops).distinct()), task_edges
    )
    node_blocks = materialize(blocks.selectExpr("src AS node", "block").distinct())
    search_schema = (
        f"node {edges.schema['src'].dataType.simpleString()}, hops int, searched bigint"
    )

    improvements = [
        sources.distinct().selectExpr("node", "0 AS hops", "-1L AS searched")
    ]
    while True:
        frontier, frontier_size = materialize_with_count(
            improvements[-1].join(node_blocks, "node").where("block != searched")
        )
        distances = (
            union_all(improvements).groupBy("node").agg(F.min("hops").alias("hops"))
        )
        if not frontier_size:
            return distances
        if len(improvements) == _TABLES_PER_UNION:
            improvements = [distances := materialize(distances)]
        active_blocks = blocks.join(
            frontier.select("block").distinct(), "block", "left_semi"
        )
        cogrouped = active_blocks.groupBy("block").cogroup(
            frontier.toDF(*frontier.columns).groupBy("block")
        )
        candidates = cogrouped.applyInPandas(
            graph_tasks.search_block, search_schema
        ).groupBy("node")
        candidates = candidates.agg(
            F.min("hops").alias("hops"), min_by("searched", "hops").alias("searched")
        )
        improved_df = candidates.join(
            distances.toDF("node", "known"), "node", "left"
        ).where("known IS NULL OR hops < known")
        improvements.append(materialize(improved_df.drop("known")))


def _assign_edge_blocks(edges: DataFrame, task_edges: int) -> DataFrame:
    """Assign each edge a ``block``. Sorting nodes by their path in the contraction hierarchy preserves locality."""
    leader_mappings = _contract_graph(edges, task_edges, with_places=True)
    leader_paths = leader_mappings.pop().selectExpr(
        "node", "array(struct(leader, place)) AS line"
    )
    for leaders in reversed(leader_mappings):
        leader_paths = lookup(leaders, leader_paths.toDF("leader", "line"), "leader")
        leader_paths = leader_paths.selectExpr(
            "node",
            "array_append(coalesce(line, array()), struct(leader, place)) AS line",
        )
    numbered_edges = with_row_number(
        edges.join(leader_paths.toDF("src", "line"), "src"),
        ["line", "src", "dst"],
        "position",
    )
    return numbered_edges.selectExpr(
        "src", "dst", f"(position - 1) div {task_edges} AS block"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after a fixed number of iterations over distinct edges between them.

    Each iteration gives every node the same base score, which then propagates along the edges. A final score is thus a
    weighted sum of the mass that reaches the node after 0, 1, 2, ... steps, starting from unit mass on every node.
    Propagation needs no global aggregate between steps, so several steps run in one query, and each step involves fewer
    nodes unless the graph has cycles. The base scores are derived afterwards from the constraint that scores sum to 1.
    """
    src_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    # Filtering nulls here gives every use of a step the same plan, so Spark computes it only once.
    weighted_edges = materialize(lookup(edges, src_weights, "src", "inner")).where(
        "src IS NOT NULL AND dst IS NOT NULL"
    )

    mass_dfs = [nodes.selectExpr("node", "1D AS mass", "0 AS step")]
    for completed_steps in range(0, iterations, _STEPS_PER_QUERY):
        mass_df = mass_dfs[-1].where(col("step") == completed_steps).drop("step")
        step_dfs = []
        for step in range(
            completed_steps + 1, min(completed_steps + _STEPS_PER_QUERY, iterations) + 1
        ):
            contributions = lookup(
                weighted_edges, mass_df.toDF("src", "mass"), "src", "inner"
            )
            mass_df = contributions.groupBy(col("dst").alias("node")).agg(
                expr("sum(mass * share) AS mass")
            )
            step_dfs.append(mass_df.withColumn("step", lit(step)))
        mass_dfs.append(materialize(union_all(step_dfs)))

    all_steps_df = union_all(mass_dfs)
    mass_by_step = dict(all_steps_df.groupBy("step").sum("mass").collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * mass_by_step.get(step, 0) for step, base in enumerate(base_scores, 1)
        )
        base_scores.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1))
    return all_steps_df.groupBy("node").agg(
        F.sum(col("mass") * lit(base_scores)[col("step")]).alias("score")
    )
