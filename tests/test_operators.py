"""Tests that compare the distributed operators with simple sequential reference implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, rank, row_number

from planchet.functions.text import collate_ci_ai
from planchet.operators.graph import connected_components, page_rank, shortest_hops
from planchet.operators.merge import build_insert_rows, upsert
from planchet.operators.neighbors import nearest_neighbors
from planchet.operators.ordering import (
    with_row_number,
    with_running_aggregates,
    with_offset_values,
)
from planchet.operators.rows import (
    add_column,
    fill_defaults,
    create_dataframe,
    upsert_by_key,
)
from planchet.operators.skew import lookup, top_n_per_group
from planchet.operators.statistics import with_median
from planchet.schemas import COINS, ISSUERS, RELATED_TYPES
from tests.support import assert_same_rows, get_executed_plan

NOW = datetime(2025, 4, 1, 12)


@pytest.fixture(scope="module")
def events(scattered):
    """Return a skewed DataFrame with a hot key covering over a third of the rows, many ties and null keys."""
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", "a", "b", "c", None]),
            rng.randrange(-5, 20),
        )
        for row_id in range(300)
    ]
    return scattered.createDataFrame(rows, "id long, team string, value long")


def test_rows_are_numbered_across_partitions(events):
    order = [desc("value"), collate_ci_ai("team"), "id"]
    expected_df = events.withColumn("number", row_number().over(Window.orderBy(*order)))
    numbered_df = with_row_number(events, order, "number")
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(numbered_df.collect(), expected_df.collect())
    assert with_row_number(events.filter("id < 0"), order, "number").collect() == []
    assert with_row_number(events.filter("id = 5"), order, "number").first().number == 1


def test_running_aggregates_carry_across_blocks(events):
    numbered_df = with_row_number(events, ["team", "id"], "position")
    aggregates = {
        "total": (F.sum, col("value")),
        "low": (F.min, col("value")),
        "rare": (F.max, expr("if(value > 17, id, NULL)")),
    }
    window = Window.partitionBy("team").orderBy("id")
    expected_df = numbered_df.withColumns(
        {
            name: agg_func(value).over(window)
            for name, (agg_func, value) in aggregates.items()
        }
    )
    assert_same_rows(
        with_running_aggregates(
            numbered_df, ["team"], "position", block_rows=7, **aggregates
        ).collect(),
        expected_df.collect(),
    )


def test_offset_values_match_lag_within_group(events):
    numbered_df = with_row_number(events, ["team", "id"], "position")
    expected_df = numbered_df.withColumn(
        "before", lag("value").over(Window.partitionBy("team").orderBy("id"))
    )
    actual_df = with_offset_values(
        numbered_df, ["team"], "position", -1, before=col("value")
    )
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )


@pytest.mark.parametrize("order", [["value"], ["value", "id"]])
def test_salted_top_n_matches_window_rank(events, order):
    expected_df = events.withColumn(
        "rank", rank().over(Window.partitionBy("team").orderBy(*order))
    ).filter("rank <= 9")
    assert_same_rows(
        top_n_per_group(events, ["team"], order, 9).collect(), expected_df.collect()
    )


def test_medians_are_exact(events):
    rows = with_median(
        events.filter("team IS NOT NULL"), "team", "value", "id"
    ).collect()
    values_by_team = defaultdict(list)
    for row in events.filter("team IS NOT NULL").collect():
        values_by_team[row.team].append(row.value)
    assert len(rows) == sum(map(len, values_by_team.values()))
    assert {(row.team, row.median, row.group_size) for row in rows} == {
        (team, statistics.median(values), len(values))
        for team, values in values_by_team.items()
    }


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    skewed_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("count = 10000").count() == 10_000


def test_upsert_matches_row_by_row_reference(scattered):
    rng = random.Random(2)
    target_rows = [
        {"id": 9, "api_code": "A", "name": "ninth", "wikidata_id": "Q9"},
        {
            "id": 4,
            "api_code": "a",
            "name": "fourth",
            "created_at": datetime(2020, 1, 1),
        },
        {"id": 5, "api_code": "untouched", "name": "fifth"},
    ]
    source_rows = [
        (
            seq,
            rng.choice(["a", "A", "b", "B", "c", None]),
            rng.choice([None, "x", "y"]),
            f"Q{seq}",
        )
        for seq in range(40)
    ]

    expected = {row["id"]: dict.fromkeys(ISSUERS.columns) | row for row in target_rows}
    for _, code, name, wikidata_id in source_rows:
        matched_ids = [
            row_id
            for row_id, row in expected.items()
            if code and (row["api_code"] or "").lower() == code.lower()
        ]
        if matched_ids:
            expected[min(matched_ids)]["name"] = name
        else:
            new_id = max(20, *expected) + 1
            expected[new_id] = dict(
                zip(ISSUERS.columns, (new_id, code, name, wikidata_id, NOW))
            )

    target_df = create_dataframe(scattered, ISSUERS, target_rows)
    source_df = scattered.createDataFrame(
        rng.sample(source_rows, 40),
        "turn int, api_code string, name string, wikidata_id string",
    )
    changes_df = upsert(
        ISSUERS,
        target_df,
        source_df,
        key="api_code",
        order="turn",
        update=["name"],
        last_id=20,
        now=NOW,
    )
    assert_same_rows(
        upsert_by_key(target_df, changes_df).collect(),
        (row.values() for row in expected.values()),
    )


def test_inserts_get_sequential_ids_and_defaults(spark):
    df = spark.createDataFrame([(7, 2), (3, 1)], "coin_id long, related_api_id long")
    inserted_df = build_insert_rows(RELATED_TYPES, df, "coin_id", 10, NOW).select(
        RELATED_TYPES.columns
    )
    assert_same_rows(inserted_df.collect(), [(11, 3, 1, None), (12, 7, 2, None)])

    default_row = fill_defaults(spark.range(1), COINS, NOW).first()
    assert (default_row.demonetized, default_row.created_at, default_row.title) == (
        0,
        NOW,
        None,
    )
    assert (
        fill_defaults(spark.range(1).withColumn("demonetized", lit(None)), COINS, NOW)
        .first()
        .demonetized
        is None
    )


def test_add_column_inserts_at_requested_position(spark):
    df = spark.createDataFrame([(1, 2)], "a int, c int")
    assert add_column(df, "b", "smallint", after="a").dtypes == [
        ("a", "int"),
        ("b", "smallint"),
        ("c", "int"),
    ]
    with pytest.raises(ValueError):
        add_column(df, "c", "int", after="a")


@pytest.fixture(scope="module")
def graph():
    """Return edges for a long chain that ends in a cycle and is fed by another, a hub, random edges and self-loops."""
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(1000, 1300)] + [(1300, 1290)]
    chain_edges += [
        (900, 901),
        (901, 902),
        (902, 900),
        (902, 1200),
        (1010, 1050),
        (1020, 7),
        (1030, 8),
    ]
    hub_edges = [(node, -7) for node in range(2000, 2200)]
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(120)]
    return (
        chain_edges
        + hub_edges
        + random_edges
        + random_edges[:10]
        + [(5000, 5000), (2**62, 2**62 + 1)]
    )


def test_connected_components_over_multiple_passes(scattered, graph):
    members_by_node = {node: {node} for edge in graph for node in edge}
    for src, dst in graph:
        merged = members_by_node[src] | members_by_node[dst]
        members_by_node.update(dict.fromkeys(merged, merged))

    labels = connected_components(
        scattered.createDataFrame(graph, "src long, dst long"), task_edges=25
    ).collect()
    components = defaultdict(set)
    for node, component in labels:
        components[component].add(node)
    assert len(labels) == len(members_by_node)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, members_by_node.values())
    )


@pytest.mark.parametrize("task_edges", [100, 10_000])
def test_shortest_hops_matches_bfs_for_single_and_multiple_blocks(
    spark, graph, task_edges
):
    start_nodes = [1000, 1100, 2000, 3, 4, 5, 9999, 2**62]
    expected, frontier, hops = {}, set(start_nodes), 0
    while frontier:
        expected |= dict.fromkeys(frontier, hops)
        frontier, hops = {dst for src, dst in graph if src in frontier} - set(
            expected
        ), hops + 1

    edges_df = spark.createDataFrame(graph, "src long, dst long")
    hops_df = shortest_hops(
        edges_df,
        spark.createDataFrame([(node,) for node in start_nodes], "node long"),
        task_edges,
    )
    assert_same_rows(hops_df.collect(), expected.items())


def test_long_bidirectional_chain_takes_far_fewer_passes_than_hops(spark, monkeypatch):
    cogroup_calls = []
    original_cogroup = GroupedData.cogroup
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda *args: cogroup_calls.append(1) or original_cogroup(*args),
    )
    chain_df = spark.range(9999).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 1) AS dst"
    )
    nodes_df = spark.range(10_000).selectExpr("xxhash64(id) AS node", "id")
    hops_df = shortest_hops(
        chain_df.union(chain_df.select("dst", "src")),
        nodes_df.filter("id = 0").drop("id"),
        task_edges=4000,
    )
    assert dict(hops_df.collect()) == dict(nodes_df.collect())
    assert len(cogroup_calls) < 50


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (4, 5)]
    adjacency = np.zeros((7, 7))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(7, 1 / 7)
    for _ in range(iterations):
        scores = 0.15 / 7 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    ranks_df = page_rank(
        spark.range(7).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long"),
        iterations,
        0.85,
    )
    assert_same_rows(ranks_df.collect(), enumerate(scores.tolist()))


@pytest.mark.parametrize("size, max_depth", [(1, 16), (4, 16), (900, 16), (200, 1)])
def test_nearest_neighbors_are_exact(spark, monkeypatch, size, max_depth):
    monkeypatch.setattr("planchet.operators.neighbors._MAX_DEPTH", max_depth)
    rng = random.Random(4)
    points = [
        rng.choice(
            [
                (1.0, 1.0, 1.0),
                (rng.gauss(0, 1), round(rng.random(), 1), 2.0),
                (rng.expovariate(0.01), 0.0, 0.0),
            ]
        )
        for _ in range(size)
    ]
    points_df = spark.createDataFrame(
        [(point_id, *point) for point_id, point in enumerate(points)],
        "id long, x double, y double, z double",
    )
    neighbors = defaultdict(dict)
    for row in sorted(nearest_neighbors(points_df, 5, cell_points=20).collect()):
        assert (
            row.neighbor_no == len(neighbors[row.id]) + 1 and row.neighbor_id != row.id
        )
        assert row.distance == pytest.approx(
            math.dist(points[row.id], points[row.neighbor_id])
        )
        neighbors[row.id][row.neighbor_id] = row.distance
    for point_id, point in enumerate(points):
        assert list(neighbors[point_id].values()) == pytest.approx(
            sorted(math.dist(point, other) for other in points)[1:6]
        )
