"""Test near-duplicate detection for documents and vectors against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from planchet.llm.cross_polytope import (
    CrossPolytopeLsh,
    find_near_duplicate_vectors,
    hadamard_transform,
)
from planchet.llm.links import assign_tiles, rebatch_by_tile
from planchet.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_embeddings_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {node: min(component) for node, component in components.items()}


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def mutate_text(seed, source_words, num_edits):
    rng = random.Random(seed)
    mutated_words = list(source_words)
    for word in words(seed, num_edits):
        mutated_words[rng.randrange(len(mutated_words))] = word
    return " ".join(mutated_words)


def test_tiles_have_bounded_size_and_cover_each_probe_member_pair_once(scattered):
    entries_df = scattered.range(300).selectExpr(
        "id",
        "id div 250 AS bucket",
        "id % 2 = 0 AS is_probe",
        "id % 3 > 0 AS is_member",
    )
    batches = (
        assign_tiles(entries_df, entries_df.select("id"), tile_rows=20)
        .toArrow()
        .to_batches(max_chunksize=17)
    )
    tiles = [
        (batch["id"].to_numpy(), *tile)
        for batch, batch_tiles in rebatch_by_tile(batches)
        for tile in batch_tiles
    ]
    assert max(len(probes) + len(members) for _, probes, members in tiles) < 80
    assert sorted(
        (probe, member)
        for ids, probes, members in tiles
        for probe in ids[probes]
        for member in ids[members]
    ) == [
        (probe, member)
        for probe in range(0, 300, 2)
        for member in range(300)
        if member % 3 and probe // 250 == member // 250
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_document_clusters_match_brute_force(scattered, width):
    chain_words = words(1, 400)
    distinct_words = [f"w{i}" for i in range(99 + width)]
    texts = [*EDGE_CASE_TEXTS, "A", "a  b", "A\x0bB\n", "É", "é", None]
    texts += [
        " ".join(distinct_words),
        " ".join(distinct_words[20:]),
        " ".join(distinct_words[:-21]),
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 9)]
    texts += [mutate_text(seed, words(2, 150), seed % 12) for seed in range(120)]
    texts += [
        generate_text(3, 30) + " " + generate_text(seed, 12) for seed in range(200, 240)
    ]
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in enumerate(texts)}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b])
        > 0
    ]
    expected = [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_connected_components(
            shingles, edges
        ).items()
    ]
    assert_same_rows(
        find_near_duplicates(
            make_documents_df(scattered, texts), MinHashConfig(width), 16
        ).collect(),
        expected,
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    retained_rows = [
        (3, text + " more"),
        (4, "alone"),
        (5, None),
        (6, None),
        (7, "one version"),
    ]
    dropped_rows = [
        (9, text),
        (8, text.replace("a", "A")),
        (4, "alone"),
        (7, "other version"),
        (None, "no id"),
    ]
    dropped_rows += [retained_rows[0], (8, "another text under a linked id")]
    assert_same_rows(
        drop_near_duplicates(
            make_documents_df(spark, retained_rows + dropped_rows)
        ).collect(),
        make_documents_df(spark, retained_rows).collect(),
    )


def test_match_threshold_depends_on_miss_rate():
    assert (
        MinHashConfig().matches,
        MinHashConfig(miss_rate=0.5).matches,
        MinHashConfig(threshold=1).matches,
    ) == (82, 103, 128)


def test_fast_transform_matches_hadamard_matrix():
    hadamard_matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == hadamard_matrix


def test_lsh_uses_fewer_tables_with_more_probes_and_more_hashes_with_more_vectors():
    single_probe, multi_probe, large_corpus = (
        CrossPolytopeLsh.sized_for(num_vectors, 64, 0.95, 1e-4, num_probes)
        for num_vectors, num_probes in [(10**4, 1), (10**4, 4), (10**9, 4)]
    )
    assert (
        multi_probe.tables < single_probe.tables / 2
        and multi_probe.hashes < large_corpus.hashes
    )


@pytest.mark.parametrize("width", [3, 100])
def test_vector_clusters_match_brute_force(scattered, width):
    rng = np.random.default_rng(width)
    centres = rng.standard_normal((60, width))
    points = (
        centres[np.minimum(rng.integers(0, 90, 400), 59)]
        + 0.23 * rng.standard_normal((400, width))
    ).astype("f4")
    points[350:] = points[349]
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    cluster_ids = reference_connected_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id in cluster_ids.items()
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(scattered, enumerate(points.tolist())),
        miss_rate=1e-7,
        tile_rows=50,
    )
    assert_same_rows(result_df.collect(), expected)


def test_invalid_vectors_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        *[[float("inf"), 1.0]] * 2,
    ]
    valid_vector_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (22, [2.0, 0.1]),
        (22, [2.0, 0.1]),
        (23, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *valid_vector_rows], "double"
        )
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 23]
    ]
    assert_same_rows(
        result_df.collect(),
        expected + [(vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)],
    )
