"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. The fraction of posting
lists in which two sets collide approximates their Jaccard similarity, so pairs with enough collisions become
candidates, and each candidate is verified against the full sets.

*Prefix filtering.* A pair that collides in ``matches`` posting lists must collide outside the ``matches - 1`` longest
lists of either document. Only each document's remaining, shortest lists are therefore merged.

*Skipping.* Long posting lists, such as those for common phrases, are never scanned. Their collisions are counted from
a one-byte code per coordinate, and a pair is pruned as soon as it can no longer reach the threshold. Pairs that are
already connected are also skipped: each list is first compared against a pivot document, which connects a large
cluster of duplicates in linear time, and after that only documents from different components are compared.

Candidate pairs are not all materialised as rows, since a cluster of loosely similar documents has quadratically many.
Instead, each document is routed to buckets for the neighbourhoods that contain its candidates, and pairs are verified
within those buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit

from planchet.llm.batches import (
    binary_to_matrix,
    matrix_to_binary,
    lengths_to_offsets,
    releases_memory,
    run_start_mask,
    splitmix64,
    rebatch_by_text_size,
)
from planchet.llm.documents import join_findings, unwrap_documents, wrap_documents
from planchet.llm.links import (
    Tile,
    label_components,
    assign_tiles,
    rebatch_by_tile,
    with_components,
)
from planchet.llm.steps import eager_shuffle_cleanup
from planchet.operators.graph_tasks import find_component_roots
from planchet.operators.skew import lookup
from planchet.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    temporary_scratch,
)

_SIGNATURE_SCHEMA = (
    "id long, n_shingles long, fingerprint binary, postings array<long>, codes binary"
)
_CANDIDATE_SCHEMA = "id long, component_id long, n_shingles long, bucket long, is_probe boolean, is_member boolean"

_PRODUCTS_PER_CHUNK = 1 << 17

# When sizing tiles, a document counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 1000


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate detection.

    Two documents are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. ``coordinates`` is the signature length and must be a multiple of 8. ``miss_rate`` bounds the
    false negative rate of candidate generation for pairs exactly at the threshold; more similar pairs are missed far
    less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.coordinates < 8
            or self.coordinates % 8
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def matches(self) -> int:
        """The number of collisions a candidate needs, set as high as possible without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), tile_rows: int = 1024
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and only that document is marked ``kept``.
    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle size
    forms a single shingle.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null ``doc_id`` are dropped.
    Rows that share a ``doc_id`` each produce an output row, but are treated as one document with all of their matches.
    Other columns are ignored, and an empty input returns an empty result.
    """
    spark = docs.sparkSession
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text.alias("text")
    ).filter("id IS NOT NULL")
    output_path = new_scratch_path(spark)
    with eager_shuffle_cleanup(spark), temporary_scratch(spark):
        fingerprints, signatures = _build_distinct_signatures(texts, similarity)
        non_empty_docs = fingerprints.filter("n_shingles > 0")
        exact_duplicates = (
            signatures.selectExpr("fingerprint", "id AS src")
            .join(non_empty_docs, "fingerprint")
            .filter("src != id")
        )
        prefixes = materialize(_prefix_postings(signatures, similarity.matches))
        # Only documents with prefix postings can be candidates, so the other texts need not be read again.
        candidate_texts = materialize(
            join_findings(
                texts, prefixes.select("id").distinct(), "id", "left_semi"
            ).distinct()
        )

        edges = _verify_candidates(
            _find_pivot_candidates(prefixes, signatures, similarity.matches),
            candidate_texts,
            similarity,
            tile_rows,
        )
        components = materialize(
            label_components(edges.union(exact_duplicates.select("src", "id")))
        )
        candidates = _find_remaining_candidates(
            prefixes, signatures, components, similarity.matches, tile_rows
        )
        edges, num_edges = materialize_with_count(
            _verify_candidates(candidates, candidate_texts, similarity, tile_rows)
        )
        if num_edges:
            components = label_components(components.toDF("src", "dst").union(edges))
        shingle_counts = fingerprints.selectExpr("id AS doc_id", "n_shingles")
        return materialize(
            with_components(shingle_counts, components, "doc_id"), output_path
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_near_duplicates` cluster, unchanged.

    If several rows share that id, one whose text sorts first is kept. Rows with a null ``doc_id`` are dropped.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    deduplicated = join_findings(
        wrap_documents(docs).filter("doc_id IS NOT NULL"),
        duplicate_ids,
        "doc_id",
        "left_anti",
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return unwrap_documents(deduplicated, docs)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return unwrap_documents(
        deduplicated.withColumn("place", row_number).filter("place = 1"), docs
    )


def _build_distinct_signatures(
    texts: DataFrame, similarity: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint`` and ``n_shingles``, and one signature per distinct shingle set.

    Each signature is keyed by the smallest ``id`` with that set. Signatures take about as much storage as the texts, so
    the per-row signatures are deleted after deduplication.
    """
    spark = texts.sparkSession
    fingerprints_path = new_scratch_path(spark)
    signatures_path = new_scratch_path(spark)
    with temporary_scratch(spark):
        sketches = materialize(
            texts.mapInArrow(partial(_sketch_partition, similarity), _SIGNATURE_SCHEMA)
        )
        fingerprints = materialize(
            sketches.select("id", "n_shingles", "fingerprint"), fingerprints_path
        )
        by_signature = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles", "postings", "codes"
        )
        return fingerprints, materialize(
            by_signature.agg(F.min("id").alias("id")), signatures_path
        )


def _prefix_postings(signatures: DataFrame, matches: int) -> DataFrame:
    """Return each signature's shared postings as ``id`` and ``bucket``, excluding its ``matches - 1`` longest lists."""
    postings = signatures.select("id", explode("postings").alias("bucket"))
    # Materialise the counts so that their shuffle is cleaned up before the two ranking shuffles start.
    shared_buckets = materialize(postings.groupBy("bucket").count().filter("count > 1"))
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), "bucket")
    )
    ranked = postings.join(shared_buckets, "bucket").withColumn("place", rank)
    return ranked.filter(col("place") >= matches).select("id", "bucket")


def _find_pivot_candidates(
    prefixes: DataFrame, signatures: DataFrame, matches: int
) -> DataFrame:
    """Find candidates by comparing each posting list's pivot (its smallest id) with the rest of the list."""
    pivots = (
        prefixes.groupBy("bucket")
        .agg(F.min("id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    pairs = (
        lookup(prefixes, pivots, "bucket", "inner")
        .select("pivot", "id")
        .filter("pivot != id")
        .distinct()
    )
    doc_codes = signatures.select("id", "codes", "n_shingles")
    pairs = pairs.join(doc_codes, "id").join(
        doc_codes.toDF("pivot", "pivot_codes", "pivot_shingles"), "pivot"
    )
    return pairs.mapInArrow(partial(_filter_pivot_pairs, matches), _CANDIDATE_SCHEMA)


def _find_remaining_candidates(
    prefixes: DataFrame,
    signatures: DataFrame,
    components: DataFrame,
    matches: int,
    tile_rows: int,
) -> DataFrame:
    """Find cross-component candidates. Only documents outside a posting list's largest component need to probe."""
    entries = materialize(with_components(prefixes, components, "id").drop("kept"))
    component_sizes = entries.groupBy("bucket", "component_id").agg(
        count("*").alias("size"), F.min("id").alias("pivot")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        expr("max(struct(size, component_id)).component_id AS largest"),
        expr("named_struct('size', sum(size), 'pivot', min(pivot)) AS list"),
        # Posting lists with two documents were already checked in the pivot pass.
        expr("count(*) > 1 AND sum(size) > 2 AS is_open"),
    )
    entries = materialize(
        lookup(entries, bucket_stats.filter("is_open"), "bucket", "inner")
    )

    # Key each document's neighbourhood by the pivot of its longest posting list, which similar documents tend to share.
    neighbourhoods = entries.groupBy("id", "component_id").agg(
        expr("max(list).pivot AS home")
    )
    payload = neighbourhoods.join(signatures.select("id", "codes", "n_shingles"), "id")
    entries = entries.selectExpr(
        "id", "bucket", "component_id != largest AS is_probe", "true AS is_member"
    )
    return assign_tiles(entries, payload, tile_rows).mapInArrow(
        partial(_generate_tile_candidates, matches), _CANDIDATE_SCHEMA
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: MinHashConfig, tile_rows: int
) -> DataFrame:
    """Verify each bucket's candidates on their full shingle sets, and return enough edges to connect all matches."""
    weight = (1 + F.max("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    role_flags = (F.max(role).alias(role) for role in ("is_probe", "is_member"))
    candidates = materialize(
        candidates.groupBy("id", "bucket", "component_id").agg(*role_flags, weight)
    )
    candidate_texts = join_findings(texts, candidates.select("id"), "id", "left_semi")
    return assign_tiles(candidates, candidate_texts, tile_rows).mapInArrow(
        partial(_verify_partition, similarity), "src long, dst long"
    )


@releases_memory
def _sketch_partition(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = [
            _hash_shingles(text, similarity.shingle_words)
            for text in batch["text"].to_pylist()
        ]
        postings = _compute_postings(shingle_sets, similarity.coordinates)
        sketches = {
            "id": batch["id"],
            "n_shingles": list(map(len, shingle_sets)),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "postings": pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * similarity.coordinates,
                postings.ravel(),
            ),
            "codes": matrix_to_binary(postings.astype(np.uint8)),
        }
        yield pa.record_batch(sketches)


def _compute_postings(
    shingle_sets: list[np.ndarray], num_coordinates: int
) -> np.ndarray:
    """Return a posting key per set and coordinate: a hash of the coordinate and the shingle its MinHash selects."""
    coordinates = np.arange(num_coordinates, dtype=np.uint64)
    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = splitmix64(coordinates).astype(np.uint32)[:, None] | 1
    signatures = np.zeros((len(shingle_sets), num_coordinates), np.uint64)
    for shingles, signature in zip(shingle_sets, signatures):
        if len(shingles):
            hashes32 = shingles.astype(np.uint32) | 1
            step = max(1, _PRODUCTS_PER_CHUNK // len(shingles))
            for start in range(0, num_coordinates, step):
                signature[start : start + step] = shingles[
                    (multipliers[start : start + step] * hashes32).argmin(axis=1)
                ]
    return splitmix64(signatures + coordinates).view(np.int64)


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = len(word_hashes) - min(shingle_words, len(word_hashes)) + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = splitmix64(hashes) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(splitmix64(hashes))
    return hashes[run_start_mask(hashes)]


def _filter_colliding_pairs(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray, matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs whose ``codes`` agree in at least ``matches`` coordinates, comparing eight at a time."""
    mismatch_budget = np.full(len(left), codes.shape[1] - matches, np.int32)
    low_bits = np.uint64(0x7F7F7F7F7F7F7F7F)
    for column in codes.view(np.uint64).T:
        if not len(left):
            break
        differences = column[left] ^ column[right]
        # Set one bit per non-zero byte, so the popcount is the number of mismatched coordinates.
        mismatch_budget -= np.bitwise_count(
            (differences | (differences & low_bits) + low_bits) & ~low_bits
        )
        if not (within_budget := mismatch_budget >= 0).all():
            left = left[within_budget]
            right = right[within_budget]
            mismatch_budget = mismatch_budget[within_budget]
    return left, right


def _find_tile_candidates(
    codes: np.ndarray, components: np.ndarray, tile: Tile, matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's cross-component (probe, member) pairs with at least ``matches`` collisions, sorted by probe."""
    probes, members = tile
    probe_idx, member_idx = np.nonzero(components[probes, None] != components[members])
    return _filter_colliding_pairs(
        codes, probes[probe_idx], members[member_idx], matches
    )


def _filter_pivot_pairs(
    matches: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        codes = np.concatenate(
            [
                binary_to_matrix(batch[codes_col], np.uint8)
                for codes_col in ("codes", "pivot_codes")
            ]
        )
        pairs = batch.take(
            _filter_colliding_pairs(
                codes, *np.arange(len(codes)).reshape(2, -1), matches
            )[0]
        )
        for id_col, size_col in (("pivot", "pivot_shingles"), ("id", "n_shingles")):
            documents = pa.record_batch(
                {
                    "id": pairs[id_col],
                    "component_id": pairs[id_col],
                    "n_shingles": pairs[size_col],
                }
            )
            yield _build_candidate_batch(
                documents, pairs["pivot"].to_numpy(), is_probe=id_col == "pivot"
            )


@releases_memory
def _generate_tile_candidates(
    matches: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in rebatch_by_tile(batches):
        codes = binary_to_matrix(batch["codes"], np.uint8)
        components = batch["component_id"].to_numpy()
        neighbourhoods, neighbourhood_idx = np.unique(
            batch["home"].to_numpy(), return_inverse=True
        )
        probe_keys, member_keys = [], []
        for tile in tiles:
            probes, members = _find_tile_candidates(codes, components, tile, matches)
            probe_keys.append(
                np.unique(probes * len(neighbourhoods) + neighbourhood_idx[members])
            )
            member_keys.append(
                np.unique(members * len(neighbourhoods) + neighbourhood_idx[probes])
            )
        for packed_keys, is_probe in ((probe_keys, True), (member_keys, False)):
            rows, partner_idx = np.divmod(
                np.concatenate(packed_keys), len(neighbourhoods)
            )
            source, target = (
                (neighbourhood_idx[rows], partner_idx)
                if is_probe
                else (partner_idx, neighbourhood_idx[rows])
            )
            yield _build_candidate_batch(
                batch.take(rows),
                splitmix64(neighbourhoods[source]).view(np.int64)
                ^ neighbourhoods[target],
                is_probe,
            )


def _build_candidate_batch(
    documents: pa.RecordBatch, buckets: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    columns = {name: documents[name] for name in ("id", "component_id", "n_shingles")}
    probe_mask = np.full(len(buckets), is_probe)
    return pa.record_batch(
        columns | {"bucket": buckets, "is_probe": probe_mask, "is_member": ~probe_mask}
    )


@releases_memory
def _verify_partition(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(1 << 20).as_integer_ratio()
    )
    matches = similarity.matches
    for batch, tiles in rebatch_by_tile(batches):
        for probes, members in (tile for tile in tiles if all(map(len, tile))):
            start = min(probes[0], members[0])
            rows = batch[start : max(probes[-1], members[-1]) + 1]
            shingle_sets = [
                _hash_shingles(text, similarity.shingle_words)
                for text in rows["text"].to_pylist()
            ]
            codes = _compute_postings(shingle_sets, similarity.coordinates).astype(
                np.uint8
            )
            components = rows["component_id"].to_numpy()
            pairs = np.stack(
                _find_tile_candidates(
                    codes, components, (probes - start, members - start), matches
                )
            )

            overlaps = _intersection_sizes(shingle_sets, *pairs)
            set_sizes = np.array(list(map(len, shingle_sets)))
            is_similar = denominator * overlaps >= numerator * (
                set_sizes[pairs].sum(axis=0) - overlaps
            )
            roots = find_component_roots(len(shingle_sets), pairs[:, is_similar])
            non_roots = np.flatnonzero(
                (roots != np.arange(len(shingle_sets))) & (set_sizes > 0)
            )
            yield pa.record_batch(
                {
                    "src": rows["id"].take(roots[non_roots]),
                    "dst": rows["id"].take(non_roots),
                }
            )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the number of shingles each pair of sets shares. Pairs must be sorted by ``left``."""
    shingles = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    encoded_sets = pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, shingle_sets))), shingles.indices
    )
    overlaps = np.zeros(len(left), np.int64)
    in_left_set = np.zeros(len(shingles.dictionary), bool)
    starts = np.flatnonzero(run_start_mask(left)).tolist()
    for pairs in map(slice, starts, [*starts[1:], len(left)]):
        left_set = encoded_sets[left[pairs.start]].values.to_numpy()
        right_sets = encoded_sets.take(right[pairs])
        in_left_set[left_set] = True
        overlaps[pairs] = np.diff(
            lengths_to_offsets(in_left_set[right_sets.values.to_numpy()])[
                right_sets.offsets.to_numpy()
            ]
        )
        in_left_set[left_set] = False
    return overlaps
