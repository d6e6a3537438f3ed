"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once in a corpus.

Identical *windows* of ``min_bytes`` are adjacent in a suffix array. A full corpus is too large to sort in one task, so
it is first partitioned such that identical windows always land in the same shard:

1. A window's *anchor* is its minimizer, the minimum hash over its shorter substrings. Identical windows have the same
   anchor, and many consecutive windows share one. If an anchor occurs only once in the corpus, its windows are unique.
2. Each remaining anchor picks one of the blocks containing it as its *leader*. Consecutive windows with the same leader
   are extracted as one *passage*, and identical passages are deduplicated, keeping a count of their copies.
3. Passages are partitioned by leader, and :mod:`planchet.llm.induced_sort` finds the repeated windows in each shard.
4. Skewed leaders, with too many passages for one shard, are repartitioned recursively using longer anchors. At the last
   level the anchor is the entire window, so all of its copies are deduplicated into one.

Hashes only determine partitioning. Repeats are detected by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from planchet.llm.batches import (
    MAX_BATCH_BYTES,
    split_ranges_by_size,
    flatten_bytes,
    lengths_to_offsets,
    releases_memory,
    run_start_mask,
    expand_ranges,
    rebatch_by_text_size,
)
from planchet.llm.documents import (
    DOC_KEY,
    join_findings,
    select_key_and_text,
    unwrap_documents,
    attach_findings,
    wrap_documents,
)
from planchet.llm.induced_sort import MAX_LCP, iter_suffixes_descending
from planchet.llm.spill import GrowingArray, Workspace
from planchet.llm.steps import eager_shuffle_cleanup
from planchet.operators.skew import lookup
from planchet.sources.folders import HadoopFolder
from planchet.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    temporary_scratch,
)

_WINDOW_SCHEMA = "id long, version int, first int, count int"

# Block size for leader selection. Also the maximum number of windows per passage.
_BLOCK_BYTES = 4096

_HASH_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShardingConfig:
    """Target bytes sorted per task, and the size above which a leader is considered skewed and is repartitioned.

    ``space`` sets where shards spill. It defaults to the shared checkpoint directory, if that is on a mounted file
    system.
    """

    shard_bytes: int = 4 << 20
    leader_bytes: int = 8 << 20
    space: Workspace | None = None


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add a ``repeats`` column with the maximal ``(start, end)`` UTF-8 byte spans covered by repeated substrings.

    A substring of ``min_bytes`` is repeated if it also occurs at any other position, in the same or another document.
    Overlapping occurrences count, all occurrences are marked, and matches never cross document boundaries.

    Text that is null, empty or shorter than ``min_bytes`` has no repeats. Each row is a separate document, so duplicate
    rows match each other, with or without a ``doc_id``. Input columns are preserved, except that an existing
    ``repeats`` is replaced. Empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_LCP}")
    spark = docs.sparkSession
    texts = select_key_and_text(docs).select(
        *DOC_KEY, col("text").cast("binary"), lit(1).alias("copies")
    )
    anchor_sizes = sorted(
        {min_bytes - min_bytes // 2, min_bytes - min_bytes // 16, min_bytes}
    )
    output_path = new_scratch_path(spark)
    with eager_shuffle_cleanup(spark), temporary_scratch(spark):
        windows = _find_repeated_windows(texts, min_bytes, anchor_sizes, sharding)
        byte_span = struct(
            col("first").alias("start"), expr(f"first + count + {min_bytes - 1} AS end")
        )
        spans = windows.groupBy(*DOC_KEY).agg(
            sort_array(collect_list(byte_span)).alias("spans")
        )
        findings = materialize(
            spans.select(*DOC_KEY, _merged(col("spans")).alias("repeats")), output_path
        )
    return attach_findings(
        docs, findings, "repeats", "array<struct<start: int, end: int>>"
    )


def strip_repeated_bytes(
    text: Column, repeats: Column, whole_characters: bool = False
) -> Column:
    """Return the UTF-8 bytes of ``text`` with the ``repeats`` spans removed.

    With ``whole_characters``, a character that is only partly covered by a span is removed entirely.
    """

    def strip_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist())
        stripped = [
            _remove_spans(text.as_py(), spans, whole_characters) if spans else None
            for text, spans in rows
        ]
        return pa.array(stripped, pa.binary())

    data = coalesce(text.cast("binary"), lit(b""))
    return coalesce(
        arrow_udf(strip_batch, "binary")(when(F.size(repeats) > 0, data), repeats), data
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans marked by :func:`find_repeats`, dropping documents that are reduced to only whitespace.

    Text remains valid UTF-8, ``n_chars`` is updated to match, and documents without repeats are unchanged.
    """
    annotated = find_repeats(wrap_documents(docs), min_bytes, sharding)
    has_repeats = F.size("repeats") > 0
    stripped_text = strip_repeated_bytes(
        col("text"), col("repeats"), whole_characters=True
    ).cast("string")
    edited = annotated.withColumn("edited", when(has_repeats, stripped_text))
    return unwrap_documents(
        edited.filter(~has_repeats | col("edited").rlike(r"\S")), docs, col("edited")
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_sizes: list[int], sharding: ShardingConfig
) -> DataFrame:
    """Return ``(first, count)`` ranges of repeated window offsets. Each input row counts as ``copies`` occurrences."""
    occurrences = materialize(_extract_passages(texts, window, anchor_sizes[0]))
    passage_key = [col("passage.id"), col("passage.version")]
    copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    passages = (
        occurrences.groupBy(*passage_key, "leader", "text")
        .agg(copies)
        .withColumn("size", length("text"))
    )
    passages, total_bytes = materialize_with_count(passages, F.sum("size"))

    results = []
    if anchor_sizes[1:] and total_bytes > sharding.leader_bytes:
        leader_sizes = passages.groupBy("leader").agg(F.sum("size").alias("load"))
        skewed_leaders, skewed_bytes = materialize_with_count(
            leader_sizes.filter(col("load") > sharding.leader_bytes), F.sum("load")
        )
        if skewed_bytes:
            skewed_passages = materialize(
                passages.join(skewed_leaders, "leader", "left_semi").select(
                    *DOC_KEY, "text", "copies"
                )
            )
            results.append(
                _find_repeated_windows(
                    skewed_passages, window, anchor_sizes[1:], sharding
                )
            )
            passages = passages.join(skewed_leaders, "leader", "left_anti")
            total_bytes = total_bytes - skewed_bytes

    spark = texts.sparkSession
    n_shards = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // sharding.shard_bytes)
    )
    process_shard = partial(
        _find_shard_repeats, window, sharding.space or _shared_workspace(spark)
    )
    results.append(
        passages.repartition(n_shards, "leader").mapInArrow(
            process_shard, _WINDOW_SCHEMA
        )
    )
    passage_repeats = materialize(reduce(DataFrame.union, results)).select(
        struct(*DOC_KEY).alias("passage"), "first", "count"
    )
    return occurrences.join(passage_repeats, "passage").selectExpr(
        *DOC_KEY, "start + first AS first", "count"
    )


def _extract_passages(texts: DataFrame, window: int, anchor_size: int) -> DataFrame:
    """Extract candidate passages that may repeat, with their ``start``, ``leader``, ``text`` and ``passage`` key."""
    find_anchors = partial(_find_anchors, window, anchor_size)
    anchors = materialize(
        texts.mapInArrow(find_anchors, f"{_WINDOW_SCHEMA}, anchor long, copies int")
    )
    block_hash = xxhash64(*DOC_KEY, expr(f"first div {_BLOCK_BYTES}"))
    leaders = anchors.groupBy("anchor").agg(
        F.min(block_hash).alias("leader"), F.sum("copies").alias("copies")
    )
    candidates = lookup(
        anchors.drop("copies"),
        leaders.filter("copies > 1").drop("copies"),
        "anchor",
        "inner",
    )
    runs_by_doc = candidates.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("first", "count", "leader"))).alias("runs")
    )

    schema = "id long, version int, copies int, start int, leader long, text binary"
    passages = join_findings(
        texts, materialize(runs_by_doc), DOC_KEY, "inner"
    ).mapInArrow(partial(_slice_passages, window), schema)
    passage_key = struct(
        xxhash64("leader", "text").alias("id"), F.hash("text").alias("version")
    )
    return passages.withColumn("passage", passage_key)


def _merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both the starts and the ends must be in ascending order."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _shared_workspace(spark: SparkSession) -> Workspace:
    scheme, _, path = HadoopFolder(spark, new_scratch_path(spark)).location.partition(
        ":"
    )
    return Workspace(path if scheme == "file" else None)


@releases_memory
def _find_anchors(
    window: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor."""
    for batch in rebatch_by_text_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < window:
            continue
        change_points, anchors = _find_anchor_changes(data, window, anchor_size)
        ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.unique(np.concatenate([change_points, offsets, ends]))
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_idx = np.flatnonzero(boundaries[:-1] < ends[rows])
        rows = rows[valid_idx]
        window_starts = boundaries[valid_idx]
        counts = np.diff(boundaries)[valid_idx]
        anchors = anchors[np.searchsorted(change_points, window_starts, "right") - 1]

        # Periodic text produces the same anchor consecutively. Collapse these into one run that counts as two copies.
        run_idx = np.flatnonzero(run_start_mask(rows, anchors))
        copies = np.minimum(
            np.diff(run_idx, append=len(rows))
            * batch["copies"].to_numpy()[rows[run_idx]],
            2,
        )
        columns = _build_window_columns(
            batch,
            rows[run_idx],
            window_starts[run_idx] - offsets[rows[run_idx]],
            np.add.reduceat(counts, run_idx),
        )
        yield pa.record_batch(
            columns
            | {
                "anchor": anchors[run_idx].view(np.int64),
                "copies": copies.astype(np.int32),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes, and its hash. Ties go to the leftmost substring."""
    position_mask = np.uint64((1 << (_HASH_CHUNK_SIZE + window).bit_length()) - 1)
    positions = np.arange(_HASH_CHUNK_SIZE + window, dtype=np.uint64)
    change_points, anchors, prev_position = [], [], -1
    for start in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        hashes = _rolling_reduce(
            data[start : start + _HASH_CHUNK_SIZE + window - 1].astype(np.uint64),
            anchor_size,
            _combine_hashes,
        )
        hashes *= np.uint64(_HASH_MULTIPLIER)
        sort_keys = hashes & ~position_mask | positions[: len(hashes)]
        min_keys = _rolling_reduce(
            sort_keys,
            window - anchor_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        min_positions = (min_keys & position_mask).view(np.int64)
        change_idx = np.flatnonzero(
            np.diff(min_positions, prepend=prev_position - start)
        )
        change_points.append(start + change_idx)
        anchors.append(hashes[min_positions[change_idx]])
        prev_position = start + min_positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining ranges that double in length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    mixed = left * np.uint64(pow(_HASH_MULTIPLIER, covered, 1 << 64))
    if covered > 4:
        mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed


def _slice_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        rows = batch["runs"].value_parent_indices().to_numpy()
        window_starts, counts, leaders = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        run_idx = np.flatnonzero(
            run_start_mask(
                rows, leaders, window_starts - lengths_to_offsets(counts)[:-1]
            )
        )
        counts = np.add.reduceat(counts, run_idx)

        n_blocks = -(-counts // _BLOCK_BYTES)
        run_idx = np.repeat(run_idx, n_blocks)
        block_offsets = _BLOCK_BYTES * expand_ranges(np.zeros_like(n_blocks), n_blocks)
        sizes = (
            np.minimum(np.repeat(counts, n_blocks) - block_offsets, _BLOCK_BYTES)
            + window
            - 1
        )
        starts = (window_starts[run_idx] + block_offsets).astype(np.int32)
        passages = batch.select([*DOC_KEY, "copies"]).take(rows[run_idx])
        passages = passages.append_column("start", pa.array(starts)).append_column(
            "leader", pa.array(leaders[run_idx])
        )

        data, offsets = flatten_bytes(batch["text"])
        raw_bytes, byte_ranges = data.tobytes(), np.stack(
            [offsets[rows[run_idx]] + starts, sizes], axis=1
        )
        for batch_start, batch_end in split_ranges_by_size(
            lengths_to_offsets(sizes), MAX_BATCH_BYTES
        ):
            texts = [
                raw_bytes[start : start + size]
                for start, size in byte_ranges[batch_start:batch_end].tolist()
            ]
            yield passages[batch_start:batch_end].append_column(
                "text", pa.array(texts, pa.binary())
            )


@releases_memory
def _find_shard_repeats(
    window: int, space: Workspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the repeated windows across all passages in a partition."""
    text = GrowingArray(space, np.uint8)
    copies = GrowingArray(space, np.uint8)
    ends = GrowingArray(space, np.int64)
    keys = {
        "id": GrowingArray(space, np.int64),
        "version": GrowingArray(space, np.int32),
    }
    ends.extend([0])
    for batch in rebatch_by_text_size(batches):
        data, offsets = flatten_bytes(batch["text"])
        ends.extend(len(text.values) + offsets[1:])
        text.extend(data)
        # Windows that extend past the end of their passage get a copy count of zero.
        passage_copies = batch["copies"].to_numpy().astype(np.uint8)
        zeros = np.zeros(len(batch), np.uint8)
        lengths = np.stack(
            [np.diff(offsets) - window + 1, np.full(len(batch), window - 1)], axis=1
        )
        copies.extend(
            np.repeat(np.stack([passage_copies, zeros], axis=1), lengths.ravel())
        )
        for name, column in keys.items():
            column.extend(batch[name].to_numpy())
    text.extend(np.zeros(window, np.uint8))

    copies, offsets = copies.values, ends.values
    starts = np.zeros(0, np.int64)
    group_ids = np.zeros(0, np.int64)
    last_group_id = 0
    for suffixes, lcp in iter_suffixes_descending(text.values, window, space):
        suffix_groups = last_group_id + np.cumsum(lcp < window)
        is_window = copies[suffixes] > 0
        starts = np.append(starts[-1:], suffixes[is_window])
        group_ids = np.append(group_ids[-1:], suffix_groups[is_window])
        match_idx = np.flatnonzero(group_ids[:-1] == group_ids[1:])
        last_group_id = suffix_groups[-1]
        copies[starts[match_idx]] = copies[starts[match_idx + 1]] = 2

    passages = pa.record_batch({name: column.values for name, column in keys.items()})
    for block in space.blocks(len(copies)):
        repeat_offsets = block.start + np.flatnonzero(copies[block] > 1)
        rows = np.searchsorted(offsets, repeat_offsets, "right") - 1
        run_idx = np.flatnonzero(
            run_start_mask(rows, repeat_offsets - np.arange(len(repeat_offsets)))
        )
        window_starts = repeat_offsets[run_idx] - offsets[rows[run_idx]]
        yield pa.record_batch(
            _build_window_columns(
                passages,
                rows[run_idx],
                window_starts,
                np.diff(run_idx, append=len(repeat_offsets)),
            )
        )


def _build_window_columns(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    window_starts: np.ndarray,
    counts: np.ndarray,
) -> dict:
    keys = {name: batch[name].take(rows) for name in DOC_KEY}
    return keys | {
        "first": window_starts.astype(np.int32),
        "count": counts.astype(np.int32),
    }


def _remove_spans(data: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span.values()), len(data)]
    parts = [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
    return (
        b"".join(part.decode(errors="ignore").encode() for part in parts)
        if whole_characters
        else b"".join(parts)
    )
