"""Cost-balanced packing of documents into training sequences.

A training step is bound by its slowest sequence, and attention cost is quadratic in document length. Documents are
therefore assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

Each task packs its own partition in pools of a few thousand sequences. No shuffle is needed, and the total padding per
pool is less than one sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from planchet.llm.batches import (
    to_binary_array,
    select_id_and_text,
    releases_memory,
    expand_ranges,
    rebatch_by_text_size,
)
from planchet.llm.tokenizing import DocumentEncoder, broadcast_tokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_cost double"
)
_SEQUENCE_BITS = 33
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece: ``linear * n + quadratic * n**2``. Defaults suit a causal transformer of width 1024."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return length * (self.linear + self.quadratic * length)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``sequence_cost``. Every token belongs
    to exactly one piece. A document is split only if it exceeds ``capacity`` or does not fit in any sequence. Sequence
    ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and rows with a null
    ``doc_id``. Ties on length go to the earlier piece, and ties on cost to the earlier sequence. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    pack_fn = partial(_pack_partition, definition, end_id, capacity, cost, pool_tokens)
    return select_id_and_text(docs).mapInArrow(pack_fn, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``piece_lengths`` (for the attention mask) and ``ids``. Sequences are padded to
    ``capacity`` unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    ids = when(bit_count("length") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id", col("pieces.length").alias("piece_lengths"), ids.alias("ids")
    )


def assign(offsets: np.ndarray, capacity: int, cost: AttentionCost) -> np.ndarray:
    """Assign the documents at ``offsets`` in a token pool to the minimum number of sequences.

    Returns one row ``(start in the pool, length, sequence, offset in the sequence)`` per piece, sorted by start.
    """
    piece_counts = -(-np.diff(offsets) // capacity)
    starts = np.repeat(offsets[:-1], piece_counts) + capacity * expand_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    pending = sorted(
        zip((-np.diff(starts, append=offsets[-1])).tolist(), starts.tolist())
    )

    n_sequences = -(-int(offsets[-1]) // capacity)
    remaining = [capacity] * n_sequences
    sequence_costs = [0.0] * n_sequences
    cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    # Max-heap by remaining capacity. Holds sequences too full for the current piece until a shorter piece fits.
    capacity_heap: list[tuple[int, int]] = []
    assignments = []
    while pending:
        negated_length, start = heapq.heappop(pending)
        length = -negated_length
        while capacity_heap and -capacity_heap[0][0] >= length:
            sequence = heapq.heappop(capacity_heap)[1]
            heapq.heappush(cost_heap, (sequence_costs[sequence], sequence))
        while cost_heap and remaining[cost_heap[0][1]] < length:
            sequence = heapq.heappop(cost_heap)[1]
            heapq.heappush(capacity_heap, (-remaining[sequence], sequence))

        sequence = heapq.heappop(cost_heap or capacity_heap)[1]
        if length > remaining[sequence]:
            heapq.heappush(
                pending, (remaining[sequence] - length, start + remaining[sequence])
            )
            length = remaining[sequence]
        assignments.append((start, length, sequence, capacity - remaining[sequence]))
        remaining[sequence] -= length
        sequence_costs[sequence] += cost(length)
        if remaining[sequence]:
            heapq.heappush(cost_heap, (sequence_costs[sequence], sequence))
    return np.array(sorted(assignments), np.int64).reshape(-1, 4)


@releases_memory
def _pack_partition(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    cost: AttentionCost,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for doc_ids, token_ids, offsets in _iter_document_pools(
        batches, definition, end_id, pool_tokens
    ):
        starts, lengths, sequences, sequence_offsets = assign(offsets, capacity, cost).T
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        sequence_costs = np.bincount(sequences, cost(lengths))
        pieces = {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": lengths,
            "ids": to_binary_array(token_ids, np.append(starts, len(token_ids))),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": base_sequence_id + sequences,
            "offset": sequence_offsets,
            "sequence_cost": sequence_costs[sequences],
        }
        pieces = pa.record_batch(pieces)
        sort_order = np.lexsort((sequence_offsets, sequences))
        for batch_start in range(0, len(sort_order), _PIECES_PER_BATCH):
            yield pieces.take(sort_order[batch_start : batch_start + _PIECES_PER_BATCH])
        base_sequence_id += len(sequence_costs)


def _iter_document_pools(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize documents and yield ``(doc_ids, token_ids, offsets)`` pools, flushing at ``pool_tokens`` tokens."""
    encoder = None
    doc_ids = []
    token_ids = []
    offsets = [[0]]
    n_tokens = 0
    for batch in rebatch_by_text_size(batches):
        encoder = encoder or DocumentEncoder(definition.value, end_id)
        batch_token_ids, batch_offsets = encoder(batch["text"])
        doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
        token_ids.append(batch_token_ids)
        offsets.append(n_tokens + batch_offsets[1:])
        n_tokens += len(batch_token_ids)
        if n_tokens >= pool_tokens:
            yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(
                offsets
            )
            doc_ids = []
            token_ids = []
            offsets = [[0]]
            n_tokens = 0
    if n_tokens:
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), np.concatenate(
            offsets
        )
