"""Test sequence packing against the tokenizers library and a brute-force scan of all sequences for each piece."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from planchet.llm import batches
from planchet.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign,
    pack_documents,
)
from planchet.llm.tokenizing import DocumentEncoder
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    make_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)


@pytest.mark.parametrize(
    "path", [WORD_BPE, BYTE_BPE], ids=["word by word", "whole texts"]
)
def test_encoder_matches_library_token_ids(path, monkeypatch):
    monkeypatch.setattr(batches, "_CACHED_FRAGMENTS", 300)
    rng = random.Random(1)
    parts = [*"aaZs'.,,  \n\t7éΣ́ ", "'ll", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(parts, k=20)) for _ in range(600)
    ]
    encode = DocumentEncoder(Path(path).read_text("utf-8"), end_id=1)
    actual = []
    for batch in [texts[:2], *(texts[i : i + 50] for i in range(2, len(texts), 50))]:
        ids, offsets = encode(pa.array(batch))
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*ids, 1] for ids in reference_token_ids(path, texts)]


def brute_force_packing(offsets, capacity, cost):
    doc_spans = zip(offsets, offsets[1:])
    pending = [
        (start, min(capacity, doc_end - start))
        for doc_start, doc_end in doc_spans
        for start in range(doc_start, doc_end, capacity)
    ]
    sequences = [[] for _ in range(-(-offsets[-1] // capacity))]
    assignments = []
    while pending:
        pending.sort(key=lambda piece: (-piece[1], piece[0]))
        start, length = pending.pop(0)
        if candidates := [
            i
            for i, piece_lengths in enumerate(sequences)
            if sum(piece_lengths) + length <= capacity
        ]:
            sequence_id = min(candidates, key=lambda i: sum(map(cost, sequences[i])))
        else:
            sequence_id = min(range(len(sequences)), key=lambda i: sum(sequences[i]))
            remaining_capacity = capacity - sum(sequences[sequence_id])
            pending.append((start + remaining_capacity, length - remaining_capacity))
            length = remaining_capacity
        assignments.append([start, length, sequence_id, sum(sequences[sequence_id])])
        sequences[sequence_id].append(length)
    return sorted(assignments)


@pytest.mark.parametrize("seed", range(20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    lengths = np.random.default_rng(seed).choice(
        [1, 2, 7, 7, 20, 33, 40, 64, 65, 150], seed * 4 + 1
    )
    offsets = batches.lengths_to_offsets(lengths)
    cost = AttentionCost(1, 0.25)
    assert assign(offsets, 64, cost).tolist() == brute_force_packing(
        offsets.tolist(), 64, cost
    )


def test_balances_costs_better_than_sequential_packing():
    offsets = batches.lengths_to_offsets(
        np.random.default_rng(0).integers(1, 1000, 2000)
    )
    cost = AttentionCost()
    _, lengths, sequence_ids, _ = assign(offsets, 2048, cost).T
    boundaries = np.union1d(offsets, np.arange(0, offsets[-1], 2048))
    sequential_costs = np.bincount(boundaries[:-1] // 2048, cost(np.diff(boundaries)))[
        :-1
    ]
    assert np.bincount(sequence_ids, cost(lengths)).std() < sequential_costs.std() / 2


def test_each_token_is_packed_exactly_once(spark):
    texts = EDGE_CASE_TEXTS + [generate_text(seed, seed * 3) for seed in range(60)]
    pieces_df = pack_documents(
        make_documents_df(spark, texts), WORD_BPE, end_id=1, capacity=100
    )
    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    rows = pieces_df.collect()
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.length) == (
            len(ids_by_document[row.doc_id]),
            len(row.ids) // 4,
        )
        ids_by_document[row.doc_id] += unpack_token_ids(row.ids)
    assert ids_by_document == {
        doc_id: [*ids, 1]
        for doc_id, ids in enumerate(reference_token_ids(WORD_BPE, texts))
    }
    assert all(row.doc_tokens == len(ids_by_document[row.doc_id]) for row in rows)

    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(ids_by_sequence[row.sequence_id])
        ids_by_sequence[row.sequence_id] += unpack_token_ids(row.ids)
    padding = [100 - len(ids) for ids in ids_by_sequence.values()]
    assert min(padding) == 0 and sum(padding) < 2 * 100
    for row in assemble_sequences(pieces_df, pad_id=7, capacity=100).collect():
        assert (
            unpack_token_ids(row.ids)[: sum(row.piece_lengths)]
            == ids_by_sequence[row.sequence_id]
        )


@pytest.mark.parametrize("rows, expected", [(4, [1] * 4), (3, [1] * 3 + [7] * 5)])
def test_packs_duplicate_null_id_rows_and_pads_unless_length_is_power_of_two(
    spark, rows, expected
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(None, None)] * rows, partitions=1),
        WORD_BPE,
        end_id=1,
        capacity=8,
    )
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(pieces_df, pad_id=7, capacity=8).collect()
    ] == [expected]
