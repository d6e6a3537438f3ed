"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If two bytes are never adjacent in any token, no merge can join them. Splitting at those pairs and at word boundaries
produces short fragments that can be encoded independently. Each distinct fragment is merged once, vectorized across
fragments, and a text's token ids are the concatenation of its fragments' ids. Encoding and decoding each take a single
pass with no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from planchet.llm.batches import (
    MAX_BATCH_BYTES,
    FragmentCache,
    to_binary_array,
    split_ranges_by_size,
    concatenate_lists,
    flatten_bytes,
    select_id_and_text,
    lengths_to_offsets,
    releases_memory,
    run_start_mask,
    rebatch_by_text_size,
)
from planchet.llm.boundaries import (
    find_forced_boundaries,
    find_unmergeable_pairs,
    find_word_boundaries,
)

# Byte-level vocabularies map these bytes to themselves, and the others, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each text in full, matching the ``tokenizers`` library, without adding special tokens.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). ``with_decoded`` adds a
    ``decoded`` column by decoding those ids in the same pass. A special token that appears literally in a text is
    encoded as its own id.

    A null or empty text has no ids. Every input row produces one output row, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input produces no rows.
    """
    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_encode_partition, _broadcast_bpe(docs, tokenizer_path), with_decoded),
        schema,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced by U+FFFD.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(
        partial(_decode_partition, _broadcast_bpe(encoded_df, tokenizer_path)),
        "doc_id long, text string",
    )


class ByteBpe:
    """A byte-level BPE tokenizer, backed by lookup tables built from a tokenizer file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(non_printable, 256))
        token_to_id = {
            token.translate(unicode_to_byte).encode("latin-1"): id_
            for token, id_ in vocabulary.items()
        }
        self._special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int64
        )
        self.unjoinable = find_unmergeable_pairs(
            token_to_id.keys() - self._special.keys()
        )

        id_to_token = {
            id_: token for token, id_ in (token_to_id | self._special).items()
        }
        # The extra empty entry at the end is the fallback for out-of-range ids.
        self._spellings = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        pair_keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def encode(
        self, texts: pa.Array, cache: FragmentCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. ``cache`` must wrap :meth:`merge`."""
        data, offsets = flatten_bytes(texts)
        special_spans = self._find_specials(data, offsets)
        segment_offsets = np.concatenate([offsets, special_spans.ravel()])
        boundaries = find_word_boundaries(
            data, segment_offsets
        ) | find_forced_boundaries(data, segment_offsets, self.unjoinable)
        for start, end in special_spans.tolist():
            boundaries[start + 1 : end] = False
        fragment_offsets = np.flatnonzero(boundaries)
        return concatenate_lists(
            *cache(to_binary_array(data, fragment_offsets)),
            np.searchsorted(fragment_offsets, offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode concatenated token ids into texts, delimited by ``offsets``."""
        data, token_offsets = flatten_bytes(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        texts = to_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def merge(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids. Each iteration applies the lowest-rank merge in every active fragment."""
        data, offsets = flatten_bytes(fragments)
        token_ids = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        for special_token, id_ in self._special.items():
            if (row := fragments.index(special_token).as_py()) >= 0:
                token_ids[offsets[row]] = id_
                keep_mask[offsets[row] + 1 : offsets[row + 1]] = False

        positions = np.flatnonzero(keep_mask)
        fragment_ids = np.repeat(
            np.arange(len(fragments), dtype=np.int32), np.diff(offsets)
        )[positions]
        ranks = np.full(len(positions), _NO_MERGE, np.int32)
        is_stale = np.ones(len(positions), bool)
        while len(positions):
            pair_indices = np.flatnonzero(
                is_stale[:-1] & (fragment_ids[:-1] == fragment_ids[1:])
            )
            ranks[is_stale] = _NO_MERGE
            ranks[pair_indices] = self._rank(
                token_ids[positions[pair_indices]],
                token_ids[positions[pair_indices + 1]],
            )

            fragment_starts = np.flatnonzero(run_start_mask(fragment_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, fragment_starts),
                np.diff(fragment_starts, append=len(positions)),
            )
            is_active = min_ranks != _NO_MERGE
            merge_indices = _select_non_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            token_ids[positions[merge_indices]] = self._merged[ranks[merge_indices]]
            keep_mask[positions[merge_indices + 1]] = is_active[merge_indices + 1] = (
                False
            )

            is_stale = np.zeros(len(positions), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            positions, fragment_ids, ranks, is_stale = (
                column[is_active]
                for column in (positions, fragment_ids, ranks, is_stale)
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets],
            token_ids[keep_mask].astype(np.uint32),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ``(start, end)`` span of each special token in the texts, using leftmost-longest matching."""
        raw_bytes = data.tobytes()
        present_tokens = sorted(
            (token for token in self._special if token in raw_bytes),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_ranges = (
            zip(offsets.tolist(), offsets[1:].tolist()) if present_tokens else ()
        )
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(raw_bytes, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of overlapping pairs, as in ``aaaa``, starting with the first."""
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    return positions[
        (positions - positions[is_run_start][np.cumsum(is_run_start) - 1]) % 2 == 0
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        model.get("ignore_merges"),
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model.get("type", "BPE") != "BPE"
        or not is_byte_level
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be split at forced boundaries"
        )


def _broadcast_bpe(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer's lookup tables to the executors. Their size does not depend on the input data."""
    return df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(ByteBpe(tokenizer_path))
    )


@releases_memory
def _encode_partition(
    shared: Broadcast, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = cloudpickle.loads(shared.value)
    cache = FragmentCache(tokenizer.merge)
    for batch in rebatch_by_text_size(batches):
        ids, offsets = tokenizer.encode(batch["text"], cache)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(
            columns
            | ({"decoded": tokenizer.decode(ids, offsets)} if with_decoded else {})
        )


def _decode_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = cloudpickle.loads(shared.value)
    for batch in batches:
        for start, end in split_ranges_by_size(
            flatten_bytes(batch["ids"])[1], MAX_BATCH_BYTES
        ):
            data, offsets = flatten_bytes(batch["ids"][start:end])
            if (offsets % 4).any():
                raise ValueError("ids must be whole 32-bit integers")
            texts = tokenizer.decode(data.view("<u4"), offsets // 4)
            yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "text": texts})
