"""Tokenization with the ``tokenizers`` library, for the operators that pack or store token ids."""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from planchet.llm.batches import (
    FragmentCache,
    to_binary_array,
    concatenate_lists,
    flatten_bytes,
)

# Tokenizer config of the common lowercase BPE with an end-of-word suffix, which discards all whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_END_OF_WORD_SUFFIX = "</w>"

_INPUTS_PER_CALL = 256


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file to the executors. Its size does not depend on the data."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


class DocumentEncoder:
    """Encodes text like ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated, and appends ``end_id``.

    If the tokenizer encodes each word independently, results are cached so that each distinct word is encoded once.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            FragmentCache(self._encode_words)
            if _is_word_level_tokenizer(json.loads(tokenizer_json))
            else None
        )
        self._model = Tokenizer(self._tokenizer.model)
        self._word_ends = [
            id_
            for token, id_ in self._model.get_vocab().items()
            if token.endswith(_END_OF_WORD_SUFFIX)
        ]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if self._words:
            words, word_offsets = _split_words(texts)
            ids, offsets = concatenate_lists(*self._words(words), word_offsets)
        else:
            encoded = self._encode_each(texts)
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        is_alpha = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = pc.ascii_lower(words.filter(is_alpha)).dictionary_encode()
        encoded = pa.concat_arrays(
            [
                self._encode_plain(alpha_words.dictionary),
                self._encode_each(words.filter(~is_alpha)),
            ]
        )
        indices = np.empty(len(words), np.int64)
        (
            indices[is_alpha],
            indices[~is_alpha],
        ) = alpha_words.indices.to_numpy(), np.arange(
            len(alpha_words.dictionary), len(encoded)
        )
        return encoded.take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode a-z words directly with the model, since they need no normalization or pre-tokenization."""
        chunks = (
            words[start : start + _INPUTS_PER_CALL].to_pylist()
            for start in range(0, len(words), _INPUTS_PER_CALL)
        )
        encoded = (
            self._model.encode_batch_fast([chunk], is_pretokenized=True)[0].ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), _INPUTS_PER_CALL):
            chunk = texts[start : start + _INPUTS_PER_CALL].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
            id_arrays.append(
                pa.array([encoding.ids for encoding in encoded], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)


def _is_word_level_tokenizer(spec: dict) -> bool:
    return (
        (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and spec["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not spec["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in spec["added_tokens"]
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at spaces and newlines, and between a-z and a period or comma. Also return each text's first word index."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = (data == ord(" ")) | (data == ord("\n"))
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary)
    words = pc.ascii_ltrim(to_binary_array(data, word_starts).view(pa.string()), " \n")
    return words.view(pa.binary()), np.searchsorted(word_starts, offsets)
