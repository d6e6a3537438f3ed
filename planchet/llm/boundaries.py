"""Vectorized detection of the boundaries in UTF-8 text that no token can span.

A boundary mask has one flag per byte plus one for the end. A flag is true if a boundary precedes that position.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# Suffixes that the byte-level pre-tokenizer pattern matches together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_unmergeable_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a mask, indexed by ``256 * first + second``, of the byte pairs that occur in none of the tokens."""
    unmergeable = np.ones(1 << 16, bool)
    unmergeable[
        list(
            {
                256 * first + second
                for token in tokens
                for first, second in zip(token, token[1:])
            }
        )
    ] = False
    return unmergeable


def find_forced_boundaries(
    data: np.ndarray, offsets: np.ndarray, unmergeable: np.ndarray
) -> np.ndarray:
    """Return a mask of the boundaries at the start and end of each text and within each unmergeable byte pair."""
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = unmergeable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    boundaries[offsets] = True
    return boundaries


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    r"""Return a mask of the byte-level pre-tokenizer's boundaries in each text, equivalent to the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    size = len(data)
    is_text_boundary = np.zeros(size + 3, bool)
    is_text_boundary[offsets] = True
    classes, is_leading_byte = _classify_bytes(data)
    is_space = classes == _SPACE

    # A run of one character class forms a word, which includes one preceding space.
    boundaries = is_text_boundary.copy()
    boundaries[1:size] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))

    # Split off the last character of a whitespace run if a word follows.
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:size]
    )
    for _ in range(2):
        last_spaces -= ~is_leading_byte[last_spaces]
    boundaries[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:size])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries[: size + 1]


def _classify_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's character class and whether it is the leading byte of its character."""
    classes = np.append(
        _classify_code_points(np.arange(128)), np.zeros(128, np.uint8)
    ).take(data)
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = np.repeat(
        _classify_code_points(distinct)[inverse],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes, data & 0xC0 != 0x80


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, to match that library's Unicode version."""
    classes = np.full(len(code_points), _OTHER, np.uint8)
    characters = "".join(map(chr, code_points.tolist()))
    for char_class, pattern in _CLASS_PATTERNS.items():
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
            characters
        )
        classes[np.isin(code_points, list(map(ord, matching_chars)))] = char_class
    return classes
