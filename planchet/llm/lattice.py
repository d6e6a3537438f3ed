"""Segmentation lattices over a piece vocabulary, with forward-backward vectorised across many short byte strings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from planchet.llm.batches import flatten_bytes, run_start_mask

# These limits keep the ratio of path sums for nodes up to one piece apart from overflowing a double.
MAX_PIECE_BYTES = 32
MIN_LOG_PROBABILITY = -22.0


class PieceTrie:
    """A vocabulary trie stored as a transition table.

    The vocabulary must include every single byte. State 0 is both the root and the dead state.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.next_state = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.next_state[
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(1, len(states))
        self.piece = np.full(len(states), -1, np.int32)
        self.piece[[states[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice with a node before each byte and at each fragment's end, and an edge per piece match."""

    def __init__(self, trie: PieceTrie, fragments: pa.Array):
        data, offsets = flatten_bytes(fragments)
        self._firsts = offsets[:-1] + np.arange(len(fragments))
        self._lasts = self._firsts + np.diff(offsets)
        self._owners = np.repeat(np.arange(len(fragments)), np.diff(offsets) + 1)
        has_next = np.ones(len(self._owners), bool)
        has_next[self._lasts] = False
        next_byte = np.zeros(len(has_next), np.uint8)
        next_byte[has_next] = data

        sources = targets = np.flatnonzero(has_next)
        states = np.zeros(len(sources), np.int64)
        edges = []
        while len(sources):
            states = trie.next_state[256 * states + next_byte[targets]].astype(np.int64)
            targets = targets + 1
            pieces = trie.piece[states]
            matched = np.flatnonzero(pieces >= 0)
            active = np.flatnonzero((states > 0) & has_next[targets])
            edges.append((sources[matched], targets[matched], pieces[matched]))
            sources = sources[active]
            targets = targets[active]
            states = states[active]
        self._sources, self._targets, self._pieces = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each fragment's log-likelihood, marginalised over segmentations, per row of ``log_probabilities``."""
        return self._forward(log_probabilities)[:, self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, fragment_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting fragments by ``fragment_counts``."""
        forward = self._forward(log_probabilities[None])[0]
        backward = self._backward(log_probabilities[None])[0]
        fragment_indices = self._owners[self._sources]
        edge_log_probs = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._lasts][fragment_indices])
        return np.bincount(
            self._pieces,
            posteriors * fragment_counts[fragment_indices],
            len(log_probabilities),
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        depths = self._targets - self._firsts[self._owners[self._targets]]
        return self._path_sums(self._sources, self._targets, depths, log_probabilities)

    def _backward(self, log_probabilities: np.ndarray) -> np.ndarray:
        depths = self._lasts[self._owners[self._sources]] - self._sources
        last_node = len(self._owners) - 1
        return self._path_sums(
            last_node - self._targets,
            last_node - self._sources,
            depths,
            log_probabilities,
        )[:, ::-1]

    def _path_sums(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_probabilities: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm depth by depth, returning the log total probability of all paths into each node."""
        order = np.argsort(depths * len(self._owners) + targets)
        sources = sources[order]
        targets = targets[order]
        pieces = self._pieces[order]
        is_target_start = run_start_mask(targets)
        depth_offsets = np.append(
            np.flatnonzero(run_start_mask(depths[order])), len(order)
        ).tolist()
        log_sums = np.zeros((len(log_probabilities), len(self._owners)))
        for level in map(slice, depth_offsets, depth_offsets[1:]):
            # For numerical stability, shift each term by the log sum of the node just before its target.
            terms = (
                log_sums.take(sources[level], 1)
                - log_sums.take(targets[level] - 1, 1)
                + log_probabilities.take(pieces[level], 1)
            )
            target_starts = np.flatnonzero(is_target_start[level])
            nodes = targets[level][target_starts]
            log_sums[:, nodes] = log_sums.take(nodes - 1, 1) + np.log(
                np.add.reduceat(np.exp(terms), target_starts, axis=1)
            )
        return log_sums
