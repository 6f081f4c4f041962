"""Segmentation lattices over a fixed subword vocabulary, for computing likelihoods and expected piece counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from millbook.llm.arrays import sizes_to_offsets

# Bytes per transfer matrix. Kept small enough that the probabilities cannot underflow.
_BLOCK_SIZE = 16
# Number of cells (bytes * languages) processed per chunk.
_CHUNK_CELLS = 1 << 16


class PieceTrie:
    """Byte-level trie stored as a transition table. ``pieces`` must include all 256 single-byte pieces."""

    def __init__(self, pieces: Sequence[bytes]):
        # Only internal nodes need a row. State 0 is the root and also marks a missing transition in the table.
        internal_nodes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece))}
        )
        states = {
            prefix: state
            for state, prefix in enumerate(dict.fromkeys([*internal_nodes, *pieces]))
        }
        prefixes = list(states)[1:]
        self.transitions = np.zeros(
            (len(internal_nodes), 256), np.min_scalar_type(len(states))
        )
        self.transitions[
            [states[p[:-1]] for p in prefixes], [p[-1] for p in prefixes]
        ] = range(1, len(states))
        self.longest = max(map(len, pieces))
        self.piece_of = np.full(len(states), -1, np.int32)
        self.piece_of[[states[piece] for piece in pieces]] = range(len(pieces))

    def find(
        self, data: np.ndarray, in_word: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and ids of the pieces found in ``data``, for each piece length starting at 1.

        Matches only span bytes where ``in_word`` is true.
        """
        ends = np.flatnonzero(in_word)
        states = np.zeros(len(ends), np.intp)
        while len(ends):
            states = self.transitions[states, data[ends]]
            ends = ends + 1
            pieces = self.piece_of[states]
            matches = np.flatnonzero(pieces >= 0)
            yield ends[matches], pieces[matches]
            active = np.flatnonzero(
                (states > 0) & (states < len(self.transitions)) & in_word[ends]
            )
            states, ends = states[active], ends[active]


class Lattice:
    """Segmentation graph for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        # Append a separator byte to each word so that it has its own end node.
        data = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        offsets = sizes_to_offsets([len(word) + 1 for word in words])
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._word_of = np.repeat(np.arange(len(words)), np.diff(offsets))
        in_word = np.ones(len(data), bool)
        in_word[self._lasts] = False

        edges = [
            (np.full(len(ends), size), ends, ids)
            for size, (ends, ids) in enumerate(trie.find(data, in_word), 1)
        ]
        lengths, ends, pieces = map(np.concatenate, zip(*edges))

        # Edges with the same length and in-word end offset share no nodes, so they form one vectorized step.
        steps = (ends - self._firsts[self._word_of[ends]]) * len(edges) + lengths
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        self._starts = (ends - lengths)[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        self._steps = np.flatnonzero(np.diff(steps[order], prepend=-1, append=-1))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, for each column of ``log_probs``."""
        return self._sum_paths(log_probs)[self._lasts]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return expected piece counts under a single distribution, using ``weights`` as word frequencies."""
        forward = self._sum_paths(log_probs)
        backward = self._sum_paths(log_probs, backward=True)
        word_idx = self._word_of[self._starts]
        edge_log_probs = (
            forward[self._starts] + log_probs[self._pieces] + backward[self._ends]
        )
        posteriors = np.exp(edge_log_probs - forward[self._lasts][word_idx])
        return np.bincount(self._pieces, posteriors * weights[word_idx], len(log_probs))

    def _sum_paths(self, log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return each node's log probability over all paths from its word's start, or its end if ``backward``."""
        sources, targets = (
            (self._ends, self._starts) if backward else (self._starts, self._ends)
        )
        totals = np.full((len(self._word_of), *log_probs.shape[1:]), -np.inf)
        totals[self._lasts if backward else self._firsts] = 0
        for bounds in pairwise(self._steps[::-1] if backward else self._steps):
            step = slice(*sorted(bounds))
            incoming = totals.take(sources[step], axis=0) + log_probs.take(
                self._pieces[step], axis=0
            )
            current = totals.take(targets[step], axis=0)
            abs_diff = np.abs(incoming - current).astype(np.float32)
            totals[targets[step]] = np.maximum(incoming, current) + np.log(
                1 + np.exp(-np.minimum(abs_diff, 50))
            )
        return totals


def long_word_likelihoods(
    trie: PieceTrie, word: bytes, log_probs: np.ndarray
) -> np.ndarray:
    """Compute ``Lattice.log_likelihoods`` for one word of any length, in bounded memory and without a per-byte loop.

    The forward probabilities at the last few bytes of a block are a linear function of those before the block. The
    corresponding transfer matrices are computed for many blocks at once and then multiplied pairwise.
    """
    n_languages = log_probs.shape[1]
    forward = np.zeros((n_languages, trie.longest))
    log_scale = np.zeros(n_languages)
    forward[:, -1], step = 1, max(_CHUNK_CELLS // n_languages, _BLOCK_SIZE)
    for start in range(0, len(word), step):
        overlap = min(start, trie.longest)
        pieces = _pieces_ending(trie, word[start - overlap : start + step])[overlap:]
        # Multi-chunk words need the full lookback window, as a piece ending in the next chunk may start in this one.
        window = (
            trie.longest
            if len(word) > step
            else trie.longest - np.flatnonzero((pieces >= 0).any(axis=0))[0]
        )
        aligned = len(pieces) - len(pieces) % _BLOCK_SIZE
        for blocks in (
            pieces[:aligned, -window:].reshape(-1, _BLOCK_SIZE, window),
            pieces[None, aligned:, -window:],
        ):
            if blocks.size:
                matrix, matrix_log_scale = _product(
                    _transfer_matrices(blocks, log_probs)
                )
                forward[:, -window:] = (matrix @ forward[:, -window:, None])[..., 0]
                log_scale += matrix_log_scale + np.log(forward.max(axis=1))
                forward /= forward.max(axis=1, keepdims=True)
    return log_scale + np.log(forward[:, -1])


def _pieces_ending(trie: PieceTrie, text: bytes) -> np.ndarray:
    """Return the ids of pieces ending at each byte, with one column per length (longest first) and -1 for no match."""
    table = np.full((len(text), trie.longest), -1, np.int32)
    matches = trie.find(
        np.frombuffer(text + b"\0", np.uint8), np.arange(len(text) + 1) < len(text)
    )
    for length, (ends, pieces) in enumerate(matches, 1):
        table[ends - 1, -length] = pieces
    return table


def _transfer_matrices(blocks: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
    """Build one matrix per block and language that maps forward probabilities before the block to those at its end."""
    n_blocks, block_size, window = blocks.shape
    weights = np.zeros((*blocks.shape, log_probs.shape[1]))
    weights[blocks >= 0] = np.exp(log_probs[blocks[blocks >= 0]], dtype=float)
    forward = np.zeros((n_blocks, log_probs.shape[1], window + block_size, window))
    forward[:, :, :window] = np.eye(window)
    for pos, edge_weights in enumerate(
        np.ascontiguousarray(weights.transpose(1, 0, 3, 2))
    ):
        forward[:, :, window + pos] = (
            edge_weights[:, :, None] @ forward[:, :, pos : window + pos]
        )[:, :, 0]
    return forward[:, :, -window:]


def _product(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's rescaled matrix product (first matrix rightmost) and the log of its scale factor."""
    log_scale = np.zeros(matrices.shape[1])
    while True:
        max_values = matrices.max(axis=(2, 3))
        matrices = matrices / max_values[:, :, None, None]
        log_scale = log_scale + np.log(max_values).sum(axis=0)
        if len(matrices) == 1:
            return matrices[0], log_scale
        n_paired = len(matrices) // 2 * 2
        matrices = np.concatenate(
            [matrices[1:n_paired:2] @ matrices[:n_paired:2], matrices[n_paired:]]
        )
