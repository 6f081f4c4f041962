"""Suffix array and longest common prefix (LCP) construction for one shard of text."""

from __future__ import annotations

import numpy as np

from millbook.llm.arrays import sizes_to_offsets, ranges

_INITIAL_SCAN_SIZE = 256


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array in linear time by induced sorting (SA-IS; Nong, Zhang and Chan, 2009)."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the permuted LCP array: for each suffix, in text order, its LCP length with its predecessor in ``order``.

    If a pair of suffixes equals the previous position's pair with a shared first byte removed, its LCP is reducible and
    needs no comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    text = np.append(data.astype(np.int16), np.int16(-1))
    positions = np.arange(len(data), dtype=np.int32)
    predecessors = np.empty_like(positions)
    predecessors[order] = np.append(len(data), order)[:-1]
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == text[predecessors[:-1]]
    )

    prefix_ends = positions.copy()
    irreducible = np.flatnonzero(~is_reducible)
    prefix_ends[irreducible] += _common_prefixes(
        data, irreducible, predecessors[irreducible].astype(np.intp)
    )
    return np.maximum.accumulate(prefix_ends) - positions


def _common_prefixes(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes of each pair of suffixes, comparing 8 bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = max_lengths.copy()
    pending = np.arange(len(left_starts))
    offset = 0
    while len(pending):
        diff_bits = (
            uint64_view[left_starts[pending] + offset]
            ^ uint64_view[right_starts[pending] + offset]
        )
        lengths[pending] = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.intp)
        offset += 8
        pending = pending[(diff_bits == 0) & (max_lengths[pending] > offset)]
    return np.minimum(lengths, max_lengths).astype(np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _name_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next suffix), based on the next differing symbol."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place ``seeds`` at their bucket tails, then induce L-type suffixes left to right and S-type right to left."""
    bucket_offsets = sizes_to_offsets(np.bincount(text))
    # Downcast because NumPy uses radix sort for narrow integer types.
    text = text.astype(np.min_scalar_type(len(bucket_offsets)))
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    symbols = text[seeds]
    # Suffix 0 has no preceding suffix to induce, so 0 can also mark an empty slot.
    order = np.zeros(len(text), np.intp)
    order[
        bucket_offsets[symbols + 1]
        - np.cumsum(np.bincount(symbols))[symbols]
        + np.arange(len(seeds))
    ] = seeds
    _scan(order, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1].copy())
    _scan(order[::-1], np.roll(text * is_s_type, 1), len(text) - bucket_offsets[1:])
    return order


def _scan(
    order: np.ndarray, preceding_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """For each suffix ``i`` in ``order``, insert suffix ``i - 1`` at its bucket head unless its symbol is 0.

    All slots before the nearest head about to be written are final, so they are processed as one vectorized batch.
    """
    bucket_heads[0] = len(order)
    start = 0
    scan_size = _INITIAL_SCAN_SIZE
    indices = np.arange(len(order))
    while start < len(order):
        suffixes = order[start : start + scan_size]
        symbols = preceding_symbols.take(suffixes)
        n_final = min(int(bucket_heads.take(symbols).min()) - start, scan_size)
        batch_order = symbols[:n_final].argsort(kind="stable")
        symbols = symbols.take(batch_order)
        n_skipped = len(symbols) - np.count_nonzero(symbols)
        symbols = symbols[n_skipped:].astype(np.intp)
        slots = (
            bucket_heads.take(symbols)
            + indices[: len(symbols)]
            - symbols.searchsorted(symbols)
        )
        order[slots] = suffixes[batch_order[n_skipped:]] - 1
        bucket_heads[symbols] = slots + 1
        start += n_final
        scan_size = (
            2 * scan_size if n_final == scan_size else (scan_size + n_final) // 2
        )


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each leftmost S-type (LMS) substring. Equal substrings share a rank."""
    by_start = np.zeros(len(text), np.int32)
    by_start[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_start[sorted_lms]
    differs = lengths[1:] != lengths[:-1]
    same_length_pairs = np.flatnonzero(~differs)
    if len(same_length_pairs):
        sizes = lengths[same_length_pairs]
        mismatches = (
            text[ranges(sorted_lms[same_length_pairs], sizes)]
            != text[ranges(sorted_lms[same_length_pairs + 1], sizes)]
        )
        differs[same_length_pairs] = np.logical_or.reduceat(
            mismatches, sizes_to_offsets(sizes)[:-1]
        )
    by_start[sorted_lms] = sizes_to_offsets(differs)
    return by_start[lms_positions]
