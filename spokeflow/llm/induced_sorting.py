"""Build one shard's suffix array with SA-IS (Nong, Zhang and Chan 2009), and its permuted LCP (PLCP) array."""

from __future__ import annotations

import numpy as np

from spokeflow.llm.blocks import run_starts
from spokeflow.llm.words import sliding_uint64_view

_WAITING = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix positions in lexicographic order. ``symbols`` must be unsigned and end in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(symbols, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = buckets.induce(lms_positions)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(order[is_lms.take(order)])
    names = _name_lms_substrings(symbols, lms_positions, lms_order)
    if names.max() < len(names) - 1:
        lms_order = suffix_array(names)
    return buckets.induce(lms_positions[lms_order])


def permuted_common_prefixes(
    symbols: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their longest common prefix (LCP) length, in text order.

    If both suffixes follow the same symbol, the LCP is one less than at the previous position, so only the remaining
    (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi 2009). The predecessor of the first
    suffix wraps around to the last, with an LCP of 0.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    positions = np.arange(len(order), dtype=np.int32)
    prev_symbols = np.roll(symbols, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))
    lcp_ends = positions.copy()
    lcp_ends[irreducible] += _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible], len(symbols)
    )
    return predecessors, np.maximum.accumulate(lcp_ends) - positions


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Classify suffixes as S-type (True) or L-type (False). All suffixes in a run of equal symbols share a type."""
    starts = run_starts(symbols)
    runs = symbols[starts]
    return np.repeat(
        np.append(runs[:-1] < runs[1:], True), np.diff(starts, append=len(symbols))
    )


class _Buckets:
    """Suffix array layout: one bucket per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(
            2 * symbols.astype(np.intp) + is_s_type,
            minlength=2 * (int(symbols.max()) + 1),
        )
        offsets = np.append(0, np.cumsum(sizes)[1::2])
        self.symbols = symbols
        self.from_left = offsets[:-1]
        self.from_right = len(symbols) - offsets[1:]
        self.slot_is_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol before each position if the suffix there is L-type (larger) or S-type (smaller), otherwise zero.
        self.larger_before = np.roll(symbols * ~is_s_type, 1)
        self.smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Place LMS suffixes at the bucket tails, then induce L-types left to right and S-types right to left."""
        order = np.where(self.slot_is_smaller, np.int32(0), np.int32(_WAITING))
        _append_to_buckets(
            order[::-1],
            self.from_right.copy(),
            lms_positions[::-1],
            self.symbols[lms_positions[::-1]],
        )
        _induce_pass(order, self.from_left.copy(), self.larger_before)
        np.putmask(order[1:], self.slot_is_smaller[1:], _WAITING)
        _induce_pass(order[::-1], self.from_right.copy(), self.smaller_before)
        return order


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Run one induction pass, vectorised over runs of filled slots, whose suffixes are independent of each other."""
    cursor = run_length = 0
    while cursor < len(order):
        window = order[cursor : cursor + min(4 * run_length + 512, 2**16)]
        run_length = int((window == _WAITING).argmax()) or len(window)
        buckets = prev_symbols.take(window[:run_length])
        inducing = buckets.nonzero()[0]
        _append_to_buckets(order, heads, window[inducing] - 1, buckets[inducing])
        cursor += run_length


def _append_to_buckets(
    order: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Write the suffixes to the next free slots of their buckets in input order, and advance ``heads``."""
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets[sort_indices].astype(np.intp)
    offsets = np.arange(len(buckets))
    offsets[1:] -= np.maximum.accumulate(offsets[1:] * (buckets[1:] != buckets[:-1]))
    slots = heads[buckets] + offsets
    order[slots] = suffixes[sort_indices]
    heads[buckets] = slots + 1


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in ``lms_order``, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    is_new = np.ones(len(lms_order) - 1, bool)
    is_new[pairs] = (
        _common_prefix_lengths(
            symbols, starts[pairs], starts[pairs + 1], lengths[pairs]
        )
        < lengths[pairs]
    )
    names = np.zeros(len(lms_order), np.min_scalar_type(int(is_new.sum())))
    names[lms_order[1:]] = np.cumsum(is_new)
    return names


def _common_prefix_lengths(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes, eight bytes at a time. May stop once ``limit`` is reached."""
    uint64_view = sliding_uint64_view(np.append(symbols, np.zeros(8, symbols.dtype)))
    lengths = np.zeros(len(a), np.int32)
    limit = np.broadcast_to(limit, len(a))
    pairs, depth = np.arange(len(a)), 0
    while len(pairs):
        difference = uint64_view[a + depth] ^ uint64_view[b + depth]
        equal_bits = np.bitwise_count((difference - np.uint64(1)) & ~difference)
        lengths[pairs] = np.int32(depth) + equal_bits // (8 * symbols.itemsize)
        depth += 8 // symbols.itemsize
        active = np.flatnonzero((difference == 0) & (limit > depth))
        pairs = pairs[active]
        a = a[active]
        b = b[active]
        limit = limit[active]
    return lengths
