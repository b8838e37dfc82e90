"""NumPy helpers for ragged arrays, stored as a flat array of values with segment offsets."""

from __future__ import annotations

import numpy as np

# Odd 64-bit multipliers with well-distributed bits: the golden ratio and SplitMix64 constants.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[..., non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=-1, dtype=dtype
    )
    return totals


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that start a run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def build_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def rolling_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each window of ``width`` items, zero-padding the end."""
    hashes = items.astype(np.uint64)
    for shift in range(1, width):
        hashes *= _HASH_BASE
        hashes[:-shift] += items[shift:]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)
