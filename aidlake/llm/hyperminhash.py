"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with minima stored as compact floats.

The high bits of a 64-bit hash select a bucket. For the minimum hash in each bucket, a 16-bit
register stores the number of leading zeros, plus one, and the bits that follow the leading one.
"""

from __future__ import annotations

import numpy as np

from aidlake.llm.arrays import mark_run_starts, mix64

BUCKET_BITS = 8
EXPONENT_BITS = 5
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

# Marks the register of an empty bucket whose value was copied from another bucket.
DENSIFIED_FLAG = 1 << (EXPONENT_BITS + MANTISSA_BITS)

_MAX_LEADING_ZEROS = (1 << EXPONENT_BITS) - 2
_TAIL_BITS = 52
# For each bucket, a fixed random order in which other buckets are probed during densification.
_DENSIFICATION_RANKS = (
    mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, -1).argsort().astype(np.uint8)
)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the registers for a non-empty set of hashes sorted in ascending order.

    Empty buckets are filled by densification (Shrivastava, 2017). For sets of any size, registers
    then match with probability equal to the Jaccard similarity, so bands can serve as LSH keys.
    """
    buckets = hashes >> (64 - BUCKET_BITS)
    is_bucket_min = mark_run_starts(buckets)
    non_empty = buckets[is_bucket_min].astype(np.intp)
    tails = (hashes[is_bucket_min] << BUCKET_BITS) >> (64 - _TAIL_BITS)
    fractions, exponents = np.frexp(np.maximum(tails, 1).astype(np.float64))
    leading_zeros = np.minimum(_TAIL_BITS - exponents, _MAX_LEADING_ZEROS)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    values = (leading_zeros + 1) << MANTISSA_BITS | mantissas
    registers = np.zeros(BUCKETS, REGISTER_DTYPE)
    registers[non_empty] = values
    empty = np.flatnonzero(registers == 0)
    registers[empty] = (
        values[_DENSIFICATION_RANKS[empty].take(non_empty, axis=1).argmin(axis=1)]
        | DENSIFIED_FLAG
    )
    return registers


def similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of buckets used for each pair of sketches.

    Registers are small enough that unrelated minima occasionally collide. The expected number of
    collisions for sets of these sizes is subtracted from the match count.
    """
    left_non_empty = left < DENSIFIED_FLAG
    num_matches = ((left == right) & left_non_empty).sum(axis=-1)
    num_buckets = (left_non_empty | (right < DENSIFIED_FLAG)).sum(axis=-1)
    return (
        num_matches - expected_collisions(left_sizes, right_sizes)
    ) / num_buckets, num_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets."""
    same_zeros_prob = (
        _compute_leading_zero_probs(left_sizes)
        * _compute_leading_zero_probs(right_sizes)
    ).sum(axis=-1)
    return BUCKETS * same_zeros_prob / (1 << MANTISSA_BITS)


def _compute_leading_zero_probs(sizes: np.ndarray) -> np.ndarray:
    """Return the probabilities that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
    bounds = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 2) / BUCKETS
    survival_probs = np.exp(np.multiply.outer(sizes, np.log1p(-bounds)))
    return np.diff(survival_probs, axis=-1)
