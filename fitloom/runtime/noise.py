"""Deterministic random numbers for NumPy batches, seeded by row key and independent of partitioning and row order."""

import math

import numpy as np

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_FEISTEL_ROUNDS = 8


def random_bits(keys: np.ndarray, counters) -> np.ndarray:
    """Return the SplitMix64 outputs at indices ``counters`` for the seeds ``keys``, using NumPy broadcasting."""
    state = (
        keys.astype(np.uint64)
        + (np.atleast_1d(counters).astype(np.uint64) + np.uint64(1)) * _INCREMENT
    )
    state = (state ^ (state >> np.uint64(30))) * _MULTIPLIERS[0]
    state = (state ^ (state >> np.uint64(27))) * _MULTIPLIERS[1]
    return state ^ (state >> np.uint64(31))


def uniform(keys: np.ndarray, counters) -> np.ndarray:
    """Draw uniform samples from [0, 1)."""
    return (random_bits(keys, counters) >> np.uint64(11)).view(np.int64) * 2.0**-53


def normal(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Draw standard normal samples using the Box-Muller transform."""
    radius = np.sqrt(-2 * np.log(1 - uniform(keys, 2 * counters)))
    return radius * np.cos(2 * np.pi * uniform(keys, 2 * counters + 1))


def poisson(keys: np.ndarray, counter: int, mean: float) -> np.ndarray:
    """Draw Poisson samples with a small mean, for use as per-row bootstrap counts on a large table."""
    draws = uniform(keys, counter)
    counts = np.zeros(len(draws), dtype=np.uint8)
    pmf = cdf = math.exp(-mean)
    max_draw = draws.max(initial=0)
    for k in range(1, 255):
        if cdf > max_draw:
            break
        counts += draws >= cdf
        pmf *= mean / k
        cdf += pmf
    return counts


def permute_positions(keys: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Map each position through a random permutation of ``range(size)`` seeded by its key.

    A Feistel network with cycle walking (Black and Rogaway, 2002) computes each entry of the permutation
    independently, so sampling without replacement needs no coordination between tasks.
    """
    half_bits = np.uint64(max(3, math.ceil((size - 1).bit_length() / 2)))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    result = positions.astype(np.uint64)
    pending_indices = np.arange(len(result))
    while len(pending_indices):
        left = result[pending_indices] >> half_bits
        right = result[pending_indices] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                random_bits(random_bits(keys[pending_indices], round_index), right)
                & mask
            )
        result[pending_indices] = (left << half_bits) | right
        pending_indices = pending_indices[result[pending_indices] >= size]
    return result.astype(np.int64)
