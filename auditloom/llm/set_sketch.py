"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog".

Each set element generates one exponentially distributed value per register. A register stores the minimum,
quantized to a power of `BASE`, in one byte. The probability that two sets match in a register is at least
their Jaccard similarity, and the sketch of a union is the element-wise maximum of the registers.
"""

from __future__ import annotations

import numpy as np

from auditloom.llm.arrays import hash_to_exponential, splitmix64, owners

# With these parameters, a one-byte register covers cardinalities from 1 to 100 million.
BASE, RATE = 1.1, 20

# Target number of random draws per sketching iteration.
DRAWS_PER_STEP = 2**15

# Prune a pair if the log-likelihood ratio of its estimate to the threshold exceeds this (about six standard errors).
LOG_LIKELIHOOD_MARGIN = 18


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Build a sketch of `num_registers` registers for each set of 64-bit hashes. Empty sets get all zeros.

    Each element generates ascending values using exponential spacings, and each value goes to a random register.
    An element stops once its values exceed all register minima of its set, so large sets cost one draw per element.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_idx = owners(offsets)
    last_values = np.zeros(len(elements))
    total_draws = 0
    while len(elements):
        num_draws = min(max(DRAWS_PER_STEP // len(elements), 1), num_registers)
        hashes = splitmix64(
            splitmix64(np.arange(total_draws, total_draws + num_draws))[:, None]
            + elements
        )
        spacings = hash_to_exponential(hashes)
        values = last_values + (
            np.cumsum(spacings, axis=0) if num_draws > 1 else spacings
        )
        register_idx = (hashes.view(np.int64) & 0xFFFFFFFF) * num_registers >> 32
        np.minimum.at(
            minima.reshape(-1),
            (set_idx * num_registers + register_idx).reshape(-1),
            values.reshape(-1),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_values = values[-1][active]
        total_draws = total_draws + num_draws
    return np.clip(
        np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE)), 0, 255
    ).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (1 - 1 / BASE)) / np.log(BASE), 1e-300
    )


def estimate_jaccard(
    query_sketch: np.ndarray,
    query_size: int,
    candidate_sketches: np.ndarray,
    candidate_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum likelihood Jaccard similarity to each candidate, and whether it could plausibly meet `threshold`.

    Uses the joint likelihood of the counts of greater, smaller and equal registers, given the set cardinalities.
    """
    num_greater = (query_sketch > candidate_sketches).sum(axis=1)
    num_less = (query_sketch < candidate_sketches).sum(axis=1)
    size_frac = query_size / (query_size + candidate_sizes)
    max_jaccard = np.minimum(query_size, candidate_sizes) / np.maximum(
        query_size, candidate_sizes
    )
    grid = np.minimum(np.append(np.linspace(0, 1, 21), threshold)[:, None], max_jaccard)
    p_greater = _prob_register_greater(size_frac - (1 - size_frac) * grid)
    p_less = _prob_register_greater(1 - size_frac - size_frac * grid)
    num_equal = len(query_sketch) - num_greater - num_less
    log_likelihood = (
        num_greater * np.log(p_greater)
        + num_less * np.log(p_less)
        + num_equal * np.log1p(-p_greater - p_less)
    )
    estimate = grid[log_likelihood.argmax(axis=0), np.arange(len(candidate_sizes))]
    is_plausible = (estimate >= threshold) | (
        log_likelihood.max(axis=0) - log_likelihood[-1] <= LOG_LIKELIHOOD_MARGIN
    )
    return estimate, is_plausible & (max_jaccard >= threshold)
