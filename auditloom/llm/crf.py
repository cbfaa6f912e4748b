"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, a labelling's score is the sum of the potentials of its tagged words, plus `transition_weight`
for each pair of adjacent tagged words. A word's potential depends on its spelling, on the previous
and next words, and on whether it begins or ends its chain.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditloom.llm.fitting import minimize
from auditloom.llm.words import find_indices

STEM_LENGTHS = (3, 4, 5, 6, 7)

# Prior means of the bias, first-word, last-word and transition weights.
SHARED_PRIOR = np.array([-10.0, 0.0, 0.0, 0.0])

# Clip log-odds to this magnitude to prevent overflow, with negligible effect on probabilities.
MAX_POTENTIAL = 60


class Chains(NamedTuple):
    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Tagger(NamedTuple):
    """CRF parameters, with the feature vocabulary in `cues`.

    `weights` has one row each for the current, previous and next word, and a final zero column for missing features.
    """

    cues: pa.Array
    weights: np.ndarray
    shared: np.ndarray


def extract_features(words: pa.Array) -> pa.Array:
    """Return each word with a trailing space, then the prefixes grouped by length (null if a word is too short)."""
    lengths = pc.utf8_length(words)
    prefixes = [
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(words, " ", ""), *prefixes])


def lookup_feature_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each feature's index in `vocabulary`, or -1 if missing, with one column per word."""
    return find_indices(extract_features(words), vocabulary).reshape(
        1 + len(STEM_LENGTHS), len(words)
    )


def _forward(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the forward odds that each word is tagged, given the words up to and including it.

    The recurrence is a[t] = odds[t] (1 + transitions[t] a[t-1]) / (1 + a[t-1]); a transition factor of 1 starts
    a new chain. Each step is a 2x2 matrix, which allows a blocked prefix scan: compute all block products at once,
    propagate the odds between blocks, then fill in all blocks at once. Each loop takes O(sqrt(n)) steps for n words.
    """
    block_size = math.isqrt(len(odds)) + 1
    steps = np.ones((2, block_size * block_size))
    steps[:, : len(odds)] = odds, transitions
    steps = np.ascontiguousarray(
        steps.reshape(2, block_size, block_size).transpose(2, 0, 1)
    )

    tagged, untagged = np.repeat(np.eye(2)[:, :, None], block_size, axis=2)
    for emission, transition in steps:
        tagged, untagged = (
            emission * (untagged + transition * tagged),
            untagged + tagged,
        )
        tagged = tagged / untagged[1]
        untagged = untagged / untagged[1]
    initial_odds = [0.0]
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist()):
        initial_odds.append((a * initial_odds[-1] + b) / (c * initial_odds[-1] + d))

    result = np.empty((block_size, block_size))
    prev_odds = np.array(initial_odds[:-1])
    for step, (emission, transition) in enumerate(steps):
        prev_odds = result[step] = (
            emission * (1 + transition * prev_odds) / (1 + prev_odds)
        )
    return result.T.reshape(-1)[: len(odds)]


class Posterior(NamedTuple):
    tagged: np.ndarray  # probability that a word is tagged
    continued: (
        np.ndarray
    )  # probability that a word and the previous word are both tagged
    log_partition: (
        np.ndarray
    )  # per-word terms that sum to a chain's log partition function


def forward_backward(
    potentials: np.ndarray, is_first: np.ndarray, transition_weight: float
) -> Posterior:
    """Compute exact marginals for concatenated chains."""
    odds = np.exp(np.clip(potentials, -MAX_POTENTIAL, MAX_POTENTIAL))
    transitions = np.where(
        is_first, 1.0, np.exp(np.clip(transition_weight, -MAX_POTENTIAL, MAX_POTENTIAL))
    )
    forward_odds = _forward(odds, transitions)
    marginal_odds = (
        forward_odds * _forward(odds[::-1], np.roll(transitions, -1)[::-1])[::-1] / odds
    )
    tagged = marginal_odds / (1 + marginal_odds)
    continuation_odds = ~is_first * transitions * np.roll(forward_odds, 1)
    return Posterior(
        tagged,
        tagged * continuation_odds / (1 + continuation_odds),
        np.log1p(forward_odds),
    )


class _Features:
    """Indices of the weights that contribute to each word's potential in a set of chains."""

    def __init__(self, chains: Chains, cues: pa.Array):
        self.cue_count = len(cues)
        self.codes = chains.codes
        self.own = lookup_feature_indices(chains.distinct, cues)
        is_boundary = np.zeros(len(chains.codes) + 1, bool)
        is_boundary[chains.bounds] = True
        self.is_first = is_boundary[:-1]
        self.is_last = is_boundary[1:]
        word_features = self.own[0][chains.codes]
        self.before = np.where(self.is_first, -1, np.roll(word_features, 1))
        self.after = np.where(self.is_last, -1, np.roll(word_features, -1))

    def potentials(self, weights: np.ndarray, shared: np.ndarray) -> np.ndarray:
        word_scores = (shared[0] + weights[0][self.own].sum(axis=0))[self.codes]
        boundary_scores = shared[1] * self.is_first + shared[2] * self.is_last
        return (
            word_scores
            + weights[1][self.before]
            + weights[2][self.after]
            + boundary_scores
        )

    def gradient(self, potential_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the potentials to the weights."""
        gradient = np.zeros((3, self.cue_count + 1))
        word_grads = np.bincount(self.codes, potential_grads, self.own.shape[1])
        for feature_indices in self.own:
            np.add.at(gradient[0], feature_indices, word_grads)
        np.add.at(gradient[1], self.before, potential_grads)
        np.add.at(gradient[2], self.after, potential_grads)
        gradient[:, -1] = 0
        return gradient


def marginals(tagger: Tagger, chains: Chains) -> np.ndarray:
    """Return the marginal probability that each word is tagged."""
    features = _Features(chains, tagger.cues)
    potentials = features.potentials(tagger.weights, tagger.shared)
    return forward_backward(potentials, features.is_first, tagger.shared[3]).tagged


def fit(
    chains: Chains,
    tags: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> Tagger:
    """Fit a tagger by L2-regularized maximum likelihood, given a tag per word and a sample weight per chain."""
    sample_weights = np.repeat(sample_weights, np.diff(chains.bounds))
    # An untagged word that occurs only once adds no information beyond the bias.
    is_informative = np.bincount(chains.codes, 1 + tags, len(chains.distinct)) > 1
    vocabulary = pc.unique(
        extract_features(chains.distinct.filter(is_informative))
    ).drop_null()
    features = _Features(chains, vocabulary)
    continued = tags * np.roll(tags, 1) * ~features.is_first
    prior = np.append(np.zeros(3 * (len(vocabulary) + 1)), SHARED_PRIOR)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: -len(SHARED_PRIOR)].reshape(3, -1), params[-len(SHARED_PRIOR) :]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, shared = unpack(params)
        potentials = np.clip(
            features.potentials(weights, shared), -MAX_POTENTIAL, MAX_POTENTIAL
        )
        posterior = forward_backward(potentials, features.is_first, shared[3])
        loss = sample_weights @ (
            posterior.log_partition - tags * potentials - continued * shared[3]
        )
        potential_grads = sample_weights * (posterior.tagged - tags)
        prior_delta = params - prior
        shared_grads = [
            potential_grads.sum(),
            potential_grads @ features.is_first,
            potential_grads @ features.is_last,
        ]
        gradient = np.append(
            features.gradient(potential_grads),
            [*shared_grads, sample_weights @ (posterior.continued - continued)],
        )
        return (
            loss + l2_penalty * prior_delta @ prior_delta / 2,
            gradient + l2_penalty * prior_delta,
        )

    return Tagger(
        vocabulary, *unpack(minimize(objective, prior, max_steps=60, tolerance=1e-3))
    )
