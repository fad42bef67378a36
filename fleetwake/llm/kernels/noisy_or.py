"""Multiple-instance learning with a noisy-OR model (Viola, Platt and Zhang, 2005).

A document is a bag of sentences, and is positive (offensive) if any sentence is. A sentence with in-vocabulary features
is positive with probability ``sigmoid(bias + their weights)``. All other sentences are negative, so length alone never
raises a score. A per-document *leak* term accounts for positives that no feature explains.

Each feature has a second weight that applies when it recurs nearby. This distinguishes an isolated, harmless use of a
word from repeated, abusive use.

Probabilities are represented as hazards, ``-ln(1 - p)``, which turns the noisy-OR into a sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetwake.llm.kernels.additive_model import sigmoid
from fleetwake.llm.kernels.batches import run_bounds, mix64
from fleetwake.llm.kernels.sentences import FeatureOccurrences

NEARBY_SENTENCES = 30

_PREFILTER_BITS = 20
_INITIAL_LOG_ODDS = -5.0
_INITIAL_LEARNING_RATE = 0.3


class Bags(NamedTuple):
    """A sparse representation of the sentences with in-vocabulary features across ``size`` documents.

    Instance ``i`` is sentence ``sentence[i]`` and belongs to document ``bag[i]``. Entry ``e`` records that instance
    ``instance[e]`` contains term ``term[e]``. Term ``2 * f`` is feature ``f``, and ``2 * f + 1`` is its recurrence.
    """

    size: int
    bag: np.ndarray
    sentence: np.ndarray
    instance: np.ndarray
    term: np.ndarray


def make_bags(
    num_docs: int, occurrences: FeatureOccurrences, vocabulary: np.ndarray
) -> Bags:
    """Build bags from the features in the sorted ``vocabulary``, deduplicated per sentence."""

    def hash_to_bucket(features: np.ndarray) -> np.ndarray:
        return (
            mix64(features.view(np.uint64)) >> np.uint64(64 - _PREFILTER_BITS)
        ).view(np.int64)

    # Most features are out of vocabulary, and a hash prefilter rejects them faster than a binary search.
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[hash_to_bucket(vocabulary)] = True
    candidates = np.flatnonzero(prefilter.take(hash_to_bucket(occurrences.feature)))
    term = np.searchsorted(vocabulary[:-1], occurrences.feature[candidates])
    in_vocabulary = vocabulary[term] == occurrences.feature[candidates]
    keys = np.sort(
        term[in_vocabulary] << 32 | occurrences.sentence[candidates[in_vocabulary]]
    )
    term, sentence = keys >> 32, keys & 0xFFFFFFFF
    recurring_idx = np.flatnonzero(
        (np.diff(keys) <= NEARBY_SENTENCES) & (np.diff(occurrences.text[sentence]) == 0)
    )
    base_entries = sentence << 32 | 2 * term
    entries = np.sort(
        np.concatenate(
            [
                base_entries,
                base_entries[recurring_idx] + 1,
                base_entries[recurring_idx + 1] + 1,
            ]
        )
    )
    entries = entries[run_bounds(entries)[:-1]]
    sentence, instance = np.unique(entries >> 32, return_inverse=True)
    return Bags(
        num_docs, occurrences.text[sentence], sentence, instance, entries & 0xFFFFFFFF
    )


@dataclass(frozen=True)
class NoisyOrModel:
    """Model parameters: a sorted ``vocabulary``, two ``weights`` per feature, and ``bias`` and ``leak`` as log-odds."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def instance_log_odds(self, bags: Bags) -> np.ndarray:
        """Return the log-odds that each instance is positive."""
        return self.bias + np.bincount(
            bags.instance, self.weights.take(bags.term), len(bags.bag)
        )

    def bag_hazards(self, bags: Bags, log_odds: np.ndarray) -> np.ndarray:
        """Return the hazard of each document, given the log-odds of its instances."""
        return np.logaddexp(0, self.leak) + np.bincount(
            bags.bag, np.logaddexp(0, log_odds), bags.size
        )


def fit_noisy_or(
    bags: Bags,
    labels: np.ndarray,
    vocabulary: np.ndarray,
    l1_penalty: float,
    num_steps: int,
) -> NoisyOrModel:
    """Fit the model with Adam by maximising the L1-regularised log-likelihood of the document labels.

    Weights are constrained to be non-negative, so harmless words cannot offset offensive ones. The L1 penalty zeroes
    the weights of features that are not needed to explain the labels, and those features are dropped.
    """
    params = np.concatenate(
        [np.zeros(2 * len(vocabulary)), [_INITIAL_LOG_ODDS, _INITIAL_LOG_ODDS]]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        model = NoisyOrModel(vocabulary, params[:-2].reshape(-1, 2), *params[-2:])
        log_odds = model.instance_log_odds(bags)
        hazards = np.clip(model.bag_hazards(bags, log_odds), 1e-12, 50)
        bag_grad = np.where(labels == 1, 1 / np.expm1(hazards), -1.0)
        instance_grad = bag_grad[bags.bag] * sigmoid(log_odds)
        weight_grad = (
            np.bincount(bags.term, instance_grad[bags.instance], model.weights.size)
            - l1_penalty
        )
        # A prior keeps the bias low. Otherwise it would grow to compensate for the penalised weights.
        bias_grad = instance_grad.sum() - len(labels) * (model.bias - _INITIAL_LOG_ODDS)
        gradient = np.concatenate(
            [weight_grad, [bias_grad, bag_grad.sum() * sigmoid(model.leak)]]
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = (
            params + _INITIAL_LEARNING_RATE * (1 - (step - 1) / num_steps) * direction
        )
        params[:-2] = np.maximum(params[:-2], 0)

    weights = params[:-2].reshape(-1, 2)
    is_nonzero = weights.any(axis=1)
    return NoisyOrModel(
        vocabulary[is_nonzero], weights[is_nonzero], *params[-2:].tolist()
    )
