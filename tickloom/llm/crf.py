"""A binary linear-chain conditional random field (CRF), vectorised over batches of texts.

A tag sequence y has the unnormalised probability
exp(sum of emission[t] * y[t] + coupling * y[t] * y[t + 1]). A word's emission score is a bias plus
one weight each for the word, its stem and its two neighbours.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tickloom.llm.words import TokenizedTexts

# Clipping bounds that prevent overflow in the odds and make a word's influence decay with distance.
_MAX_EMISSION, _MAX_COUPLING = 100.0, 8.0


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF model.

    ``weights[i]`` holds the contributions of word or stem ``vocabulary[i]`` to the emission scores
    of the current, next and previous word.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    @cached_property
    def _table(self) -> np.ndarray:
        return np.append(np.zeros(3), self.weights)

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's marginal probability of tag 1, given its whole text."""
        emissions = self.bias + sum(
            self._table[idx] for idx in _features(words, self._index)
        )
        return forward_backward(emissions, self.coupling, words.bounds)[1]


def forward_backward(
    emissions: np.ndarray, coupling: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's forward odds of tag 1 and its marginal probability given the whole text."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    transition_factor = np.exp(np.clip(coupling, -_MAX_COUPLING, _MAX_COUPLING))
    forward = odds * _compute_messages(odds, transition_factor, bounds)
    posterior_odds = (
        forward
        * _compute_messages(odds[::-1], transition_factor, len(odds) - bounds)[::-1]
    )
    return forward, posterior_odds / (1 + posterior_odds)


def fit_tagger(
    text_batches: Sequence[TokenizedTexts],
    tag_batches: Sequence[np.ndarray],
    steps: int = 12,
) -> CrfTagger:
    """Fit a tagger by L2-regularised maximum likelihood on aligned batches of texts and tags.

    Rare words that are never tagged are excluded from the vocabulary.
    """
    unique_hashes, counts = np.unique(
        np.concatenate([words.hashes for words in text_batches]), return_counts=True
    )
    tagged_hashes = [
        hashes[tags]
        for words, tags in zip(text_batches, tag_batches)
        for hashes in (words.hashes, words.stems())
    ]
    vocabulary = pd.Index(
        np.union1d(unique_hashes[counts >= 20], np.concatenate(tagged_hashes))
    )
    batches = [
        _TrainingBatch(words, tags, vocabulary)
        for words, tags in zip(text_batches, tag_batches)
    ]

    # Neighbours are less informative than the word itself, so regularise their weights more.
    l2_penalties = np.append(np.tile([0.02, 1.0, 1.0], len(vocabulary)), [0.02, 1.0])

    def regularized_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, grads = zip(*(batch.loss(params) for batch in batches))
        return (
            sum(losses) + l2_penalties @ params**2 / 2,
            sum(grads) + l2_penalties * params,
        )

    # Initialise from each stem's smoothed log-odds of being tagged, which is close to the optimum.
    n_seen, n_tagged = sum(batch.stem_counts() for batch in batches)
    bias = -np.log(counts.sum() + 1000)
    initial_weights = np.where(
        n_tagged > 0, np.log((n_tagged + 0.1) / (n_seen - n_tagged + 0.1)) - bias, 0
    )
    fitted = minimize_lbfgs(
        regularized_loss, np.append(initial_weights, [bias, 0.0]), steps
    )
    return CrfTagger(
        vocabulary.to_numpy(), fitted[:-2].reshape(-1, 3), fitted[-2], fitted[-1]
    )


class _TrainingBatch:
    """A batch of tagged texts, stored as feature indices."""

    def __init__(
        self, words: TokenizedTexts, tags: np.ndarray, vocabulary: pd.Index
    ) -> None:
        self._features = [idx.astype(np.int32) for idx in _features(words, vocabulary)]
        self._tags = tags
        self._bounds = words.bounds
        self._size = 3 + 3 * len(vocabulary)

    def stem_counts(self) -> np.ndarray:
        """Return the total and tagged occurrence counts of each stem."""
        stems = self._features[1]
        return np.array(
            [
                np.bincount(stems, weights, self._size)[3:]
                for weights in (None, self._tags)
            ]
        )

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient at ``[*weights, bias, coupling]``."""
        weight_table = np.append(np.zeros(3), params[:-2])
        tags = self._tags
        coupling = np.clip(params[-1], -_MAX_COUPLING, _MAX_COUPLING)
        emissions = params[-2] + sum(weight_table[idx] for idx in self._features)
        emissions = np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION)
        forward, marginals = forward_backward(emissions, coupling, self._bounds)

        has_previous = _has_previous_word(len(tags), self._bounds)[1:-1]
        coupled_odds = forward[:-1] * np.exp(coupling)
        observed_pairs = np.count_nonzero(tags[:-1] & tags[1:] & has_previous)
        expected_pairs = (marginals[1:] * coupled_odds / (1 + coupled_odds))[
            has_previous
        ].sum()
        residuals = marginals - tags
        weight_grad = sum(
            np.bincount(idx, residuals, self._size)[3:] for idx in self._features
        )
        nll = (
            np.log1p(forward).sum() - emissions[tags].sum() - coupling * observed_pairs
        )
        return nll, np.append(
            weight_grad, [residuals.sum(), expected_pairs - observed_pairs]
        )


def minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a convex ``loss_fn``, which returns (loss, gradient), by L-BFGS with backtracking."""
    x, (loss, grad), history = x0, loss_fn(x0), []
    for _ in range(steps):
        direction, alphas = -grad, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        else:
            direction = direction / max(1.0, np.abs(grad).max())
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + s * (alpha - y @ direction / (s @ y))

        if -(grad @ direction) < 1e-7 * max(1.0, abs(loss)):
            break
        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * (grad @ direction):
            direction = direction / 2
        if direction @ (trial[1] - grad) > 0:
            history = [*history[-7:], (direction, trial[1] - grad)]
        x, (loss, grad) = x + direction, trial
    return x


def _has_previous_word(length: int, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the positions 0 to ``length`` that follow a word of the same text."""
    has_previous = np.ones(length + 1, bool)
    has_previous[bounds] = False
    return has_previous


def _features(words: TokenizedTexts, vocabulary: pd.Index) -> list[np.ndarray]:
    """Return each word's four indices into a flat weight table whose first three entries are zero."""
    word_idx, stem_idx = (
        3 + 3 * vocabulary.get_indexer(hashes)
        for hashes in (words.hashes, words.stems())
    )
    has_previous = _has_previous_word(len(word_idx), words.bounds)
    return [
        word_idx,
        stem_idx,
        np.roll(word_idx, 1) * has_previous[:-1] + 1,
        np.roll(word_idx, -1) * has_previous[1:] + 2,
    ]


def _compute_messages(
    odds: np.ndarray, transition_factor: float, bounds: np.ndarray
) -> np.ndarray:
    """Compute forward messages: the factor by which a text's earlier words scale each word's odds.

    Each message depends on the previous one. To avoid looping over words, this uses a vectorised
    fixed-point iteration: compute all messages at once, then recompute those whose predecessor
    changed until they converge.
    """
    has_previous = _has_previous_word(len(odds), bounds)

    def propagate(forward: np.ndarray) -> np.ndarray:
        return (1 + forward * transition_factor) / (1 + forward)

    messages = np.where(has_previous[:-1], propagate(np.roll(odds, 1)), 1.0)
    active_idx = np.flatnonzero(np.abs(messages - 1) * np.minimum(odds, 1) > 1e-11)
    while len(active_idx := active_idx[has_previous[active_idx + 1]]):
        new_messages = propagate(odds[active_idx] * messages[active_idx])
        active_idx = active_idx + 1
        has_changed = np.abs(new_messages / messages[active_idx] - 1) > 1e-11
        messages[active_idx] = new_messages
        active_idx = active_idx[has_changed]
    return messages
