"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Each token is a vector of feature ids. Tag 0 means "outside any span", and every sequence has
implicit start and end tokens with that tag. Each timestep is vectorized across sequences in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE_TAG = 0


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, tag) and transition scores per (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return each token's score for each tag, given one array of feature ids per template."""
        first, *rest = features
        scores = self.weights.take(first, axis=0)
        for feature_ids in rest:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, is_gap: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for concatenated sequences separated by gap tokens.

        If "outside" scores highest for a token regardless of its neighbors, every optimal path uses
        that tag. Splitting at these tokens leaves short segments without changing the result.
        """
        max_in_gain = (self.transitions - self.transitions[:, [OUTSIDE_TAG]]).max(0)
        max_out_gain = (self.transitions - self.transitions[OUTSIDE_TAG]).max(1)
        is_candidate = np.zeros(len(emissions), bool)
        outside = np.ascontiguousarray(emissions[:, OUTSIDE_TAG])
        for tag in range(1, emissions.shape[1]):
            is_candidate |= (
                emissions[:, tag] + (max_in_gain[tag] + max_out_gain[tag]) >= outside
            )
        bounds = np.flatnonzero(
            np.diff(is_candidate & ~is_gap, prepend=False, append=False)
        )
        return self.viterbi(emissions, bounds[::2], bounds[1::2] - bounds[::2])

    def viterbi(
        self, emissions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi decoding on the given segments and tag all other tokens as outside."""
        timesteps = _token_indices_by_timestep(starts, lengths)
        scores = []
        for tokens in timesteps:
            incoming = self.transitions[OUTSIDE_TAG]
            if scores:
                previous = scores[-1][: len(tokens)]
                incoming = previous[:, :1] + incoming
                for tag in range(1, len(self.transitions)):
                    np.maximum(
                        incoming,
                        previous[:, [tag]] + self.transitions[tag],
                        out=incoming,
                    )
            best_scores = incoming + emissions[tokens]
            scores.append(best_scores - best_scores[:, [OUTSIDE_TAG]])
        tags = np.full(len(emissions), OUTSIDE_TAG)
        next_tags = np.full(len(starts), OUTSIDE_TAG)
        for tokens, best_scores in zip(reversed(timesteps), reversed(scores)):
            active = slice(len(tokens))
            next_tags[active] = (
                best_scores + self.transitions.T[next_tags[active]]
            ).argmax(1)
            tags[tokens] = next_tags[active]
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_gap: np.ndarray,
    shape: tuple[int, int],
    n_epochs: int = 60,
    learning_rate: float = 0.5,
    penalty: float = 0.02,
    transition_penalty: float = 10.0,
) -> LinearChainCRF:
    """Maximize the L2-regularized log-likelihood of ``tags`` using AdaGrad and exact marginals.

    ``features`` has one row per template, and ``shape`` is ``(n_features, n_tags)``.
    Small transition scores let emissions alone determine most tags, which keeps decoding fast.
    """
    n_tags = shape[1]
    seen_ids, indices = np.unique(features, return_inverse=True)
    model = LinearChainCRF(
        np.zeros((len(seen_ids), n_tags)), np.zeros((n_tags, n_tags))
    )
    bounds = np.flatnonzero(np.diff(~is_gap, prepend=False, append=False))
    timesteps = _token_indices_by_timestep(bounds[::2], bounds[1::2] - bounds[::2])
    observed = np.eye(n_tags)[tags] * ~is_gap[:, None]
    padded_tags = np.pad(tags, 1)
    gaps = np.pad(is_gap, 1, constant_values=True)
    observed_trans = np.zeros((n_tags, n_tags))
    np.add.at(
        observed_trans, (padded_tags[:-1], padded_tags[1:]), ~(gaps[:-1] & gaps[1:])
    )

    parameters = (model.weights, model.transitions)
    accumulators = [np.full_like(param, 1e-6) for param in parameters]
    for _ in range(n_epochs):
        expected, expected_trans = _compute_marginals(
            model.emissions(indices), model.transitions, timesteps
        )
        errors = np.ascontiguousarray((expected - observed).T)
        tag_grads = [
            sum(np.bincount(row, err, len(seen_ids)) for row in indices)
            for err in errors
        ]
        gradients = (
            np.column_stack(tag_grads) + penalty * model.weights,
            expected_trans - observed_trans + transition_penalty * model.transitions,
        )
        for param, accumulator, gradient in zip(parameters, accumulators, gradients):
            accumulator += gradient**2
            param -= learning_rate * gradient / np.sqrt(accumulator)
    weights = np.zeros(shape, np.float32)
    weights[seen_ids] = model.weights
    return LinearChainCRF(weights, model.transitions.astype(np.float32))


def _token_indices_by_timestep(
    starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return token indices per timestep, longest sequences first so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:n] + position for position, n in enumerate(n_active)]


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts by forward-backward."""
    potentials = np.exp(emissions - emissions.max(1, keepdims=True))
    trans_potentials = np.exp(transitions)

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(1, keepdims=True)

    alphas = []
    for tokens in timesteps:
        incoming = (
            alphas[-1][: len(tokens)] @ trans_potentials
            if alphas
            else trans_potentials[OUTSIDE_TAG]
        )
        alphas.append(normalize(incoming * potentials[tokens]))

    marginals = np.zeros_like(emissions)
    expected_trans = np.zeros_like(trans_potentials)
    next_marginals = np.zeros(
        (len(timesteps[0]) if timesteps else 0, len(trans_potentials))
    )
    next_marginals[:, OUTSIDE_TAG] = 1
    for tokens, alpha in zip(reversed(timesteps), reversed(alphas)):
        ratios = next_marginals[: len(tokens)] / (alpha @ trans_potentials)
        expected_trans += trans_potentials * (alpha.T @ ratios)
        marginals[tokens] = next_marginals[: len(tokens)] = alpha * (
            ratios @ trans_potentials.T
        )
    expected_trans[OUTSIDE_TAG] += next_marginals.sum(0)
    return marginals, expected_trans
