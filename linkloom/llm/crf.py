"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights`` for each label 1, plus ``transitions[a, b]`` for each transition from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using Viterbi decoding. Ties resolve to 1."""
        emissions = (features @ self.weights).tolist()
        labels = []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, end in pairwise(bounds.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + emission,
                )
            path = [best_1 >= best_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of label 1 at each step and the expected transition counts.

        Uses the forward-backward algorithm. ``features`` has shape (steps, sequences, features).
        """
        odds = np.exp(np.clip(features @ self.weights, -50, 50))
        emission_factors = np.stack([np.ones_like(odds), odds], axis=1)
        transition_factors = np.exp(self.transitions)
        forward = emission_factors.copy()
        forward[0] /= forward[0].sum(axis=0)
        for step in range(1, len(features)):
            forward[step] *= transition_factors.T @ forward[step - 1]
            forward[step] /= forward[step].sum(axis=0)
        posterior = forward.copy()
        transition_counts = np.zeros((2, 2))
        for step in range(len(features) - 1, 0, -1):
            ratio = posterior[step] / (transition_factors.T @ forward[step - 1])
            posterior[step - 1] *= transition_factors @ ratio
            transition_counts += transition_factors * (forward[step - 1] @ ratio.T)
        return posterior[:, 1], transition_counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    l2_reg: float,
    n_iter: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the mean log-likelihood per label with L2 regularisation towards ``prior``.

    The penalty is ``l2_reg / 2`` times the squared distance from ``prior``. Both arrays are indexed by
    step and sequence. Uses resilient propagation (Rprop): each parameter has its own step size, which
    grows while its gradient keeps the same sign, so there is no learning rate to tune.
    """
    labels = labels.astype(np.int64)
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
    prior_params = np.concatenate([prior.weights, prior.transitions.ravel()])
    params = prior_params
    step_sizes = np.full(len(prior_params), 0.1)
    prev_signs = np.zeros(len(prior_params))
    model = prior
    for _ in range(n_iter):
        marginals, expected_counts = model.expectations(features)
        gradient = np.concatenate(
            [
                np.tensordot(labels - marginals, features, 2),
                observed_counts - expected_counts.ravel(),
            ]
        )
        signs = np.sign(gradient / labels.size - l2_reg * (params - prior_params))
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(step_sizes * np.where(sign_changed, 0.5, 1.2), 1.0)
        prev_signs = np.where(sign_changed, 0, signs)
        params = params + prev_signs * step_sizes
        model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
    return model
