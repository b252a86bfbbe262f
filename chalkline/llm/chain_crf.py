"""A linear-chain conditional random field with binary labels.

A label sequence scores ``weights @ features`` for every element labelled true, minus
``switch_cost`` for every label transition. With binary labels, the forward, backward
and Viterbi recursions each track a single value: the score margin of true over false.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with one weight per feature and a non-negative penalty for label transitions."""

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for concatenated sequences, identified by ``sequence_ids``.

        Ties resolve to true at the end of a sequence, and to no transition elsewhere.
        """
        margins = (features * np.array(self.weights)).sum(axis=1).tolist()
        # Transitions across sequence boundaries cost nothing, so sequences are decoded independently.
        costs = np.where(
            np.diff(sequence_ids, append=-1) == 0, self.switch_cost, 0.0
        ).tolist()
        for i in range(len(margins) - 1):
            margins[i + 1] += max(-costs[i], min(costs[i], margins[i]))
        labels, label = [], True
        for margin, cost in zip(reversed(margins), reversed(costs)):
            label = margin >= -cost if label or not cost else margin > cost
            labels.append(label)
        return np.array(labels[::-1], bool)

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for the weights, then the switch cost. ``labels`` has one row per sequence."""
        scores = features @ np.array(self.weights)
        forward = self._leads(scores)
        backward = self._leads(scores[:, ::-1])[:, ::-1]
        marginals = sigmoid(forward + backward - scores)
        alpha, beta = forward[:, :-1], backward[:, 1:]
        switch_probs = sigmoid(
            np.logaddexp(alpha, beta) - np.logaddexp(0, alpha + beta) - self.switch_cost
        )
        weight_grad = np.einsum("st,stf->f", labels - marginals, features)
        return np.append(
            weight_grad, switch_probs.sum() - np.count_nonzero(np.diff(labels, axis=1))
        )

    def fit(
        self,
        gradient_fn: Callable[["ChainCrf"], np.ndarray],
        *,
        prior_precision: float = 1.0,
        n_steps: int = 200,
        learning_rate: float = 1.0
    ) -> "ChainCrf":
        """Fit the MAP model with AdaGrad, under a Gaussian prior centred on this model.

        ``gradient_fn`` returns a model's gradient summed over all sequences. ``prior_precision`` acts as the L2 penalty.
        """
        prior_mean = np.array([*self.weights, self.switch_cost])
        model = self
        params = prior_mean.copy()
        sum_squared_grads = np.full_like(prior_mean, 1e-9)
        for _ in range(n_steps):
            grad = gradient_fn(model) - prior_precision * (params - prior_mean)
            sum_squared_grads += grad**2
            params += learning_rate * grad / np.sqrt(sum_squared_grads)
            params[-1] = max(params[-1], 0.0)
            model = ChainCrf(tuple(params[:-1].tolist()), float(params[-1]))
        return model

    def _leads(self, scores: np.ndarray) -> np.ndarray:
        """Run the forward pass: return the log-odds of true at each position, given the elements up to it."""
        log_odds = scores.copy()
        for i in range(1, log_odds.shape[1]):
            previous = log_odds[:, i - 1]
            log_odds[:, i] += np.logaddexp(previous, -self.switch_cost) - np.logaddexp(
                previous - self.switch_cost, 0
            )
        return log_odds
