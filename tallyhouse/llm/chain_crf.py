"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

A label sequence's score is the sum of the emission scores of the items labelled 1, minus a fixed
transition cost per label change. An item's emission score is linear in its own features and those
of the previous and next items. Sequences are batched by concatenation and delimited by offsets.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

# Features are clipped to this many standard deviations from their mean.
_MAX_Z_SCORE = 6.0
_MIN_STD = 0.05

# Longer sequences are split into blocks of this many items, and scans are vectorized across blocks.
_STRETCH = 512


class ChainCrf(NamedTuple):
    """A fitted linear-chain CRF."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    """Weights for the current, previous and next item's features, followed by the intercept."""
    change_cost: float

    def evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's emission score for label 1."""
        z_scores = _standardize(features, self.mean, self.spread)
        terms = zip(self.weights[:-1].reshape(3, -1), _neighbour_indices(offsets))
        return sum(
            ((z_scores * coef).sum(axis=1)[idx] for coef, idx in terms),
            self.weights[-1],
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        return forward_backward(
            self.evidence(features, offsets), self.change_cost, offsets
        ).marginals


class Posterior(NamedTuple):
    """Per-item marginals, plus expected label changes and log partition summed over sequences."""

    marginals: np.ndarray
    expected_changes: float
    log_partition: float


def forward_backward(
    emissions: np.ndarray, change_cost: float, offsets: np.ndarray
) -> Posterior:
    """Run the forward-backward algorithm. With two labels, each message is one log-odds value."""
    forward = _forward(emissions, change_cost, offsets)
    backward = _forward(emissions[::-1], change_cost, offsets[-1] - offsets[::-1])[::-1]
    has_next = _has_next(offsets)
    alpha = forward[has_next]
    beta = backward[1:][has_next[:-1]]
    change_logits = (
        np.logaddexp(alpha, beta) - change_cost - np.logaddexp(0, alpha + beta)
    )
    return Posterior(
        marginals=_sigmoid(forward + backward - emissions),
        expected_changes=_sigmoid(change_logits).sum(),
        log_partition=np.logaddexp(0, forward - change_cost * has_next).sum(),
    )


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> ChainCrf:
    """Fit a CRF by maximizing the conditional log-likelihood with L2 regularization.

    The regularization term is `l2_penalty` times half the sum of squared weights. For empty input,
    all weights are zero and every marginal is 0.5.
    """
    mean = features.sum(axis=0) / max(1, len(features))
    spread = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(1, len(features)))
    spread = spread.clip(_MIN_STD)
    z_scores = _standardize(features, mean, spread)
    intercept = np.ones(len(features))
    design = np.column_stack(
        [*(z_scores[idx] for idx in _neighbour_indices(offsets)), intercept]
    )
    n_changes = np.count_nonzero(np.diff(labels)[_has_next(offsets)[:-1]])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = design @ params[:-1]
        change_cost = params[-1]
        marginals, expected_changes, log_partition = forward_backward(
            emissions, change_cost, offsets
        )
        loss = log_partition - emissions @ labels + change_cost * n_changes
        gradient = np.append(
            (marginals - labels) @ design, n_changes - expected_changes
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    params = _minimize(
        loss_and_gradient, design.shape[1] + 1, first_step=10 / max(10, len(labels))
    )
    return ChainCrf(mean, spread, params[:-1], params[-1])


def _forward(
    emissions: np.ndarray, change_cost: float, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's log odds of label 1, given the sequence prefix ending at that item."""
    n_blocks = -(-np.diff(offsets) // _STRETCH)
    relative_starts = _STRETCH * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    starts = offsets[:-1].repeat(n_blocks) + relative_starts
    lengths = np.minimum(offsets[1:].repeat(n_blocks) - starts, _STRETCH)

    forward = emissions.copy()
    if len(inner_starts := starts[relative_starts > 0]):
        for idx, given_0, given_1, correction in zip(
            inner_starts, *_block_transitions(emissions, change_cost, inner_starts)
        ):
            prev_logit = forward[idx - _STRETCH] + correction
            forward[idx] = np.logaddexp(given_0, prev_logit + given_1) - np.logaddexp(
                0, prev_logit
            )
    for step in range(1, lengths.max(initial=0)):
        starts = starts[lengths > step]
        lengths = lengths[lengths > step]
        forward[starts + step] += _propagate_message(
            forward[starts + step - 1], change_cost
        )
    return forward


def _block_transitions(
    emissions: np.ndarray, change_cost: float, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Marginalize over the labels between each given item and the item one block earlier.

    Return the later item's log odds given label 0 at the earlier item, its log odds given label 1,
    and the correction to the earlier item's log odds given label 0 at the later item.
    """
    logits = emissions[indices - _STRETCH + 1] + np.array(
        [[-change_cost], [change_cost]]
    )
    correction = np.full(len(indices), -change_cost, float)
    for lag in reversed(range(_STRETCH - 1)):
        correction += np.logaddexp(0, logits[1] - change_cost) - np.logaddexp(
            0, logits[0] - change_cost
        )
        logits = emissions[indices - lag] + _propagate_message(logits, change_cost)
    return *logits, correction


def _propagate_message(logits: np.ndarray, change_cost: float) -> np.ndarray:
    return np.logaddexp(-change_cost, logits) - np.logaddexp(0, logits - change_cost)


def _standardize(
    features: np.ndarray, mean: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    return ((features - mean) / spread).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)


def _neighbour_indices(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the current, previous and next index of each item, clamped to its sequence."""
    indices = np.arange(offsets[-1])
    has_next = _has_next(offsets)
    return indices, indices - np.roll(has_next, 1), indices + has_next


def _has_next(offsets: np.ndarray) -> np.ndarray:
    has_next = np.ones(offsets[-1], bool)
    has_next[offsets[offsets > 0] - 1] = False
    return has_next


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    first_step: float,
) -> np.ndarray:
    """Minimize a positive convex function with BFGS, starting from zero."""
    params, identity = np.zeros(size), np.eye(size)
    (loss, gradient), inverse_hessian = objective(params), first_step * identity
    while True:
        step = -inverse_hessian @ gradient
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        params = params + step
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        loss, gradient = trial
        if loss_decrease <= 1e-5 * loss:
            return params
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
