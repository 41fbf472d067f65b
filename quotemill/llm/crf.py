"""A linear-chain conditional random field with two tags, 0 and 1 (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one token array, and ``starts`` flags the first token of each. A token's emission
score is the log-odds of tag 1 versus tag 0, and ``transitions[i, j]`` is the log-weight of tag ``j`` after tag ``i``.
"""

from typing import NamedTuple

import numpy as np

from quotemill.llm.minimizing import minimize

# Clip emission scores so that the odds stay well within float64 range.
_MAX_EMISSION = 50.0


class Examples(NamedTuple):
    """Tagged tokens with sparse features: token ``tokens[k]`` has the feature with index ``features[k]``."""

    tokens: np.ndarray
    features: np.ndarray
    tags: np.ndarray
    starts: np.ndarray


class Weights(NamedTuple):
    features: np.ndarray
    bias: float
    transitions: np.ndarray


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each token's marginal probability of tag 1, given its whole sequence."""
    odds, forward, backward = _forward_backward(emissions, transitions, starts)
    marginal_odds = forward * backward / odds
    return marginal_odds / (1 + marginal_odds)


def fit(
    examples: Examples, n_features: int, l2_penalty: float = 0.05, max_steps: int = 2000
) -> Weights:
    """Fit the weights by maximizing the L2-regularized conditional log-likelihood of the tags."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(_unpack_weights(params), examples)
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    return _unpack_weights(minimize(objective, np.zeros(n_features + 5), max_steps))


def negative_log_likelihood(
    weights: Weights, examples: Examples
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the feature weights, the bias and the four transitions."""
    tokens, features, tags, starts = examples
    emissions = weights.bias + np.bincount(
        tokens, weights.features[features], len(tags)
    )
    odds, forward, backward = _forward_backward(emissions, weights.transitions, starts)
    exp_transitions = np.exp(weights.transitions)
    non_starts = np.flatnonzero(~starts)
    prefix_odds = forward[non_starts - 1]
    suffix_odds = backward[non_starts]

    # A sequence's partition function is the weight of the paths that end in tag 0, times one plus the final odds.
    log_partition = (
        np.log(exp_transitions[0, 0] + exp_transitions[1, 0] * prefix_odds).sum()
        + np.log1p(forward[np.roll(starts, -1)]).sum()
    )
    observed_counts = np.bincount(
        2 * tags[non_starts - 1] + tags[non_starts], minlength=4
    )
    loss = (
        log_partition
        - np.log(odds[tags == 1]).sum()
        - weights.transitions.ravel() @ observed_counts
    )

    marginal_odds = forward * backward / odds
    errors = marginal_odds / (1 + marginal_odds) - tags
    pair_weights = exp_transitions.reshape(4, 1) * np.stack(
        [np.ones(len(non_starts)), suffix_odds, prefix_odds, prefix_odds * suffix_odds]
    )
    expected_counts = (pair_weights / pair_weights.sum(axis=0)).sum(axis=1)
    feature_gradient = np.bincount(features, errors[tokens], len(weights.features))
    return loss, np.concatenate(
        [feature_gradient, [errors.sum()], expected_counts - observed_counts]
    )


def _unpack_weights(params: np.ndarray) -> Weights:
    return Weights(params[:-5], float(params[-5]), params[-4:].reshape(2, 2))


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's emission, forward and backward odds of tag 1. Both passes include its own emission."""
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    exp_transitions = np.exp(transitions)
    ends = np.roll(starts, -1)
    return (
        odds,
        _forward_pass(odds, exp_transitions, starts),
        _forward_pass(odds[::-1], exp_transitions.T, ends[::-1])[::-1],
    )


def _forward_pass(
    odds: np.ndarray, exp_transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    matrices = np.where(starts, 1.0, exp_transitions[:, :, None])
    matrices[:, 1] *= odds
    return _prefix_scan_odds(matrices)


def _prefix_scan_odds(matrices: np.ndarray) -> np.ndarray:
    """Return the odds after each 2 x 2 transition matrix. The first must not depend on the previous state.

    Adjacent matrices are multiplied pairwise and the half-length series is scanned recursively, so the number of
    array operations is logarithmic in the sequence length.
    """
    count = matrices.shape[2]
    result = np.ones(count + 1)
    if count > 1:
        first = matrices[:, :, : count - 1 : 2]
        second = matrices[:, :, 1::2]
        products = first[:, :1] * second[:1] + first[:, 1:] * second[1:]
        result[2::2] = _prefix_scan_odds(products / products[0, 0])
    odd_steps = matrices[:, :, ::2]
    prev_odds = result[:count:2]
    result[1::2] = (odd_steps[0, 1] + prev_odds * odd_steps[1, 1]) / (
        odd_steps[0, 0] + prev_odds * odd_steps[1, 0]
    )
    return result[1:]
