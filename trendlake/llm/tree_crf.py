"""A conditional random field on trees: exact marginals by sum-product message passing, and maximum-likelihood fitting.

Every node has one of a few states. The log-potential between a node and its parent is linear in the node's features,
with a weight vector for each pair of states. Roots are attached to a virtual parent fixed in state 0.
"""

import numpy as np


class Forest:
    """A batch of trees stored in flat arrays, so that operations are vectorized over each level of all trees."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths
        level_ends = np.cumsum(np.bincount(depths))
        self.roots, *self.lower_levels = np.split(
            np.argsort(depths, kind="stable"), level_ends[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.lower_levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.lower_levels:
            sums[level] += sums[self.parents[level]]
        return sums


def compute_pair_marginals(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the joint distribution of each node and its parent, indexed by (node, parent state, node state).

    ``weights`` is indexed by (feature, parent state, node state). In the upward pass, each node marginalizes out its
    subtree and sends a message to its parent. This leaves its distribution conditional on the parent's state, which
    the downward pass multiplies by the parent's marginal.
    """
    pair_table = np.tensordot(features, weights.astype(features.dtype), 1).astype(float)
    child_messages = np.zeros(pair_table.shape[:2])
    for level in [*reversed(forest.lower_levels), forest.roots]:
        logits = pair_table[level] + child_messages[level, None, :]
        max_logits = logits.max(axis=2, keepdims=True)
        unnormalized = np.exp(logits - max_logits)
        normalizer = unnormalized.sum(axis=2, keepdims=True)
        pair_table[level] = unnormalized / normalizer
        if level is not forest.roots:
            np.add.at(
                child_messages,
                forest.parents[level],
                (max_logits + np.log(normalizer))[:, :, 0],
            )
    pair_table[forest.roots, 1:] = 0
    for level in forest.lower_levels:
        pair_table[level] *= pair_table[forest.parents[level]].sum(axis=1)[:, :, None]
    return pair_table


def fit(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    n_states: int,
    steps: int = 120,
    l2_penalty: float = 0.3,
) -> np.ndarray:
    """Fit weights that maximize the L2-regularized conditional likelihood of ``states``, using Adam from zero weights.

    The gradient is the observed minus the expected feature sums. Each weight is the sum of a pairwise component and
    a unary component shared across parent states, so that rare pairs share statistical strength with common ones.
    """
    observed = np.zeros((len(states), n_states, n_states))
    observed[
        np.arange(len(states)),
        np.where(forest.parents < 0, 0, states[forest.parents]),
        states,
    ] = 1
    params, first_moment, second_moment = np.zeros(
        (3, features.shape[1], n_states + 1, n_states)
    )
    for step in range(1, steps + 1):
        expected = compute_pair_marginals(
            forest, features, params[:, :1] + params[:, 1:]
        )
        pair_grad = np.tensordot(
            features.T, (observed - expected).astype(features.dtype), 1
        )
        grad = (
            np.concatenate([pair_grad.sum(axis=1, keepdims=True), pair_grad], axis=1)
            - l2_penalty * params
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (steps + 1))
        params += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return params[:, :1] + params[:, 1:]
