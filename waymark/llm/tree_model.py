"""A graphical model over document trees, with exact inference by sum-product message passing.

Each node's state is WRAPPER (an ancestor of the article), CONTENT or BOILERPLATE. Edge potentials
give the probability of a child's state conditioned on its parent's state and its own features. Each
text block adds evidence for its state, weighted by its share of the page, so ten thousand paragraphs
or comments carry no more weight than ten. An upward pass propagates evidence to the containers, and
a downward pass computes the marginals.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from waymark.llm.adam import Adam

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)
TRAINING_STEPS = 150
LEARNING_RATE = 0.15
L2_PENALTY = 0.05

# Only allow transitions where the child's state is the same as or later than its parent's.
_LOG_TRANSITION_MASK = np.where(np.triu(np.ones((3, 3))), 0, -1e4)[..., None]


@dataclass(frozen=True)
class Forest:
    """Trees as node-indexed arrays. Each starts with its root, which is its own parent at depth 0."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray
    evidence_weight: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        level_ends = np.bincount(self.depth).cumsum()
        return np.split(np.argsort(self.depth, kind="stable"), level_ends[:-1])


def edge_marginals(weights: np.ndarray, forest: Forest) -> np.ndarray:
    """Return marginals indexed by (parent state, state, node). A root's parent state is WRAPPER."""
    return sum_product(forest, *log_potentials(weights, forest))


def log_potentials(
    weights: np.ndarray, forest: Forest
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge (parent state, state, node) and evidence (state, node) log-potentials.

    `weights[s, t]` scores state t given parent state s, and `weights[3, t]` scores evidence for t.
    """
    scores = (weights.reshape(12, -1) @ forest.features.T).reshape(4, 3, -1)
    edge_logits = scores[:3] + _LOG_TRANSITION_MASK
    return (
        edge_logits - _logsumexp(edge_logits)[:, None],
        scores[3] * forest.evidence_weight,
    )


def sum_product(
    forest: Forest, log_edges: np.ndarray, log_evidence: np.ndarray
) -> np.ndarray:
    """Compute exact edge marginals from log-potentials, vectorized over each tree level."""
    log_beliefs = log_evidence.copy()
    conditionals = np.empty_like(log_edges)
    for level in reversed(forest.levels):
        log_joint = log_edges.take(level, axis=2) + log_beliefs.take(level, axis=1)
        messages = _logsumexp(log_joint)
        conditionals[..., level] = np.exp(log_joint - messages[:, None])
        for state in STATES:
            np.add.at(log_beliefs[state], forest.parent[level], messages[state])
    parent_marginals = np.zeros_like(log_evidence)
    marginals = np.zeros_like(log_evidence)
    marginals[WRAPPER] = 1
    for level in forest.levels:
        parent_marginals[:, level] = parent_probs = marginals.take(
            forest.parent[level], axis=1
        )
        marginals[:, level] = (
            parent_probs[:, None] * conditionals.take(level, axis=2)
        ).sum(axis=0)
    return parent_marginals[:, None] * conditionals


def node_states(forest: Forest, is_content: np.ndarray) -> np.ndarray:
    """Derive each node's state from the content labels of the text blocks.

    The article is the lowest common ancestor of a page's content blocks. Its ancestors are wrappers.
    """
    n_in_subtree = is_content.astype(int)
    max_in_child = np.zeros(len(is_content), int)
    for level in forest.levels[:0:-1]:
        np.add.at(n_in_subtree, forest.parent[level], n_in_subtree[level])
        np.maximum.at(max_in_child, forest.parent[level], n_in_subtree[level])
    is_root = forest.depth == 0
    n_on_page = n_in_subtree[is_root][np.cumsum(is_root) - 1]
    return np.select(
        [n_in_subtree == 0, max_in_child == n_on_page], [BOILERPLATE, WRAPPER], CONTENT
    )


def fit_weights(forest: Forest, states: np.ndarray) -> np.ndarray:
    """Fit weights by regularized maximum likelihood, matching expected counts to observed counts."""
    observed = np.zeros((3, 3, len(states)))
    parent_states = np.where(forest.depth > 0, states[forest.parent], WRAPPER)
    observed[parent_states, states, np.arange(len(states))] = 1
    weights = np.zeros((4, 3, forest.features.shape[1]))
    optimizer = Adam(weights, LEARNING_RATE)
    for _ in range(TRAINING_STEPS):
        log_edges, log_evidence = log_potentials(weights, forest)
        residuals = sum_product(forest, log_edges, log_evidence) - observed
        grad_edges = residuals - np.exp(log_edges) * residuals.sum(
            axis=1, keepdims=True
        )
        grad_evidence = residuals.sum(axis=0, keepdims=True) * forest.evidence_weight
        grad_scores = np.concatenate([grad_edges, grad_evidence]).reshape(12, -1)
        gradient = (grad_scores @ forest.features).reshape(
            weights.shape
        ) + L2_PENALTY * weights
        # Normalize the gradient: it shrinks ~1000x during training, and the step size must not.
        optimizer.step(gradient / np.linalg.norm(gradient))
    return weights


def _logsumexp(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along axis 1."""
    max_values = values.max(axis=1)
    return max_values + np.log(np.exp(values - max_values[:, None]).sum(axis=1))
