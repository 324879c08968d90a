"""Conditional random field over an arbitrary token graph, using loopy belief propagation.

Skip edges follow Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in
Information Extraction" (2004). Arrays have one row per label and one column per node or edge.
"""

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 6


class Edges(NamedTuple):
    """Node pairs that share a potential matrix, indexed by [first label, second label]."""

    first: np.ndarray
    second: np.ndarray


class Beliefs(NamedTuple):
    """Label marginals for each node and expected label-pair counts for each edge type."""

    nodes: np.ndarray
    pair_counts: np.ndarray


def propagate_beliefs(
    scores: np.ndarray, edges: list[Edges], potentials: np.ndarray
) -> Beliefs:
    """Run sum-product message passing in both directions along all edges.

    The iteration count is fixed so that a text's result is independent of the rest of its batch.
    """
    factors, log_beliefs = np.exp(potentials), scores
    messages = [np.zeros((2, len(scores), len(edge_set.first))) for edge_set in edges]
    for _ in range(_NUM_ITERATIONS):
        next_log_beliefs = scores.copy()
        for edge_set, factor, incoming in zip(edges, factors, messages, strict=True):
            first, second = _cavity_beliefs(log_beliefs, edge_set, incoming)
            incoming[:] = np.log(factor @ second), np.log(factor.T @ first)
            for nodes, message in zip(edge_set, incoming, strict=True):
                for label, values in enumerate(message):
                    np.add.at(next_log_beliefs[label], nodes, values)
        log_beliefs = next_log_beliefs

    pair_counts = np.empty_like(potentials)
    for edge_set, factor, incoming, counts in zip(
        edges, factors, messages, pair_counts, strict=True
    ):
        first, second = _cavity_beliefs(log_beliefs, edge_set, incoming)
        counts[:] = factor * (
            first / (first * (factor @ second)).sum(axis=0) @ second.T
        )
    return Beliefs(softmax(log_beliefs), pair_counts)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Normalize each column of log-scores into probabilities."""
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _cavity_beliefs(
    log_beliefs: np.ndarray, edge_set: Edges, incoming: np.ndarray
) -> list[np.ndarray]:
    """Compute beliefs at both endpoints of each edge, excluding that edge's own messages."""
    return [
        softmax(log_beliefs.take(nodes, axis=1) - msg)
        for nodes, msg in zip(edge_set, incoming, strict=True)
    ]
