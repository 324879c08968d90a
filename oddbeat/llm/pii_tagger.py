"""A skip-chain CRF for PII that can only be detected from context.

It tags *names*, *secrets* such as keys and passwords, and identifying *numbers*. Skip edges let
"Dr. Okafor" in the first line provide evidence for a standalone "OKAFOR" pages later.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from oddbeat.llm.crf import propagate_beliefs
from oddbeat.llm.pii_graph import JOINERS, TokenGraph
from oddbeat.llm.pii_patterns import Span, pattern_spans

TAGGED_KINDS = ("name", "secret", "number")

_LABELS = ("outside", *TAGGED_KINDS)
# Tokens inside a regex match have a fixed label, which propagates along their skip edges.
_KNOWN_LABELS = {
    "email": "outside",
    "ip": "outside",
    "card": "number",
    "phone": "number",
}
_KNOWN_LABEL_SCORE = 50
_MIN_FEATURE_COUNT = 5


class Tagger:
    """A PII tagger fitted to ``texts`` and their ``spans`` by gradient ascent on the likelihood."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], steps: int = 50
    ):
        graph = TokenGraph(pa.array(texts, pa.large_string()))
        fixed_labels = _spans_to_node_labels(
            graph, [pattern_spans(text) for text in texts]
        )
        targets = np.eye(len(_LABELS))[
            :,
            np.where(
                fixed_labels >= 0,
                fixed_labels,
                _spans_to_node_labels(graph, spans).clip(0),
            ),
        ]
        keys, counts = np.unique(graph.features, return_counts=True)
        # The last key is a sentinel for all rare features. Its weights stay zero.
        self._keys = np.append(keys[counts >= _MIN_FEATURE_COUNT], np.uint64(2**64 - 1))
        self._weights = np.zeros((len(_LABELS), len(self._keys)))
        self._potentials = np.zeros((len(JOINERS) + 1, len(_LABELS), len(_LABELS)))

        columns = self._columns(graph)
        # Nearly all tokens are "outside". An initial bias to that label keeps early graphs small.
        self._weights[0, columns[0, :1]] = 4
        optimizers = _AdamOptimizer(self._weights), _AdamOptimizer(self._potentials)
        for learning_rate in np.linspace(0.6, 0.05, steps):
            scores = self._scores(columns, fixed_labels)
            edges = graph.edges(scores, self._potentials, fixed_labels < 0)
            beliefs = propagate_beliefs(scores, edges, self._potentials)
            errors = np.tile(targets - beliefs.nodes, len(columns))
            grad = np.array(
                [np.bincount(columns.ravel(), row, len(self._keys)) for row in errors]
            )
            grad[:, -1] = 0
            optimizers[0].step(grad, learning_rate)
            observed = np.array(
                [targets[:, e.first] @ targets[:, e.second].T for e in edges]
            )
            optimizers[1].step(observed - beliefs.pair_counts, learning_rate)

    def tag(
        self,
        batch: pa.Array,
        known_spans: Sequence[Sequence[Span]],
        use_skips: bool = True,
    ) -> list[list[Span]]:
        """Predict each text's spans outside its regex ``known_spans``, by kind and then start."""
        graph = TokenGraph(batch)
        fixed_labels = _spans_to_node_labels(graph, known_spans)
        scores = self._scores(self._columns(graph), fixed_labels)
        edges = graph.edges(scores, self._potentials, fixed_labels < 0)[
            : len(JOINERS) + use_skips
        ]
        beliefs = propagate_beliefs(scores, edges, self._potentials[: len(edges)])
        labels = np.where(fixed_labels >= 0, 0, beliefs.nodes.argmax(axis=0))

        is_continuation = np.zeros(len(labels) + 1, bool)
        for first, second in graph.chains:
            is_continuation[second] = labels[first] == labels[second]
        start_nodes = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        end_nodes = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        spans_by_text = [[] for _ in range(len(batch))]
        for i in np.argsort(labels[start_nodes], kind="stable"):
            first = start_nodes[i]
            last = end_nodes[i]
            text = graph.text[start_nodes[i]]
            start, end = (
                np.array([graph.starts[first], graph.ends[last]])
                - graph.text_starts[text]
            )
            spans_by_text[text].append(
                Span(_LABELS[labels[first]], int(start), int(end))
            )
        return spans_by_text

    def _columns(self, graph: TokenGraph) -> np.ndarray:
        columns = np.searchsorted(self._keys, graph.features)
        return np.where(
            self._keys[columns] == graph.features, columns, len(self._keys) - 1
        )

    def _scores(self, columns: np.ndarray, fixed_labels: np.ndarray) -> np.ndarray:
        scores = sum(self._weights.take(row, axis=1) for row in columns)
        scores[
            fixed_labels[fixed_labels >= 0], np.flatnonzero(fixed_labels >= 0)
        ] += _KNOWN_LABEL_SCORE
        return scores


class _AdamOptimizer:
    """In-place gradient ascent with per-parameter learning rates and light L2 regularisation."""

    def __init__(self, parameters: np.ndarray, weight_decay: float = 0.05):
        self._parameters = parameters
        self._decay = weight_decay
        self._mean, self._square = np.zeros((2, *parameters.shape))

    def step(self, grad: np.ndarray, learning_rate: float) -> None:
        grad = grad - self._decay * self._parameters
        self._mean += 0.3 * (grad - self._mean)
        self._square += 0.1 * (grad * grad - self._square)
        self._parameters += learning_rate * self._mean / np.sqrt(self._square + 0.1)


def _spans_to_node_labels(
    graph: TokenGraph, spans_by_text: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return the label index of each node that overlaps a span, and -1 for all other nodes."""
    labels = np.full(len(graph.starts), -1)
    for text_start, spans in zip(graph.text_starts[:-1], spans_by_text, strict=True):
        for kind, start, end in spans:
            first = graph.ends.searchsorted(text_start + start, "right")
            overlapping = slice(first, graph.starts.searchsorted(text_start + end))
            labels[overlapping] = _LABELS.index(_KNOWN_LABELS.get(kind, kind))
    return labels
