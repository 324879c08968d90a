"""Vectorized isolation forest scoring within a task, using a bitmap index of the leaves.

Values are compared by *rank*: the number of the forest's split values for that feature below them.
A leaf's *bounding box* has one rank interval, ``low <= rank < high``, per feature.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from oddbeat.models.trees import NODE_COLUMNS, expected_path_length

_WORD_BITS = 64
# Words and rows processed per scoring step, sized to fit in the per-core CPU cache.
_BLOCK_WORDS = 8
_BATCH_ROWS = 4096
# Index size is quadratic in the number of nodes, so a large forest is indexed in parts.
_PART_NODES = 200_000


class _Nodes(NamedTuple):
    """Node arrays for whole trees, sorted by ``key`` (tree, node number). Leaves have feature -1."""

    key: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray


class ForestScorer:
    """Computes isolation forest scores for a matrix of finite feature values.

    Path lengths are summed in fixed-point arithmetic. The sums are therefore exact, and identical
    rows get identical scores regardless of where they are scored.
    """

    def __init__(self, nodes: pa.Table, width: int):
        tree_id, node_id, feature, split, size = (
            nodes[name].to_numpy() for name in NODE_COLUMNS
        )
        depth = np.frexp(node_id)[1] - 1
        root_sizes = size[node_id == 1]
        remaining_length = expected_path_length(size)
        scale = 2.0 ** np.floor(
            52 - np.log2(len(root_sizes) * (depth + remaining_length).max())
        )
        self._typical_total = np.rint(expected_path_length(root_sizes) * scale).sum()
        columns = _Nodes(
            key=tree_id.astype(np.int64) << 32 | node_id,
            depth=depth,
            feature=np.where(np.isnan(feature) | np.isnan(split), -1, feature).astype(
                np.intp
            ),
            cut=split,
            length=depth * scale + np.rint(remaining_length * scale),
        )
        order = np.argsort(columns.key, kind="stable")
        part_starts = np.searchsorted(
            tree_id[order], np.unique(tree_id[order][::_PART_NODES])
        )
        self._parts = [
            _LeafIndex(_Nodes(*(column[idx] for column in columns)), width)
            for idx in np.split(order, part_starts[1:])
        ]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return np.exp2(
            -sum(part.total_lengths(rows) for part in self._parts) / self._typical_total
        )


class _LeafIndex:
    """Bitmap index that sums path lengths across trees without traversing them.

    Each leaf has a bounding box and one bit. A lookup table per feature maps a value to a bitmask
    of the boxes containing it, so ANDing one bitmask per feature gives a row's exit leaves. This
    follows Lucchese et al., "QuickScorer" (SIGIR 2015), with three optimizations:

    * The 64 leaves in a word have the same path length, so a popcount is sufficient.
    * Leaves with the modal path length get no bit. The others contribute their delta from the mode.
    * Most boxes are narrow in one feature. Words with similar intervals in that feature form a
      block, so with the rows sorted by that feature, each block only scans a slice of them.
    """

    def __init__(self, nodes: _Nodes, width: int):
        self._cuts = []
        split_ranks = np.zeros(len(nodes.key), np.int32)
        for node_idx in (np.flatnonzero(nodes.feature == i) for i in range(width)):
            splits, split_ranks[node_idx] = np.unique(
                nodes.cut[node_idx], return_inverse=True
            )
            self._cuts.append(splits)
        rank_counts = np.array([len(splits) + 1 for splits in self._cuts])
        leaves, boxes = _leaf_boxes(nodes, split_ranks, rank_counts)

        lengths = nodes.length[leaves]
        unique_lengths, inverse, counts = np.unique(
            lengths, return_inverse=True, return_counts=True
        )
        mode = unique_lengths[counts.argmax()]
        self._usual_total = mode * np.count_nonzero(nodes.depth == 0)
        deltas = lengths - mode
        narrowest_feature = ((boxes[:, 1] - boxes[:, 0]) / rank_counts).argmin(axis=1)
        # Partitioning leaves with a rare path length by feature would leave words mostly empty.
        narrowest_feature[counts[inverse] < _BLOCK_WORDS * _WORD_BITS] = 0
        self._blocks = []
        for feature_idx in range(width):
            idx = np.flatnonzero((narrowest_feature == feature_idx) & (deltas != 0))
            self._blocks.append(
                list(_blocks(boxes[idx], deltas[idx], feature_idx, rank_counts))
            )

    def total_lengths(self, rows: np.ndarray) -> np.ndarray:
        ranks = np.stack(
            [np.searchsorted(*feature) for feature in zip(self._cuts, rows.T)]
        )
        totals = np.full(len(rows), self._usual_total)
        for feature_idx, blocks in enumerate(self._blocks):
            order = np.argsort(ranks[feature_idx])
            sorted_ranks, sums = ranks.take(order, axis=1), np.zeros(len(rows))
            for bounds, tables, deltas in blocks:
                first_row, end_row = np.searchsorted(sorted_ranks[feature_idx], bounds)
                for start in range(first_row, end_row, _BATCH_ROWS):
                    batch = slice(start, min(start + _BATCH_ROWS, end_row))
                    leaf_masks = (
                        bitmasks.take(rank_to_row.take(rank), axis=0)
                        for (rank_to_row, bitmasks), rank in zip(
                            tables, sorted_ranks[:, batch]
                        )
                    )
                    sums[batch] += (
                        np.bitwise_count(reduce(operator.iand, leaf_masks)) @ deltas
                    )
            totals[order] += sums
        return totals


def _blocks(
    boxes: np.ndarray, deltas: np.ndarray, number: int, rank_counts: np.ndarray
) -> Iterator[tuple]:
    """Pack boxes into words and words into blocks, by their intervals at feature index ``number``.

    Each block holds the overall bounds of those intervals, one lookup table per feature, and each
    word's path length delta.
    """

    def sort_key(intervals: np.ndarray) -> np.ndarray:
        """Cluster similar intervals by lower bound (in eight buckets), then by upper bound."""
        low, high = intervals.T / (rank_counts[number] + 1)
        return np.ceil(8 * low) + high

    order = np.argsort(sort_key(boxes[:, :, number]))
    order = order[np.argsort(deltas[order], kind="stable")]
    boxes = boxes.take(order, axis=0)
    deltas = deltas[order]
    bit_idx = (np.arange(len(deltas)) - np.searchsorted(deltas, deltas)) % _WORD_BITS
    word_starts = np.flatnonzero(bit_idx == 0)
    # Pad the unused bits of each word with empty boxes.
    words = np.zeros((len(word_starts), _WORD_BITS, *boxes.shape[1:]), boxes.dtype)
    words[np.cumsum(bit_idx == 0) - 1, bit_idx] = boxes
    lows = np.minimum.reduceat(boxes[:, 0, number], word_starts)
    highs = np.maximum.reduceat(boxes[:, 1, number], word_starts)
    order = np.argsort(sort_key(np.stack([lows, highs], axis=1)))
    for idx in (
        order[start : start + _BLOCK_WORDS]
        for start in range(0, len(order), _BLOCK_WORDS)
    ):
        intervals = words[idx].reshape(-1, *boxes.shape[1:]).T
        tables = [
            _build_feature_bitmasks(*feature) for feature in zip(intervals, rank_counts)
        ]
        yield (lows[idx].min(), highs[idx].max()), tables, deltas[word_starts[idx]]


def _leaf_boxes(
    nodes: _Nodes, split_ranks: np.ndarray, rank_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return reachable leaf indices and their boxes, shaped leaves x (low, high) x features."""
    key = nodes.key
    depth = nodes.depth
    feature = nodes.feature
    node_id = key & 0xFFFFFFFF
    parent_lookup = np.searchsorted(key, key - node_id + node_id // 2)
    reachable = depth == 0
    boxes = np.zeros((len(key), 2, len(rank_counts)), np.int32)
    boxes[reachable, 1] = rank_counts
    for level in range(1, depth.max() + 1):
        idx = np.flatnonzero(depth == level)
        parents = parent_lookup[idx]
        idx = idx[
            (node_id[parents] == node_id[idx] // 2)
            & reachable[parents]
            & (feature[parents] >= 0)
        ]
        parents, reachable[idx] = parent_lookup[idx], True
        boxes[idx] = boxes.take(parents, axis=0)
        # The parent's split is the upper bound of its left child and the lower bound of its right.
        low = boxes[idx, 0, feature[parents]]
        high = boxes[idx, 1, feature[parents]]
        boxes[idx, 1 - node_id[idx] % 2, feature[parents]] = np.clip(
            split_ranks[parents] + 1, low, high
        )
    leaves = np.flatnonzero(reachable & (feature < 0))
    return leaves, boxes[leaves]


def _build_feature_bitmasks(
    intervals: np.ndarray, rank_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the rank-to-row mapping and bitmask table for one feature.

    The table row for a rank has a bit set for each interval that contains that rank.
    """
    order = np.argsort(intervals.ravel())
    box_idx = order % intervals.shape[1]
    # Sweep the ranks in ascending order, toggling a box's bit at each of its two bounds.
    toggles = np.zeros((len(order) + 1, intervals.shape[1] // 8), np.uint8)
    toggles[np.arange(1, len(toggles)), box_idx // 8] = 1 << box_idx % 8
    bounds = np.concatenate([[0], intervals.ravel()[order], [rank_count]])
    rank_to_row = np.repeat(
        np.arange(len(toggles), dtype=np.uint16), bounds[1:] - bounds[:-1]
    )
    return rank_to_row, np.bitwise_xor.accumulate(toggles.view(np.uint64))
