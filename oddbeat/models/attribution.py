"""Feature attribution for isolation forests: each feature's contribution to isolating a row."""

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 128


class IsolationAttributor:
    """Attributes log2(node size / child size) to the feature of each split on a row's path.

    Calling it on a matrix of rows returns a matrix of feature contributions, averaged over trees.
    """

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree, node = (
            nodes[name].to_numpy().astype(np.int64) for name in ("tree_no", "node_no")
        )
        self._roots = np.flatnonzero(node == 1)
        self._left = np.searchsorted(tree << 33 | node, tree << 33 | 2 * node)
        self._feature = nodes["feature_no"].fill_null(-1).to_numpy()
        self._cut = nodes["cut"].to_numpy()
        self._splits = (self._feature >= 0) & nodes["cut"].is_valid().to_numpy()
        self._bits = np.log2(nodes["node_size"].to_numpy())

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        batches = np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
        return np.concatenate([self._credits(batch) for batch in batches]) / len(
            self._roots
        )

    def _credits(self, rows: np.ndarray) -> np.ndarray:
        row_idx = np.repeat(np.arange(len(rows)), len(self._roots))
        node = np.tile(self._roots, len(rows))
        contributions = np.zeros(rows.size)
        while (is_internal := self._splits[node]).any():
            row_idx = row_idx[is_internal]
            node = node[is_internal]
            flat_idx = row_idx * rows.shape[1] + self._feature[node]
            child = self._left[node] + (rows.take(flat_idx) > self._cut[node])
            contributions += np.bincount(
                flat_idx, self._bits[node] - self._bits[child], rows.size
            )
            node = child
        return contributions.reshape(rows.shape)
