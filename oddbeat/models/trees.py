"""How a task grows isolation trees on the rows that were sent to it.

Trees follow Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). They are exchanged as a node table:
the root is node 1, node i has the children 2i and 2i + 1, a value at or below ``cut`` goes left,
and a node without a ``feature_no`` or a ``cut`` is a leaf.
"""

import numpy as np
import pyarrow as pa

NODE_SCHEMA = "tree_no INT, node_no INT, feature_no INT, cut DOUBLE, node_size INT"
NODE_COLUMNS = ("tree_no", "node_no", "feature_no", "cut", "node_size")


def expected_path_length(sizes: np.ndarray) -> np.ndarray:
    """The mean depth at which a random tree isolates one row among ``sizes`` rows."""
    n = np.maximum(sizes, 3.0)
    general = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(sizes > 2, general, sizes - 1.0)


def grow_trees(
    pool: np.ndarray, numbers: range, tree_rows: int, rng: np.random.Generator
) -> pa.Table:
    """Grow the numbered trees, a level of all at a time, each on its own sample of ``pool``."""
    tree_rows = min(tree_rows, len(pool))
    depth_limit = (tree_rows - 1).bit_length()
    samples = [rng.choice(len(pool), tree_rows, replace=False) for _ in numbers]
    points = pool.T.take(np.concatenate(samples), axis=1)
    tree = np.array(numbers)
    node = np.ones(len(numbers), np.int64)
    size = np.full(len(numbers), tree_rows)
    levels = []
    for depth in range(depth_limit + 1):
        # The points of each node of this level lie side by side.
        starts = np.cumsum(size) - size
        nodes = np.arange(len(size))
        lows = np.minimum.reduceat(points, starts, axis=1)
        highs = np.maximum.reduceat(points, starts, axis=1)
        feature = np.where(lows < highs, rng.random(lows.shape), -1).argmax(axis=0)
        low = lows[feature, nodes]
        high = highs[feature, nodes]
        share = rng.random(len(nodes))
        cut = np.clip(low * (1 - share) + high * share, low, np.nextafter(high, low))
        splits = (low < high) & (depth < depth_limit)
        levels.append((tree, node, feature, cut, size, ~splits))
        if not splits.any():
            break
        owner = np.repeat(nodes, size)
        moving = np.flatnonzero(splits[owner])
        owner = owner[moving]
        child = 2 * (np.cumsum(splits) - 1)[owner] + (
            points[feature[owner], moving] > cut[owner]
        )
        points = points.take(moving[np.argsort(child, kind="stable")], axis=1)
        tree = np.repeat(tree[splits], 2)
        node = (2 * node[splits, None] + [0, 1]).ravel()
        size = np.bincount(child)
    tree, node, feature, cut, size, is_leaf = map(np.concatenate, zip(*levels))
    columns = [
        pa.array(tree, pa.int32()),
        pa.array(node, pa.int32()),
        pa.array(feature, pa.int32(), mask=is_leaf),
        pa.array(cut, mask=is_leaf),
        pa.array(size, pa.int32()),
    ]
    return pa.table(columns, names=NODE_COLUMNS)
