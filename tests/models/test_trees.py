import numpy as np
import pyarrow as pa
import pytest

from oddbeat.models import leaf_index, trees
from oddbeat.models.leaf_index import ForestScorer
from oddbeat.models.trees import expected_path_length, grow_trees
from tests.support import by_hand


def grow_seeded_trees(samples, count=30, rows_per_tree=256):
    return grow_trees(
        np.array(samples, float), range(count), rows_per_tree, np.random.default_rng(1)
    )


def test_expected_path_length():
    lengths = expected_path_length(np.array([1, 2, 3, 256]))
    assert lengths == pytest.approx([0, 1, 1.207392, 10.244771], abs=1e-6)


def test_value_equal_to_split_threshold_goes_to_left_child():
    columns = [[0, 0, 0], [1, 2, 3], [0, None, None], [5.0, None, None], [4, 3, 1]]
    scorer = ForestScorer(pa.table(columns, names=trees.NODE_COLUMNS), width=1)
    assert scorer(np.array([[5.0], [9.0]])) == pytest.approx(
        [0.437660, 0.687744], abs=1e-6
    )


@pytest.mark.parametrize("part_nodes", [50, 1000, 200_000])
@pytest.mark.parametrize("width", [1, 2, 5])
def test_scores_match_reference_tree_traversal(monkeypatch, width, part_nodes):
    monkeypatch.setattr(leaf_index, "_PART_NODES", part_nodes)
    rng = np.random.default_rng(width)
    nodes = grow_seeded_trees(rng.normal(size=(400, width)).round(1)).to_pylist()
    # Prune some nodes, move some split values out of their node's range, and randomise the row order.
    for node in rng.choice(nodes, 60):
        node |= rng.choice([{"cut": None}, {"feature_no": None}, {"cut": rng.normal()}])
    nodes = list(rng.permutation(nodes))
    split_values = [node["cut"] for node in nodes if node["cut"] is not None]
    rows = np.vstack(
        [rng.normal(size=(60, width)) * 3, rng.choice(split_values, (60, width))]
    )
    scores = ForestScorer(pa.Table.from_pylist(nodes), width)(rows)
    assert scores == pytest.approx(by_hand.forest_scores(nodes, rows), abs=1e-12)


def test_batch_scores_match_single_row_scores():
    rows = np.random.default_rng(0).normal(size=(9000, 4))
    scorer = ForestScorer(grow_seeded_trees(rows), width=4)
    assert list(scorer(rows)[-3:]) == [scorer(row[None])[0] for row in rows[-3:]]


def test_constant_training_data_gives_scores_of_one_half():
    nodes = grow_seeded_trees(np.ones((300, 2)))
    assert nodes.num_rows == 30
    assert list(ForestScorer(nodes, width=2)(np.array([[1.0, 1.0], [5.0, 0.0]]))) == [
        0.5,
        0.5,
    ]


@pytest.mark.parametrize(
    "pair", [(1.0, np.nextafter(1.0, 2)), (-1.7e308, 1.7e308), (0.0, 5e-324)]
)
def test_two_distinct_values_are_always_split(pair):
    nodes = grow_seeded_trees([[value] for value in pair])
    assert sorted(nodes["node_size"].to_pylist()) == [1] * 60 + [2] * 30


def test_root_splits_are_uniform_over_non_constant_features():
    root_nodes = (
        grow_seeded_trees([[0, 7, 0], [1, 7, 1]], count=4000)
        .to_pandas()
        .query("node_no == 1")
    )
    assert root_nodes.feature_no.value_counts(
        normalize=True
    ).to_dict() == pytest.approx({0: 0.5, 2: 0.5}, abs=0.03)
    assert np.quantile(root_nodes.cut, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.03
    )
