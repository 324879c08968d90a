"""Test ROC AUC against a pairwise reference and check that it sorts only a small number of rows."""

import math
import random
from collections import Counter

import pytest

from oddbeat.operators import evaluation
from oddbeat.operators.evaluation import roc_auc
from oddbeat.operators.ordering import with_position
from oddbeat.settings import MAX_GROUP_ROWS
from oddbeat.sources import small

SCHEMA = "key STRING, anomaly BIGINT, score DOUBLE"
EDGE_CASE_SCORES = [
    -math.inf,
    -1.7e308,
    -2.5,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    1.7e308,
    math.inf,
    math.nan,
]
AROUND_ONE = [math.nextafter(1, 0), 1.0, math.nextafter(1, 2)]


def pairwise_auc(rows, key):
    outliers, inliers = (
        [
            (1, 0) if math.isnan(score) else (0, score)
            for row_key, anomaly, score in rows
            if row_key == key and anomaly == label and score is not None
        ]
        for label in (-1, 1)
    )
    pair_scores = [
        (outlier > inlier) + (outlier == inlier) / 2
        for outlier in outliers
        for inlier in inliers
    ]
    return sum(pair_scores) / len(pair_scores) if pair_scores else None


def compute_auc_by_key(spark, rows):
    return dict(roc_auc(small.create_dataframe(spark, rows, SCHEMA), ["key"]).collect())


@pytest.fixture
def ordered(monkeypatch):
    """Record the row count of each group passed to `with_position` for sorting."""
    group_sizes = Counter()

    def spy_with_position(df, keys, order):
        group_sizes.update(df.select(*keys).collect())
        return with_position(df, keys, order)

    monkeypatch.setattr(evaluation, "with_position", spy_with_position)
    return group_sizes


def test_auc_matches_reference_for_edge_case_scores_labels_and_keys(spark, any_limits):
    rng = random.Random(0)
    scores_by_key = {
        None: [*EDGE_CASE_SCORES, *AROUND_ONE, *(-score for score in AROUND_ONE), None],
        "close": [1 + rng.uniform(-0.02, 0.02) for _ in range(200)],
        "negative": [rng.uniform(-3.1, -3) for _ in range(200)],
        "tied": [0.5],
    }
    rows = [
        (key, rng.choice([1, 1, 1, -1, 0, None]), rng.choice(scores))
        for key, scores in scores_by_key.items()
        for _ in range(300)
    ]
    rows += [("normal", 1, 0.3), ("outlier", -1, 0.3)] * 2 + [("unlabelled", None, 0.3)]
    expected = {
        key: pairwise_auc(rows, key) for key in (*scores_by_key, "normal", "outlier")
    }
    assert compute_auc_by_key(spark, rows) == expected


def test_empty_input(spark):
    assert compute_auc_by_key(spark, []) == {}
    assert [
        row.roc_auc
        for row in roc_auc(small.create_dataframe(spark, [], SCHEMA)).collect()
    ] == [None]


def test_sorts_only_rows_with_scores_near_opposite_class(spark, ordered):
    rows = [("a", 1, i / 1000) for i in range(1000)] + [
        ("a", -1, 0.1),
        ("a", -1, 0.9005),
    ]
    assert compute_auc_by_key(spark, rows) == {"a": pairwise_auc(rows, "a")}
    assert 0 < ordered.total() < 30


def test_dense_score_range_is_sorted_in_bounded_groups(spark, tight_limits, ordered):
    rows = [("a", 1 if i % 5 else -1, 1 + i / 65_000) for i in range(1000)]
    assert compute_auc_by_key(spark, rows) == {"a": pairwise_auc(rows, "a")}
    assert max(ordered.values()) <= MAX_GROUP_ROWS.of(spark)
