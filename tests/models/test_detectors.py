import math

import numpy as np
import pytest
from pyspark.ml import Pipeline

from oddbeat.errors import SignatureError, SizeLimitError, TooFewRowsError
from oddbeat.models.autoencoder import Autoencoder, AutoencoderModel
from oddbeat.models.detector import FunctionDetector, SignatureField
from oddbeat.models.device_forests import PerDeviceForest, deserialize_nodes
from oddbeat.models.forest import IsolationForest
from oddbeat.models.network import Network, loss_and_gradient
from oddbeat.models.training import TrainingState, example_blocks
from oddbeat.session import overridden_settings
from oddbeat.settings import MAX_FOREST_NODES
from oddbeat.sources import small
from tests.support import by_hand
from tests.support.compare import get_executed_plan, collect_rows

POINTS = np.random.default_rng(5).normal(size=(400, 3))
SCHEMA = "reading_id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE"
SETTINGS = {"features": ["a", "b", "c"], "trees": 30}


@pytest.fixture
def rows(spark):
    edge_cases = [
        (400, 9.0, -9.0, 9.0),
        (401, None, 0, 0),
        (402, 0, math.nan, 0),
        (403, 0, 0, math.inf),
    ]
    return small.create_dataframe(
        spark, [*((i, *point) for i, point in enumerate(POINTS)), *edge_cases], SCHEMA
    )


def collect_sorted_by_id(df):
    return sorted(collect_rows(df), key=lambda row: row["reading_id"])


def test_forest_flags_contamination_fraction_and_leaves_invalid_rows_unscored(rows):
    pipeline_model = Pipeline(
        stages=[IsolationForest(contamination=0.01, **SETTINGS)]
    ).fit(rows)
    scored = collect_sorted_by_id(pipeline_model.transform(rows))
    assert [row["prediction"] for row in scored[400:]] == [-1, None, None, None]
    assert sum(row["prediction"] == -1 for row in scored) == 4
    expected = by_hand.forest_scores(
        collect_rows(pipeline_model.stages[0].nodes), POINTS[:20]
    )
    assert [row["score"] for row in scored[:20]] == pytest.approx(expected)


def test_forest_depends_on_seed_but_not_partitioning(rows):
    def fit_and_collect_nodes(df, seed):
        return set(IsolationForest(seed=seed, **SETTINGS).grow(df).nodes.collect())

    assert (
        fit_and_collect_nodes(rows, 1)
        == fit_and_collect_nodes(rows.repartition(5), 1)
        != fit_and_collect_nodes(rows, 2)
    )


def test_trees_sample_uniformly_from_table_much_larger_than_sample_pools(spark):
    ids_df = spark.range(400_000).selectExpr("id AS reading_id")
    forest = IsolationForest(features=["reading_id"], trees=510, tree_rows=2).grow(
        ids_df
    )
    split_values = [node.cut for node in forest.nodes.filter("node_no = 1").collect()]
    assert forest.size() == (510, 2) and len(set(split_values)) == 510
    assert np.mean(split_values) == pytest.approx(200_000, rel=0.07)


def test_scoring_evaluates_udf_once_without_shuffle(spark, rows):
    forest = IsolationForest(**SETTINGS).fit(rows)
    input_df = spark.range(9).selectExpr("id AS a", "id AS b", "id AS c")
    plan = get_executed_plan(forest.transform(input_df).filter("prediction = -1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_invalid_usage_gives_clear_errors_and_warnings(spark, rows):
    estimator = IsolationForest(**SETTINGS)
    forest = estimator.grow(rows)
    with pytest.raises(SignatureError, match="'b'"):
        estimator.fit(rows.drop("b"))
    with pytest.warns(UserWarning, match="unscored.*'b'"):
        assert {
            row.prediction for row in forest.transform(rows.drop("b")).collect()
        } == {None}
    with overridden_settings(spark, {MAX_FOREST_NODES.key: 10}), pytest.raises(
        SizeLimitError
    ):
        forest.transform(rows)
    with pytest.raises(TooFewRowsError):
        estimator.fit(rows.filter("reading_id >= 400"))
    with pytest.raises(ValueError, match="30 trees to 30"):
        estimator.extend(forest, rows)
    with pytest.raises(TooFewRowsError, match="256"):
        IsolationForest(trees=40).extend(forest, rows.filter("reading_id < 255"))


def test_function_detector_applies_custom_scoring_function(rows):
    detector = FunctionDetector(["c", "a"], 17.0, lambda matrix: matrix @ [1.0, 1.0])
    scored = collect_sorted_by_id(detector.transform(rows))
    assert [row["score"] for row in scored[:400]] == pytest.approx(
        POINTS[:, 0] + POINTS[:, 2]
    )
    # The NaN is in a column that this model does not read.
    assert [row["prediction"] for row in scored[399:]] == [1, -1, None, 1, None]


def test_each_device_is_scored_by_its_own_forest(spark, rows, any_limits):
    constant_rows = [(500 + i, 1, 1, 1, 3) for i in range(5)]
    ineligible_rows = [(600, 1, 2, 3, 4), (601, 1, 2, 3, None), (602, 3, 2, 1, None)]
    readings_df = rows.selectExpr(
        "*", "if(reading_id < 60, -1L, 2L) AS device_id"
    ).unionByName(
        small.create_dataframe(
            spark, constant_rows + ineligible_rows, f"{SCHEMA}, device_id BIGINT"
        )
    )
    estimator = PerDeviceForest(features=["a", "b", "c"], trees=5, tree_rows=16)
    forests, scored_df = estimator.fit_and_score(readings_df)
    scored = collect_sorted_by_id(scored_df)
    assert [row["reading_id"] for row in scored] == [*range(401), *range(500, 505)]
    assert {(row["score"], row["prediction"]) for row in scored[401:]} == {(0.5, 1)}
    for device_id, nodes, threshold in forests.table.collect():
        device_rows = [row for row in scored if row["device_id"] == device_id]
        points = [[row[name] for name in "abc"] for row in device_rows]
        expected = by_hand.forest_scores(deserialize_nodes(nodes).to_pylist(), points)
        assert [row["score"] for row in device_rows] == pytest.approx(expected)
        assert threshold == pytest.approx(np.quantile(expected, 0.995))
    assert collect_sorted_by_id(forests.transform(readings_df)) == scored
    assert (
        collect_sorted_by_id(
            estimator.fit_and_score(readings_df.filter("device_id = -1"))[1]
        )
        == scored[:60]
    )


@pytest.mark.parametrize("linear_output", [False, True])
def test_gradient_matches_complex_step_derivative(linear_output):
    network = Network.random([3, 6, 2, 6, 3], seed=2, linear_output=linear_output)
    sums = loss_and_gradient(network.layers(), network.rectified(), POINTS.T)
    count_ratio, loss, *gradient = sums / len(POINTS)
    expected = Network.of_layers(
        by_hand.complex_step_gradient(network.layers(), POINTS, linear_output)
    )
    assert count_ratio == 1 and np.count_nonzero(gradient) > 20
    assert loss == pytest.approx(
        by_hand.mean_loss(network.layers(), POINTS, linear_output)
    )
    assert gradient == pytest.approx(expected.parameters)


@pytest.mark.parametrize("linear_output", [False, True])
def test_autoencoder_inference_runs_in_jvm(rows, linear_output):
    network = Network.random([3, 6, 2, 6, 3], seed=2, linear_output=linear_output)
    result_df = AutoencoderModel(
        network, [SignatureField(name) for name in "abc"]
    ).reconstruct(rows)
    actual = [row["reconstruction"] for row in collect_sorted_by_id(result_df)]
    expected = by_hand.reconstruct(network.layers(), POINTS, linear_output)
    assert (
        np.array(actual[:400]) == pytest.approx(expected) and actual[401:] == [None] * 3
    )
    assert "Python" not in get_executed_plan(result_df)


def test_training_is_independent_of_partitioning_and_skips_invalid_rows(rows):
    estimator = Autoencoder(features=["a", "b", "c"], hidden=[4], epochs=5, seed=3)
    result = estimator.train(rows.filter("reading_id != 400").repartition(7))
    layers, losses = by_hand.train_with_adam(
        Network.random([3, 4, 3], seed=3).layers(), POINTS, epochs=5
    )
    assert result.training.losses == pytest.approx(losses)
    assert result.model.network.parameters == pytest.approx(
        Network.of_layers(layers).parameters
    )


def test_training_resumes_from_json_checkpoint_after_unpersist(rows):
    initial_state = TrainingState(Network.random([3, 4, 3], seed=3))
    with example_blocks(rows.filter("reading_id < 400"), ["a", "b", "c"]) as blocks:
        uninterrupted = initial_state.run(blocks, 6)
        checkpoint_json = initial_state.run(blocks, 3).to_json()
        blocks.unpersist(blocking=True)
        resumed = TrainingState.from_json(checkpoint_json).run(blocks, 6)
    assert resumed.to_json() == uninterrupted.to_json()
