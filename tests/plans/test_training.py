"""Validate training jobs using holdout metrics and reference implementations."""

import math

import numpy as np
import pytest

from oddbeat import plans
from oddbeat.models.forest import IsolationForest
from oddbeat.models.network import Network
from oddbeat.models.registry import FolderRegistry, TableRegistry
from oddbeat.models.training import TrainingState
from oddbeat.operators.features import with_step_ratios
from oddbeat.operators.sampling import IS_TEST, IS_TRAIN
from oddbeat.plans.inputs import load_labelled_features
from oddbeat.plans.training.forests import with_holdout
from oddbeat.plans.training.tuning import FEATURE_SETS
from oddbeat.readings import FEATURES
from tests.support import by_hand
from tests.support.compare import collect_rows, query_duckdb

USABLE_READINGS_SQL = "FROM labelled_features WHERE is_complete AND anomaly IN (1, -1)"


@pytest.fixture
def work(spark, tmp_path):
    """Return the kwargs that set a job's working directory, and the model registry stored there."""
    return {"work_dir": str(tmp_path)}, FolderRegistry(spark, f"{tmp_path}/registry")


def join_readings(result_df, data_dir):
    readings_by_id = {
        row["reading_id"]: row
        for row in query_duckdb(data_dir, "FROM labelled_features")
    }
    return [readings_by_id[row["reading_id"]] | row for row in collect_rows(result_df)]


def assert_top_half_percent_flagged(rows):
    threshold = np.quantile([row["score"] for row in rows], 0.995)
    for row in rows:
        assert row.get("threshold", threshold) == pytest.approx(threshold, abs=1e-12)
        assert row["prediction"] == (-1 if row["score"] > threshold + 1e-14 else 1)


def load_windows(data_dir):
    rows = query_duckdb(data_dir, "FROM series_windows ORDER BY series_id, pos")
    return np.array([row["window_values"] for row in rows])


def test_train_and_register_forest(spark, data_dir, work):
    options, registry = work
    rows = collect_rows(plans.train_and_register_forest(spark, data_dir, **options))
    metrics = {row.pop("evaluation"): row for row in rows}
    row_count = len(query_duckdb(data_dir, USABLE_READINGS_SQL))
    train, test = metrics["train"], metrics["test"]
    assert test == metrics["test_by_run"] == metrics["test_by_stage"]
    assert (test["records"], train["records"] + test["records"]) == (
        math.ceil(row_count / 4),
        row_count,
    )
    assert 0 < train["tp"] + train["fp"] <= math.ceil((train["records"] - 1) / 200)
    assert train["outlier_recall"] > 10 * train["fp"] / (train["fp"] + train["tn"])
    run = registry.find("reading_forest", "Staging").run
    assert [entry.dtype for entry in run.signature] == [
        "double",
        "double",
        "bigint",
        "bigint",
    ]
    assert (
        spark.read.parquet(f"{run.folder}/classification_report.parquet").count() == 10
    )
    predictions_df = spark.read.parquet(f"{run.folder}/training_predictions.parquet")
    assert predictions_df.count() == train["records"]


@pytest.mark.parametrize(
    ("contamination", "stages"),
    [(0.01, ("Archived", "Production")), (0.5, ("Production", "Staging"))],
)
def test_promotes_candidate_only_if_f1_improves(
    spark, medium_dir, work, contamination, stages
):
    options, registry = work
    current, candidate = plans.retrain_and_promote_forest(
        spark, medium_dir, contamination=contamination, **options
    ).collect()
    assert (current.stage_after, candidate.stage_after) == stages
    assert (candidate.outlier_f1 > current.outlier_f1) == (
        candidate.stage_after == "Production"
    )
    assert current.tp + current.fn == candidate.tp + candidate.fn
    latest_version = TableRegistry(spark, medium_dir).find("reading_forest")
    assert candidate.model_version == latest_version.number + 1
    best = max(current, candidate, key=lambda row: row.outlier_f1)
    assert registry.find("reading_forest", "Production").number == best.model_version


def test_evaluates_current_and_candidate_on_same_holdout(spark, hostile_dir, work):
    options, registry = work
    rows = plans.retrain_and_promote_forest(
        spark, hostile_dir, trees=50, **options
    ).collect()
    runs = {
        version.number: version.run
        for version in registry.versions()
        if version.name == "reading_forest"
    }
    predictions_df = spark.read.parquet(
        f"{runs[max(runs)].folder}/training_predictions.parquet"
    )
    train_ids = [row.reading_id for row in predictions_df.collect()]
    test_rows = query_duckdb(
        hostile_dir, f"{USABLE_READINGS_SQL} AND reading_id NOT IN {train_ids}"
    )
    for row in rows:
        model = registry.model_of(runs[row.model_version])
        features = [[reading[name] for name in model.inputs] for reading in test_rows]
        scores = by_hand.forest_scores(collect_rows(model.nodes), features)
        labels = [
            reading["anomaly"]
            for reading, score in zip(test_rows, scores)
            if score > model.threshold
        ]
        assert row.test_records == len(test_rows)
        assert (row.tp, row.fp) == (labels.count(-1), labels.count(1))


def test_fit_forest_nodes(spark, data_dir):
    rows = plans.fit_forest_nodes(spark, data_dir).collect()
    nodes = {(row.tree_no, row.node_no): row for row in rows}
    assert [nodes[tree_no, 1].node_size for tree_no in range(1000)] == [256] * 1000
    for (tree_no, node_no), node in nodes.items():
        child_keys = [(tree_no, 2 * node_no), (tree_no, 2 * node_no + 1)]
        child_sizes = [nodes[key].node_size for key in child_keys if key in nodes]
        assert node.node_size > 0 and node_no < 512 and tree_no < 1000
        if node.feature_no is None:
            assert node.cut is None and not child_sizes
        else:
            assert node.feature_no in range(4)
            assert (len(child_sizes), sum(child_sizes)) == (2, node.node_size)


def test_fit_forest_scores(spark, data_dir):
    rows = join_readings(plans.fit_forest_scores(spark, data_dir), data_dir)
    assert all((row["score"] is not None) == row["is_complete"] for row in rows)
    scored_rows = [row for row in rows if row["is_complete"]]
    assert_top_half_percent_flagged(scored_rows)
    assert by_hand.roc_auc(scored_rows) > 0.9
    reseeded_df = plans.fit_forest_scores(spark, data_dir, seed=1)
    reseeded_scores = dict(reseeded_df.select("reading_id", "score").collect())
    assert (
        0
        < max(
            abs(row["score"] - reseeded_scores[row["reading_id"]])
            for row in scored_rows
        )
        < 0.04
    )
    features = np.array(
        [[row[name] for name in FEATURES] for row in scored_rows], float
    )
    abs_errors = np.abs(
        by_hand.isolation_scores(features) - [row["score"] for row in scored_rows]
    )
    assert abs_errors.max() < 0.04 and abs_errors.mean() < 0.01


def test_grow_stored_forest(spark, data_dir, work):
    options, registry = work
    rows = join_readings(plans.grow_stored_forest(spark, data_dir, **options), data_dir)
    staging_rows = query_duckdb(
        data_dir, "FROM labelled_scored_by_staging WHERE score IS NOT NULL"
    )
    assert {row["reading_id"]: row["old_score"] for row in rows} == pytest.approx(
        {row["reading_id"]: row["score"] for row in staging_rows}
    )
    assert_top_half_percent_flagged(rows)
    assert by_hand.roc_auc(rows, "added_score") > 0.9
    extended_forest = registry.model_of(registry.find("reading_forest").run)
    features = [[row[name] for name in extended_forest.inputs] for row in rows[:5]]
    assert extended_forest.size() == (1000, 256)
    assert [row["score"] for row in rows[:5]] == pytest.approx(
        by_hand.forest_scores(collect_rows(extended_forest.nodes), features)
    )


def test_fit_forest_per_device(spark, data_dir, tmp_path):
    result_df = plans.fit_forest_per_device(spark, data_dir, work_dir=str(tmp_path))
    rows = join_readings(result_df, data_dir)
    device_ids = {row["device_id"] for row in rows}
    for device_id in device_ids:
        assert_top_half_percent_flagged(
            [row for row in rows if row["device_id"] == device_id]
        )
    assert by_hand.roc_auc(rows) > 0.85
    assert spark.read.parquet(f"{tmp_path}/device_forests").count() == len(device_ids)


def test_forest_parameter_search(spark, data_dir):
    rows = sorted(plans.forest_parameter_search(spark, data_dir).collect())
    test_size = math.ceil(len(query_duckdb(data_dir, USABLE_READINGS_SQL)) / 4)
    assert len(rows) == 12 and len({row.tp + row.fn for row in rows}) == 1
    assert all(
        row.test_records == row.tp + row.fp + row.fn + row.tn == test_size
        for row in rows
    )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.outlier_f1)
    ]
    for stricter, looser in zip(rows, rows[1:]):
        if stricter[:2] == looser[:2]:
            assert (
                stricter.threshold >= looser.threshold
                and stricter.tp <= looser.tp
                and stricter.fp <= looser.fp
            )


def test_forest_feature_comparison(spark, data_dir):
    rows = plans.forest_feature_comparison(spark, data_dir).collect()
    row_count = len(query_duckdb(data_dir, f"{USABLE_READINGS_SQL} AND signal_3 != 0"))
    nonzero_steps_df = load_labelled_features(spark, data_dir).filter("signal_3 != 0")
    split_df = with_step_ratios(with_holdout(nonzero_steps_df))
    assert sorted(row.feature_set for row in rows) == ["all", "ratios", "signals"]
    for row in rows:
        assert (
            row.test_records
            == math.ceil(row_count / 4)
            == row_count - row.train_records
        )
        forest = IsolationForest(features=FEATURE_SETS[row.feature_set]).grow(
            split_df.filter(IS_TRAIN)
        )
        test_rows = collect_rows(forest.with_score(split_df.filter(IS_TEST)))
        assert row.test_outliers == sum(
            reading["anomaly"] == -1 for reading in test_rows
        )
        assert (
            row.roc_auc == pytest.approx(by_hand.roc_auc(test_rows))
            and row.roc_auc > 0.9
        )


def assert_results_match_model(model, rows, windows):
    expected = by_hand.reconstruct(
        model.network.layers(), windows, model.network.linear_output
    )
    losses = np.mean((expected - windows) ** 2, axis=1)
    np.testing.assert_allclose(
        [row["reconstruction"] for row in rows], expected, atol=1e-9
    )
    np.testing.assert_allclose([row["loss"] for row in rows], losses, atol=1e-9)
    assert model.threshold == pytest.approx(losses.mean() + 2 * losses.std(ddof=1))
    assert [row["is_anomaly"] for row in rows] == list(losses > model.threshold)
    assert losses.mean() < rows[0]["start_loss"]


def test_train_autoencoder_and_flag(spark, data_dir, work, tmp_path):
    options, registry = work
    result_df = plans.train_autoencoder_and_flag(spark, data_dir, **options)
    [run_dir] = (tmp_path / "registry" / "runs").iterdir()
    rows = collect_rows(result_df.orderBy("series_id", "pos"))
    assert_results_match_model(
        registry.load_run(run_dir.name), rows, load_windows(data_dir)
    )
    run_metadata = registry.record_of(run_dir.name)
    assert (
        run_metadata["params"].items() >= {"epochs": 100, "optimizer": "Adam"}.items()
    )
    assert [entry["step"] for entry in run_metadata["metrics"]["loss"]] == list(
        range(10)
    )
    bins = spark.read.parquet(f"{run_dir}/loss_histogram.parquet").collect()
    assert (len(bins), sum(row.records for row in bins)) == (50, len(rows))


def test_device_signal_autoencoder(spark, data_dir, work, tmp_path):
    options, registry = work
    result_df = plans.device_signal_autoencoder(spark, data_dir, **options)
    expected = query_duckdb(
        data_dir,
        """SELECT reading_id, list(z) OVER (PARTITION BY device_id ORDER BY timestamp, reading_id
                                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS zs
           FROM (SELECT *, (signal_1 - avg(signal_1) OVER ()) / stddev_samp(signal_1) OVER () AS z
                 FROM labelled_features
                 WHERE device_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(signal_1))
           QUALIFY len(zs) = 10 ORDER BY device_id, timestamp, reading_id""",
    )
    rows = collect_rows(result_df.orderBy("device_id", "pos"))
    [run_dir] = (tmp_path / "registry" / "runs").iterdir()
    assert [row["reading_id"] for row in rows] == [
        row["reading_id"] for row in expected
    ]
    assert_results_match_model(
        registry.load_run(run_dir.name), rows, np.array([row["zs"] for row in expected])
    )


def test_autoencoder_loss_curve(spark, hostile_dir):
    initial_network = (
        TableRegistry(spark, hostile_dir).load("window_autoencoder", "Staging").network
    )
    _, losses = by_hand.train_with_adam(
        initial_network.layers(), load_windows(hostile_dir), epochs=100
    )
    curve = plans.autoencoder_loss_curve(spark, hostile_dir).collect()
    assert [row[:2] for row in curve] == [(step, 10 * step + 10) for step in range(10)]
    assert [row.loss for row in curve] == pytest.approx(losses[9::10], rel=1e-10)


def test_finetuning_resumes_from_checkpoint_after_crash(
    spark, hostile_dir, work, monkeypatch
):
    options, registry = work
    original_run, start_epochs = TrainingState.run, []

    def fail_once_after_checkpoint(state, blocks, until_epoch):
        start_epochs.append(len(state.losses))
        if start_epochs == [0, 50]:
            raise OSError("power cut")
        return original_run(state, blocks, until_epoch)

    monkeypatch.setattr(TrainingState, "run", fail_once_after_checkpoint)
    with pytest.raises(OSError, match="power cut"):
        plans.finetune_autoencoder_weights(spark, hostile_dir, **options)
    rows = plans.finetune_autoencoder_weights(spark, hostile_dir, **options).collect()
    assert start_epochs == [0, 50, 50] and len({row[:3] for row in rows}) == 142

    initial_layers = registry.load("window_autoencoder").network.layers()
    trained_layers, _ = by_hand.train_with_adam(
        initial_layers, load_windows(hostile_dir), epochs=100
    )
    for layer_no, output_no, input_no, *weights in rows:
        expected = [
            np.column_stack(net[layer_no])[output_no, input_no]
            for net in (initial_layers, trained_layers)
        ]
        assert weights == pytest.approx(expected, abs=1e-10)
    saved_model = registry.model_of(registry.find("window_autoencoder").run)
    assert saved_model.network.parameters == pytest.approx(
        Network.of_layers(trained_layers).parameters
    )
