import shutil

import pytest

from oddbeat.errors import ModelNotFoundError
from oddbeat.models.autoencoder import AutoencoderModel
from oddbeat.models.detector import SignatureField
from oddbeat.models.forest import IsolationForest
from oddbeat.models.network import Network
from oddbeat.models.registry import FolderRegistry, TableRegistry, open_registry
from oddbeat.operators.statistics import Scaling


def stages(registry, name="reading_forest"):
    return {
        version.number: version.stage
        for version in registry.versions()
        if version.name == name
    }


def test_find_returns_latest_version_in_stage_ignoring_case(spark, small_dir):
    registry = open_registry(spark, small_dir)
    production_versions = [
        n for n, stage in stages(registry).items() if stage.lower() == "production"
    ]
    assert len(production_versions) > 1
    assert registry.find("reading_forest", "pRoDuCtIoN").number == max(
        production_versions
    )


def test_not_found_error_identifies_missing_model_or_run(spark, small_dir, tmp_path):
    for registry in (
        TableRegistry(spark, small_dir),
        FolderRegistry(spark, str(tmp_path)),
    ):
        with pytest.raises(
            ModelNotFoundError, match="'reading_autoencoder' in Staging"
        ):
            registry.load("reading_autoencoder", "Staging")
        with pytest.raises(ModelNotFoundError, match="no run 'nope'"):
            registry.load_run("nope")


def test_promotion_in_registry_copy_does_not_affect_original(
    spark, small_dir, tmp_path
):
    original = TableRegistry(spark, small_dir)
    initial_stages = stages(original)
    copy = original.copy_to(str(tmp_path))
    promoted = copy.promote(copy.find("reading_forest", "staging"))
    archived = {
        n: "Archived"
        for n, stage in initial_stages.items()
        if stage.lower() == "production"
    }
    reopened = original.copy_to(str(tmp_path))
    assert stages(reopened) == initial_stages | archived | {
        promoted.number: "Production"
    }
    assert stages(copy, "window_autoencoder") == stages(original, "window_autoencoder")
    assert stages(original) == initial_stages
    with pytest.raises(ValueError, match="not one of the stages"):
        copy.move(promoted, "live")


def test_forest_and_autoencoder_save_load_round_trip(spark, tmp_path):
    df = spark.range(300).selectExpr("id AS reading_id", "sin(id) AS wave")
    network = Network.random([2, 3, 2], seed=1, linear_output=True)
    models = [
        IsolationForest(features=["wave", "reading_id"], trees=10).fit(df),
        AutoencoderModel(
            network,
            [SignatureField("wave"), SignatureField("reading_id")],
            0.3,
            Scaling(1.5, 90.0),
        ),
    ]
    registry = FolderRegistry(spark, f"{tmp_path}/registry")
    for version, model in enumerate(models, start=1):
        run = registry.save_run(model, {"size": 1}, {"f1": 0.5})
        assert registry.promote(registry.register("waves", run)).number == version
        assert registry.record_of(run.run_id)["metrics"] == {"f1": 0.5}
        copied_dir = shutil.copytree(
            tmp_path / "registry", tmp_path / f"moved{version}"
        )
        copied_registry = open_registry(spark, str(copied_dir))
        assert str(copied_dir) in copied_registry.find("waves").run.folder
        for loaded in (registry.load_run(run.run_id), copied_registry.load("waves")):
            assert (loaded.signature, loaded.threshold) == (
                model.signature,
                model.threshold,
            )
            assert loaded.transform(df).collect() == model.transform(df).collect()
