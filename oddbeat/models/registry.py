"""Model registry with lookup by run ID or by model name and stage.

A *run* is an immutable saved model with its training metadata. A *version* registers a run under a
model name with a version number and a stage. Callers of ``load`` do not need to know the model's
flavor or storage location. A function model is saved as an import path that is imported on load,
so only load models from registries you trust.
"""

import json
import pkgutil
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from oddbeat.errors import ModelNotFoundError, SettingError
from oddbeat.models.autoencoder import AutoencoderModel
from oddbeat.models.detector import (
    OUTPUTS,
    Detector,
    FunctionDetector,
    SignatureField,
    ScoreFunction,
)
from oddbeat.models.forest import ForestModel
from oddbeat.models.network import Network
from oddbeat.models.trees import NODE_SCHEMA
from oddbeat.operators.statistics import Scaling
from oddbeat.session import run_concurrently
from oddbeat.sources import files, small

STAGES = NO_STAGE, STAGING, PRODUCTION, ARCHIVED = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

_VERSION_SCHEMA = (
    "model_id BIGINT, model_name STRING, model_version INT, stage STRING, run_id STRING, "
    "flavor STRING, threshold DOUBLE, signature ARRAY<STRUCT<name: STRING, dtype: STRING>>"
)
_LAYER_SCHEMA = (
    "model_id BIGINT, layer_no INT, weights ARRAY<ARRAY<DOUBLE>>, bias ARRAY<DOUBLE>"
)
_MAX_VERSIONS = 100_000
_MAX_LAYERS = 100


class StageRef(NamedTuple):
    """A reference to a model by name and stage rather than by version number."""

    name: str
    stage: str = PRODUCTION


@dataclass(frozen=True)
class Run:
    """A saved model. Its trees or layers are stored under ``folder``, keyed by ``model_id``.

    ``signature`` and ``outputs`` describe its input and output schemas.
    """

    run_id: str
    flavor: str
    signature: tuple[SignatureField, ...]
    threshold: float | None
    folder: str
    model_id: int = 0
    options: Mapping[str, object] = field(default_factory=dict)
    outputs: tuple[SignatureField, ...] = OUTPUTS

    def needs_only(self, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` contains all of the model's inputs."""
        return all(input_field.name in columns for input_field in self.signature)


@dataclass(frozen=True)
class Version:
    """A registered model version and the run it points to."""

    name: str
    number: int
    stage: str
    run: Run

    def is_in(self, stage: str) -> bool:
        """Return whether this version is in ``stage`` (case-insensitive)."""
        return self.stage.lower() == stage.lower()


class Registry(ABC):
    """Base class for looking up and loading registered models."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._loaded: dict[str, Detector] = {}

    @abstractmethod
    def versions(self) -> list[Version]:
        """Return the current state of all model versions."""

    def find(self, name: str, stage: str | None = None) -> Version:
        """Return the latest version of ``name``, optionally filtered by ``stage``."""
        model_versions = [
            version for version in self.versions() if version.name == name
        ]
        matching = [
            version
            for version in model_versions
            if stage is None or version.is_in(stage)
        ]
        if not matching:
            stage_by_version = {
                version.number: version.stage for version in model_versions
            }
            raise ModelNotFoundError(
                f"no version of {name!r} in {stage or 'any stage'}; "
                f"its versions in {self.folder} are {stage_by_version or 'none'}"
            )
        return max(matching, key=lambda version: version.number)

    def in_stage(self, stage: str) -> list[Version]:
        """Return the latest version in ``stage`` for each model that has one."""
        stage_versions = [
            version for version in self.versions() if version.is_in(stage)
        ]
        sorted_versions = sorted(stage_versions, key=lambda version: version.number)
        return list({version.name: version for version in sorted_versions}.values())

    def find_run(self, run_id: str) -> Run:
        """Look up a run by ID."""
        for version in self.versions():
            if version.run.run_id == run_id:
                return version.run
        raise ModelNotFoundError(f"no run {run_id!r} in {self.folder}")

    def load(self, name: str, stage: str = PRODUCTION) -> Detector:
        """Load the latest version of ``name`` currently in ``stage``."""
        return self.model_of(self.find(name, stage).run)

    def load_run(self, run_id: str) -> Detector:
        """Load the model saved under ``run_id``."""
        return self.model_of(self.find_run(run_id))

    def model_of(self, run: Run) -> Detector:
        """Load a run's model. Runs are immutable, so models are cached per registry instance."""
        if run.run_id not in self._loaded:
            self._loaded[run.run_id] = _read_model(self.spark, run)
        return self._loaded[run.run_id]

    def copy_to(self, folder: str) -> "FolderRegistry":
        """Shallow-clone the registry: versions change independently, but runs are shared."""
        clone = FolderRegistry(self.spark, folder)
        clone.start_with(self.versions())
        return clone


class TableRegistry(Registry):
    """A read-only registry backed by the model_versions, forest_nodes and dense_layers tables."""

    def versions(self) -> list[Version]:
        df = _read_model_table(
            self.spark, self.folder, "model_versions", _VERSION_SCHEMA
        )
        return [
            Version(
                row["model_name"], row["model_version"], row["stage"], self._run_of(row)
            )
            for row in small.collect_bounded(
                df, _MAX_VERSIONS, "model versions"
            ).to_pylist()
        ]

    def _run_of(self, row: Mapping) -> Run:
        signature = tuple(SignatureField(**entry) for entry in row["signature"])
        return Run(
            row["run_id"],
            row["flavor"],
            signature,
            row["threshold"],
            self.folder,
            row["model_id"],
        )


class FolderRegistry(Registry):
    """A writable, file-based registry.

    Each run is stored in ``runs/<run id>``. Every change writes a numbered snapshot of all versions
    to ``versions``, so history is preserved and readers always see a complete snapshot.
    """

    def versions(self) -> list[Version]:
        return self._latest_list()[1]

    def find_run(self, run_id: str) -> Run:
        if files.exists(self.spark, f"{self._run_folder(run_id)}/run.json"):
            return self._run_from(self.record_of(run_id)["run"])
        return super().find_run(run_id)

    def record_of(self, run_id: str) -> dict:
        """Read a run's metadata, including its ``params`` and ``metrics``."""
        return json.loads(
            files.read_text(self.spark, f"{self._run_folder(run_id)}/run.json")
        )

    def save_run(
        self,
        model: Detector,
        params: Mapping[str, object] | None = None,
        metrics: Mapping[str, object] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> Run:
        """Save a model under a new run ID, along with any report ``tables`` as Parquet."""
        run_id = uuid.uuid4().hex
        folder = self._run_folder(run_id)
        flavor, options, model_tables = _serialize_model(self.spark, model)
        writes = (
            partial(df.write.parquet, f"{folder}/{name}.parquet")
            for name, df in {**model_tables, **(tables or {})}.items()
        )
        run_concurrently(self.spark, *writes)
        run = Run(
            run_id, flavor, model.signature, model.threshold, folder, options=options
        )
        metadata = {
            "run": self._run_as_dict(run),
            "params": params or {},
            "metrics": metrics or {},
        }
        # Write run.json last as a commit marker, so a partially written run is never visible.
        files.write_text(self.spark, folder, "run.json", json.dumps(metadata, indent=2))
        return run

    def register(self, name: str, run: Run) -> Version:
        """Register a run as the next version of ``name``, with no stage assigned."""
        snapshot_id, versions = self._latest_list()
        next_number = max((v.number for v in versions if v.name == name), default=0) + 1
        version = Version(name, next_number, NO_STAGE, run)
        self._write_list(snapshot_id + 1, [*versions, version])
        return version

    def move(
        self, version: Version, stage: str, archive_others: bool = False
    ) -> Version:
        """Move a version to ``stage``, optionally archiving the model's other versions in it."""
        if stage.capitalize() not in STAGES:
            raise SettingError(f"{stage!r} is not one of the stages {STAGES}")
        moved_version = replace(version, stage=stage.capitalize())

        def apply_transition(other: Version) -> Version:
            if (other.name, other.number) == (version.name, version.number):
                return moved_version
            should_archive = (
                archive_others and other.name == version.name and other.is_in(stage)
            )
            return replace(other, stage=ARCHIVED) if should_archive else other

        snapshot_id, versions = self._latest_list()
        updated_versions = [apply_transition(other) for other in versions]
        if moved_version not in updated_versions:
            raise ModelNotFoundError(f"no version {version.number} of {version.name!r}")
        self._write_list(snapshot_id + 1, updated_versions)
        return moved_version

    def promote(self, version: Version) -> Version:
        """Promote a version to Production and archive the model's other Production versions."""
        return self.move(version, PRODUCTION, archive_others=True)

    def start_with(self, versions: Sequence[Version]) -> None:
        """Initialize a new registry with ``versions``. No-op if a snapshot already exists."""
        if self._latest_list()[0] == 0:
            self._write_list(1, versions)

    def _run_folder(self, run_id: str) -> str:
        return f"{self.folder}/runs/{run_id}"

    def _run_as_dict(self, run: Run) -> dict:
        """Serialize a run. Omit the folder of runs stored here to keep the registry relocatable."""
        is_internal = run.folder == self._run_folder(run.run_id)
        return asdict(run) | {"folder": None if is_internal else run.folder}

    def _run_from(self, payload: dict) -> Run:
        folder = payload["folder"] or self._run_folder(payload["run_id"])
        signature = tuple(SignatureField(*entry) for entry in payload["signature"])
        outputs = tuple(
            SignatureField(*entry) for entry in payload.get("outputs", OUTPUTS)
        )
        return Run(
            **payload | {"folder": folder, "signature": signature, "outputs": outputs}
        )

    def _latest_list(self) -> tuple[int, list[Version]]:
        filenames = files.list_visible_names(self.spark, f"{self.folder}/versions")
        if not filenames:
            return 0, []
        entries = json.loads(
            files.read_text(self.spark, f"{self.folder}/versions/{filenames[-1]}")
        )
        versions = [
            Version(**{**entry, "run": self._run_from(entry["run"])})
            for entry in entries
        ]
        return int(filenames[-1].removesuffix(".json")), versions

    def _write_list(self, snapshot_id: int, versions: Sequence[Version]) -> None:
        """Write a snapshot. Fails if a concurrent writer has already committed ``snapshot_id``."""
        entries = [asdict(v) | {"run": self._run_as_dict(v.run)} for v in versions]
        text = json.dumps(entries, indent=2)
        files.write_text(
            self.spark, f"{self.folder}/versions", f"{snapshot_id:08}.json", text
        )


def open_registry(spark: SparkSession, folder: str) -> Registry:
    """Open the registry in ``folder``, detecting its storage format."""
    is_table_backed = files.exists(spark, f"{folder}/model_versions.parquet")
    return (
        TableRegistry(spark, folder)
        if is_table_backed
        else FolderRegistry(spark, folder)
    )


def _serialize_model(
    spark: SparkSession, model: Detector
) -> tuple[str, dict, dict[str, DataFrame]]:
    if isinstance(model, ForestModel):
        nodes_df = model.nodes.select(lit(0).cast("bigint").alias("model_id"), "*")
        return "forest", {}, {"forest_nodes": nodes_df}
    if isinstance(model, AutoencoderModel):
        layers = [
            (0, layer_no, weights.tolist(), bias.tolist())
            for layer_no, (weights, bias) in enumerate(model.network.layers())
        ]
        options = {
            "linear_output": model.network.linear_output,
            "scaling": model.scaling,
        }
        return (
            "autoencoder",
            options,
            {"dense_layers": small.create_dataframe(spark, layers, _LAYER_SCHEMA)},
        )
    if isinstance(model, FunctionDetector):
        return "function", {"function": _importable_name(model.function)}, {}
    raise TypeError(f"cannot save a {type(model).__name__}")


def _importable_name(function: ScoreFunction) -> str:
    module = function.__module__
    name = getattr(function, "__qualname__", "<unnamed>")
    if (
        module == "__main__"
        or "<" in name
        or _import_function(f"{module}:{name}") != function
    ):
        raise SettingError(
            f"cannot save {function!r}: define it at the top level of a module"
        )
    return f"{module}:{name}"


def _import_function(name: str) -> ScoreFunction:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ModelNotFoundError(
            f"cannot import the model function {name}: {error}"
        ) from error


def _read_model(spark: SparkSession, run: Run) -> Detector:
    model_filter = f"model_id = {run.model_id}"
    if run.flavor == "forest":
        nodes_df = _read_model_table(
            spark, run.folder, "forest_nodes", f"model_id BIGINT, {NODE_SCHEMA}"
        )
        return ForestModel(nodes_df.filter(model_filter), run.signature, run.threshold)
    if run.flavor == "autoencoder":
        layers_df = _read_model_table(
            spark, run.folder, "dense_layers", _LAYER_SCHEMA
        ).filter(model_filter)
        rows = (
            small.collect_bounded(layers_df, _MAX_LAYERS, "layers")
            .sort_by("layer_no")
            .to_pylist()
        )
        if not rows:
            raise ModelNotFoundError(
                f"run {run.run_id!r} has no layers in {run.folder}"
            )
        layers = [(row["weights"], row["bias"]) for row in rows]
        network = Network.of_layers(layers, run.options.get("linear_output", False))
        scaling = (
            Scaling(*run.options["scaling"]) if run.options.get("scaling") else None
        )
        return AutoencoderModel(network, run.signature, run.threshold, scaling)
    if run.flavor == "function":
        inputs = [input_field.name for input_field in run.signature]
        return FunctionDetector(
            inputs, run.threshold, _import_function(run.options["function"])
        )
    raise ModelNotFoundError(
        f"run {run.run_id!r} has the unknown flavor {run.flavor!r}"
    )


def _read_model_table(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table_name}.parquet")
