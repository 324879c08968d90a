"""Batch scoring jobs that process an entire directory or table."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddbeat.errors import SettingError
from oddbeat.functions.sql_text import identifier, literal, inline_rows
from oddbeat.functions.times import utc_date
from oddbeat.models.detector import Detector, FunctionDetector
from oddbeat.models.forest import ForestModel
from oddbeat.models.registry import (
    PRODUCTION,
    STAGING,
    Registry,
    StageRef,
    TableRegistry,
    open_registry,
)
from oddbeat.operators.evaluation import with_outcome
from oddbeat.operators.features import select_signals, with_features
from oddbeat.operators.frames import with_expressions
from oddbeat.operators.records import IS_NON_BLANK
from oddbeat.operators.scoring import score_lines
from oddbeat.plans.inputs import (
    PRODUCTION_FOREST,
    READING_FOREST,
    load_labelled_features,
    read_landed_lines,
    load_model,
    restore_landed_files,
)
from oddbeat.readings import FEATURES, IS_FLAGGED, SIGNALS
from oddbeat.sources import files, json_lines, small
from oddbeat.sources.commits import publish_table
from oddbeat.sources.tables import read_rebalanced
from oddbeat.sources.workspace import resolve_work_dir

_PREDICTION_COLUMNS = (
    "previous_version",
    "previous_prediction",
    "model_version",
    "prediction",
)
_ANY_FLAVOR_SCHEMA = "model_name STRING, reading_id BIGINT, model_version INT, score DOUBLE, prediction DOUBLE"


def score_landed_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
) -> DataFrame:
    """Score a directory of JSON Lines files with a model resolved by name and stage.

    If ``landing_dir`` is not set, the archived lines are first restored as gzip files.
    """
    detector = load_model(spark, data_dir, model)
    input_dir = landing_dir or restore_landed_files(
        spark, data_dir, resolve_work_dir(spark, work_dir, "scoring")
    )
    scored = score_lines(json_lines.read_lines(spark, input_dir), detector)
    return scored.select("source_file", *FEATURES, "prediction")


def explain_flagged_readings(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_FOREST
) -> DataFrame:
    """Return the isolation forest's per-feature contributions for each flagged reading.

    ``is_main`` marks the feature with the largest contribution in bits, rounded to nine decimal
    places. Ties go to the first feature.
    """
    forest = load_model(spark, data_dir, model)
    if not isinstance(forest, ForestModel):
        raise SettingError(f"only a forest can be explained, and {model} is none")
    flagged = score_lines(read_landed_lines(spark, data_dir), forest).filter(IS_FLAGGED)
    rounded_expr = "transform(credits, bits -> round(bits, 9))"
    top_feature_expr = (
        f"array_position({rounded_expr}, array_max({rounded_expr})) - 1 AS main"
    )
    feature_rows_expr = inline_rows(
        {
            "input_no": literal(index),
            "input_name": literal(name),
            "input_value": f"double({identifier(name)})",
            "score": "score",
            "isolation_bits": f"credits[{index}]",
            "is_main": f"main = {index}",
        }
        for index, name in enumerate(forest.inputs)
    )
    return (
        forest.with_credits(flagged)
        .selectExpr("*", top_feature_expr)
        .selectExpr("line_id", feature_rows_expr)
    )


def score_with_any_flavor(
    spark: SparkSession,
    data_dir: str,
    *,
    stage: str = PRODUCTION,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the labelled readings with every compatible model in a stage, regardless of flavor.

    Models are loaded from ``registry_dir``, which defaults to ``data_dir``.
    """
    registry = open_registry(spark, registry_dir or data_dir)
    versions = [
        version
        for version in registry.in_stage(stage)
        if version.run.needs_only(FEATURES)
    ]
    if not versions:
        return small.create_dataframe(spark, [], _ANY_FLAVOR_SCHEMA)
    readings = load_labelled_features(spark, data_dir)
    for index, version in enumerate(versions):
        model = registry.model_of(version.run)
        readings = model.predict(readings, f"score_{index}", f"prediction_{index}")
    model_rows_expr = inline_rows(
        {
            "model_name": literal(version.name),
            "reading_id": "reading_id",
            "model_version": literal(version.number),
            "score": f"score_{index}",
            "prediction": f"prediction_{index}",
        }
        for index, version in enumerate(versions)
    )
    return readings.selectExpr(model_rows_expr)


def effort_mismatch(rows: np.ndarray) -> np.ndarray:
    """Return a heuristic score for the deviation from 100 calories per mile, from 0 (none) to 1."""
    calories, expected = rows[:, 0] / 100, rows[:, 1]
    scale = np.abs(calories) + np.abs(expected)
    return np.divide(
        np.abs(calories - expected), scale, out=np.zeros(len(rows)), where=scale > 0
    )


EFFORT_RULE = FunctionDetector(["signal_1", "signal_2"], 0.4, effort_mismatch)


def custom_model_scoring(
    spark: SparkSession, data_dir: str, *, detector: Detector = EFFORT_RULE
) -> DataFrame:
    """Score the labelled readings with an unregistered model, such as a plain function.

    The default is a heuristic baseline that a trained model should outperform.
    """
    evaluated = with_outcome(
        detector.transform(load_labelled_features(spark, data_dir))
    )
    return evaluated.select("reading_id", "anomaly", "score", "prediction", "outcome")


def backfill_raw_history(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
) -> DataFrame:
    """Score all archived raw readings and write them to a table partitioned by event date.

    The output table is ``scored_history`` in ``work_dir``. A rerun overwrites it.
    """
    readings = with_features(
        select_signals(read_rebalanced(spark, data_dir, "raw_readings"))
    )
    scored = load_model(spark, data_dir, model).transform(readings)
    output = scored.selectExpr(
        "reading_id",
        f"{utc_date('timestamp')} AS event_date",
        "timestamp",
        "device_id",
        *SIGNALS,
        "prediction",
    )
    # Rebalance to write few files per date while splitting skewed dates across tasks.
    path = f"{resolve_work_dir(spark, work_dir, 'backfill')}/scored_history"
    return publish_table(output.hint("rebalance", "event_date"), path, ["event_date"])


def promote_and_rescore_table(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model_name: str = READING_FOREST,
) -> DataFrame:
    """Promote the Staging version and rescore the result table with it.

    Records missing from the table are first scored with the previous Production version and
    added. The job is idempotent when there are no new records.
    """
    work_dir = resolve_work_dir(spark, work_dir, "promotion")
    source_registry = TableRegistry(spark, data_dir)
    path = f"{work_dir}/versioned_results"
    registry = source_registry.copy_to(f"{work_dir}/registry")
    previous_version = source_registry.find(model_name, PRODUCTION)
    lines = read_landed_lines(spark, data_dir)

    def score_with_previous_version(new_lines: DataFrame) -> DataFrame:
        return score_lines(
            new_lines, registry.model_of(previous_version.run)
        ).selectExpr(
            "line_id",
            "timestamp",
            "device_id",
            *FEATURES,
            f"{previous_version.number} AS previous_version",
            "prediction AS previous_prediction",
            f"{previous_version.number} AS model_version",
            "prediction",
        )

    if not files.exists(spark, path):
        publish_table(score_with_previous_version(lines), path)
    else:
        existing = spark.read.parquet(path)
        missing_lines = lines.filter(IS_NON_BLANK).join(
            existing, "line_id", "left_anti"
        )
        if not missing_lines.isEmpty():
            publish_table(
                existing.unionByName(score_with_previous_version(missing_lines)), path
            )
    registry.promote(source_registry.find(model_name, STAGING))
    rescore(path, registry, StageRef(model_name))
    return spark.read.parquet(path).select(
        "line_id", "timestamp", "device_id", *_PREDICTION_COLUMNS
    )


def rescore(path: str, registry: Registry, model: StageRef) -> None:
    """Rescore rows from other model versions, using their stored features to avoid a join."""
    version = registry.find(*model)
    existing = registry.spark.read.parquet(path)
    stale = existing.filter(f"model_version != {version.number}")
    if stale.isEmpty():
        return
    to_rescore = with_expressions(
        stale,
        {
            "previous_version": "model_version",
            "previous_prediction": "prediction",
            "model_version": literal(version.number),
        },
    )
    rescored = (
        registry.model_of(version.run).transform(to_rescore).select(*existing.columns)
    )
    publish_table(
        rescored.unionByName(existing.filter(f"model_version = {version.number}")), path
    )
