"""Serve a custom model through the model registry."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddbeat.errors import TooFewRowsError
from oddbeat.functions.numbers import to_exact_decimal
from oddbeat.functions.sql_text import number
from oddbeat.models.detector import FunctionDetector
from oddbeat.models.registry import PRODUCTION, FolderRegistry, TableRegistry
from oddbeat.operators.quantiles import Distribution
from oddbeat.operators.scoring import score_lines
from oddbeat.plans.inputs import (
    READING_FOREST,
    stream_landed_lines,
    load_labelled_features,
)
from oddbeat.sources.workspace import materialize, resolve_work_dir
from oddbeat.streaming.lifecycle import run_until_caught_up
from oddbeat.streaming.sinks import ResultTable


def calories_per_mile(rows: np.ndarray) -> np.ndarray:
    """Divide the first feature by the second. Zero or missing distance gives a non-finite score."""
    with np.errstate(all="ignore"):
        return rows[:, 0] / rows[:, 1]


CALORIES_PER_MILE = FunctionDetector(["signal_1", "signal_2"], None, calories_per_mile)


def register_and_serve_own_model(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    detector: FunctionDetector = CALORIES_PER_MILE,
    model_name: str = READING_FOREST,
    contamination: float = 0.005,
    landing_dir: str | None = None,
) -> DataFrame:
    """Fit a function model's threshold, promote the model and score incoming readings with it.

    The scoring stream resolves the model by name and stage only. If the function and threshold
    are unchanged, a rerun resumes the stream without registering a new version. Each new version
    writes to its own result table.
    """
    work_dir = resolve_work_dir(spark, work_dir, "serving")
    scores = materialize(
        detector.with_score(load_labelled_features(spark, data_dir)).select("score")
    )
    [threshold] = Distribution(scores, "score").quantiles(
        [1 - to_exact_decimal(contamination)]
    )
    if threshold is None:
        raise TooFewRowsError("the model scores none of the labelled readings")
    detector = detector.with_threshold(threshold)

    registry = TableRegistry(spark, data_dir).copy_to(f"{work_dir}/registry")
    production_runs = [
        version.run
        for version in registry.in_stage(PRODUCTION)
        if version.name == model_name
    ]
    function_models = [
        registry.model_of(run) for run in production_runs if run.flavor == "function"
    ]
    if not any(map(detector.scores_like, function_models)):
        run = registry.save_run(detector, {"contamination": contamination})
        registry.promote(registry.register(model_name, run))

    lines = stream_landed_lines(spark, data_dir, landing_dir)
    return _run_scoring_stream(
        FolderRegistry(spark, registry.folder), model_name, lines, f"{work_dir}/results"
    )


def _run_scoring_stream(
    registry: FolderRegistry, model_name: str, lines: DataFrame, output_dir: str
) -> DataFrame:
    version = registry.find(model_name, PRODUCTION)
    model = registry.model_of(version.run)
    scored = score_lines(lines, model).selectExpr(
        "line_id",
        f"{version.number} AS model_version",
        f"{number(model.threshold)} AS threshold",
        "score",
        "prediction",
    )
    table = ResultTable(registry.spark, f"{output_dir}/{version.run.run_id}")
    run_until_caught_up(registry.spark, table.appending(scored))
    return table.snapshot()
