"""Jobs that evaluate a model's predictions against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.models.registry import StageRef
from oddbeat.operators.evaluation import (
    OUTLIER_METRICS,
    classification_report,
    compute_detection_metrics,
    with_outcome,
)
from oddbeat.plans.inputs import (
    PRODUCTION_FOREST,
    STAGING_FOREST,
    score_labelled_readings,
)
from oddbeat.readings import FEATURES


def prediction_review(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_FOREST
) -> DataFrame:
    """Return each prediction with its label and confusion-matrix outcome for review."""
    outcomes_df = with_outcome(score_labelled_readings(spark, data_dir, model))
    return outcomes_df.select(
        "reading_id", *FEATURES, "anomaly", "score", "prediction", "outcome"
    )


def detection_quality_report(
    spark: SparkSession, data_dir: str, *, model: StageRef = STAGING_FOREST
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and averages."""
    return classification_report(score_labelled_readings(spark, data_dir, model))


def detection_quality_by_device(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_FOREST
) -> DataFrame:
    """Compute detection metrics per device to locate false negatives and false positives."""
    metrics_df = compute_detection_metrics(
        score_labelled_readings(spark, data_dir, model), ["device_id"]
    )
    return metrics_df.select(
        "device_id", "records", "skipped", "tp", "fp", "fn", "tn", *OUTLIER_METRICS
    )
