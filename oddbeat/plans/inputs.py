"""Shared job inputs: the data directory's tables and the registered models."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.models.detector import Detector
from oddbeat.models.registry import PRODUCTION, STAGING, StageRef, TableRegistry
from oddbeat.operators.features import with_features
from oddbeat.operators.scoring import score_lines
from oddbeat.operators.series import filter_valid_points
from oddbeat.sources import files
from oddbeat.sources.json_lines import lines_writer, stream_lines
from oddbeat.sources.tables import read_rebalanced, read_table, stream_table

READING_FOREST = "reading_forest"
WINDOW_AUTOENCODER = "window_autoencoder"

PRODUCTION_FOREST = StageRef(READING_FOREST, PRODUCTION)
STAGING_FOREST = StageRef(READING_FOREST, STAGING)
PRODUCTION_AUTOENCODER = StageRef(WINDOW_AUTOENCODER, PRODUCTION)
STAGING_AUTOENCODER = StageRef(WINDOW_AUTOENCODER, STAGING)


def load_model(spark: SparkSession, data_dir: str, model: StageRef) -> Detector:
    """Load a model by name and stage from the data directory's registry."""
    return TableRegistry(spark, data_dir).load(*model)


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of the landed JSON files, one row per line."""
    return read_rebalanced(spark, data_dir, "landing_lines")


def restore_landed_files(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Recreate the original gzip files from the landed lines and return the output directory."""
    writer = lines_writer(read_table(spark, data_dir, "landing_lines"))
    return files.replace(spark, f"{work_dir}/restored_files", writer.save)


def score_landed_records(
    spark: SparkSession, data_dir: str, model: StageRef
) -> DataFrame:
    """Return every landed record with its fields, features, score and prediction."""
    return score_lines(
        read_landed_lines(spark, data_dir), load_model(spark, data_dir, model)
    )


def stream_landed_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    """Stream lines directly from ``landing_dir`` if given, otherwise from ``landing_lines``.

    Lines read from ``landing_dir`` have a null ``line_id``.
    """
    if landing_dir:
        return stream_lines(spark, landing_dir).selectExpr(
            "bigint(NULL) AS line_id", "*"
        )
    return stream_table(spark, data_dir, "landing_lines")


def score_landed_stream(
    spark: SparkSession, data_dir: str, model: StageRef, landing_dir: str | None = None
) -> DataFrame:
    """Score the stream from :func:`stream_landed_lines`, as in :func:`score_landed_records`."""
    lines_df = stream_landed_lines(spark, data_dir, landing_dir)
    return score_lines(lines_df, load_model(spark, data_dir, model))


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled readings and add their feature columns."""
    return with_features(read_rebalanced(spark, data_dir, "labelled_readings"))


def score_labelled_readings(
    spark: SparkSession, data_dir: str, model: StageRef
) -> DataFrame:
    """Return every labelled reading with its features, score and prediction."""
    return load_model(spark, data_dir, model).transform(
        load_labelled_features(spark, data_dir)
    )


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points of all sensor series."""
    return filter_valid_points(read_table(spark, data_dir, "series_points")).drop(
        "received_at"
    )
