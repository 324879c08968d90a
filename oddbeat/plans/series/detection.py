"""Jobs that apply a saved window autoencoder to sensor time series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import number
from oddbeat.models.autoencoder import AutoencoderModel
from oddbeat.models.registry import StageRef, TableRegistry
from oddbeat.operators import series
from oddbeat.operators.frames import aggregate
from oddbeat.operators.statistics import histogram_from_stats, compute_summary_stats
from oddbeat.plans.inputs import (
    PRODUCTION_AUTOENCODER,
    WINDOW_AUTOENCODER,
    load_model,
    series_points,
)
from oddbeat.sources.workspace import materialize


def window_reconstruction_loss(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_AUTOENCODER
) -> DataFrame:
    """Reconstruct every window and flag those whose loss exceeds the stored threshold."""
    autoencoder = load_model(spark, data_dir, model)
    windows = series.build_sliding_windows(
        series_points(spark, data_dir), width=len(autoencoder.inputs)
    )
    scored = autoencoder.flag(autoencoder.reconstruct(windows))
    return scored.select("series_id", "pos", "reconstruction", "loss", "is_anomaly")


def reconstruct_latest_window(
    spark: SparkSession, data_dir: str, *, run_id: str | None = None
) -> DataFrame:
    """Reconstruct the latest window of each series with the autoencoder from ``run_id``.

    Defaults to the run of the latest model version.
    """
    registry = TableRegistry(spark, data_dir)
    autoencoder = registry.load_run(
        run_id or registry.find(WINDOW_AUTOENCODER).run.run_id
    )
    width = len(autoencoder.inputs)
    latest_windows = series.get_latest_windows(series_points(spark, data_dir), width)
    return autoencoder.flag(autoencoder.reconstruct(latest_windows)).selectExpr(
        "series_id",
        "pos",
        f"{series.window_array_sql(width)} AS window_values",
        "reconstruction",
        "loss",
        "is_anomaly",
    )


def loss_threshold(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_AUTOENCODER
) -> DataFrame:
    """Compute a new threshold as the mean window loss plus two sample standard deviations."""
    losses = _compute_point_losses(
        series_points(spark, data_dir), load_model(spark, data_dir, model)
    )
    stats = compute_summary_stats(losses, "loss")
    return aggregate(
        losses,
        [],
        window_count="count(loss)",
        losses_mean=number(stats.mean),
        losses_std=number(stats.deviation),
        threshold=number(stats.threshold()),
        flagged_windows=f"count_if(loss > {number(stats.threshold())})",
    )


def loss_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_AUTOENCODER,
    bins: int = 50,
) -> DataFrame:
    """Return a histogram of window losses with equal-width bins."""
    losses = _compute_point_losses(
        series_points(spark, data_dir), load_model(spark, data_dir, model)
    )
    counts = histogram_from_stats(
        losses, "loss", compute_summary_stats(losses, "loss"), bins
    )
    return counts.withColumnRenamed("records", "window_count")


def mark_series_anomalies(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_AUTOENCODER
) -> DataFrame:
    """Return all points, flagging those that start a window with an unusually high loss."""
    autoencoder = load_model(spark, data_dir, model)
    passthrough_columns = ("series_id", "pos", "measured_at", "value")
    losses = _compute_point_losses(
        series_points(spark, data_dir), autoencoder, *passthrough_columns
    )
    return _flag_with_fitted_threshold(losses, autoencoder)


def series_anomaly_ranges(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_AUTOENCODER
) -> DataFrame:
    """Merge overlapping flagged windows into incidents, so that one spike raises one alert."""
    autoencoder = load_model(spark, data_dir, model)
    width = len(autoencoder.inputs)
    windows = series.build_sliding_windows(series_points(spark, data_dir), width=width)
    flagged = autoencoder.flag(autoencoder.with_score(windows, "loss")).filter(
        "is_anomaly"
    )
    return series.merge_overlapping_windows(flagged, width)


def spike_detection_check(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_AUTOENCODER,
    spikes: Mapping[int, float] = series.SPIKES,
) -> DataFrame:
    """Inject known spikes into every series and report which ones the autoencoder detects."""
    autoencoder = load_model(spark, data_dir, model)
    points = series_points(spark, data_dir)
    losses = _compute_point_losses(
        points, autoencoder, "series_id", "pos", spikes=spikes
    )
    flagged = _flag_with_fitted_threshold(losses, autoencoder)
    return series.spike_coverage(flagged, spikes, len(autoencoder.inputs))


def _compute_point_losses(
    points: DataFrame,
    autoencoder: AutoencoderModel,
    *passthrough_columns: str,
    spikes: Mapping[int, float] | None = None,
) -> DataFrame:
    """Compute the ``loss`` of the window starting at each point.

    The result is materialized because callers scan it twice.
    """
    width = len(autoencoder.inputs)
    windows = series.with_sliding_windows(points, width)
    if spikes:
        windows = series.with_spiked_values(windows, spikes, width)
    scored = autoencoder.with_score(windows)
    return materialize(
        scored.selectExpr(*passthrough_columns, "if(is_window, score, NULL) AS loss")
    )


def _flag_with_fitted_threshold(
    losses: DataFrame, autoencoder: AutoencoderModel
) -> DataFrame:
    return autoencoder.with_threshold(
        compute_summary_stats(losses, "loss").threshold()
    ).flag(losses)
