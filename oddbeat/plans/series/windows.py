"""Jobs that prepare sensor time series for a sliding-window model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from oddbeat.operators import series
from oddbeat.plans.inputs import series_points


def sliding_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = series.WINDOW_WIDTH,
    include_last: bool = False,
) -> DataFrame:
    """Split each series into overlapping windows to use as autoencoder input."""
    windows = series.build_sliding_windows(
        series_points(spark, data_dir), width=width, include_last=include_last
    )
    return windows.selectExpr(
        "series_id",
        "pos",
        "measured_at AS start_time",
        "end_time",
        f"{series.window_array_sql(width)} AS window_values",
    )


def inject_series_spikes(
    spark: SparkSession, data_dir: str, *, spikes: Mapping[int, float] = series.SPIKES
) -> DataFrame:
    """Inject spikes at known positions in each series as test cases for a detector."""
    spiked_points = series.with_spikes(
        series.with_positions(series_points(spark, data_dir)), spikes
    )
    return spiked_points.select("series_id", "pos", "measured_at", "spike", "value")
