"""Jobs that summarise readings for dashboards and triage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from oddbeat.models.registry import StageRef
from oddbeat.operators import reports
from oddbeat.operators.features import HAS_COMPLETE_FEATURES
from oddbeat.plans.inputs import PRODUCTION_FOREST, score_landed_records
from oddbeat.sources.tables import read_rebalanced

SIGNAL_QUANTILES = {"p005": 0.005, "p500": 0.5, "p995": 0.995}


def device_hourly_series(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_FOREST,
    more_than: int = 2
) -> DataFrame:
    """Convert the hourly anomaly report to one ordered time series per device for plotting."""
    hourly_counts = reports.hourly_anomalies(
        score_landed_records(spark, data_dir, model), more_than
    )
    return reports.hourly_series_by_device(hourly_counts)


def signal_profile_by_prediction(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_FOREST
) -> DataFrame:
    """Summarise each signal by hour and prediction to show how flagged readings differ."""
    return reports.hourly_signal_stats(
        score_landed_records(spark, data_dir, model).filter(HAS_COMPLETE_FEATURES)
    )


def top_anomalies_per_device(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_FOREST,
    per_device: int = 5
) -> DataFrame:
    """List each device's most anomalous readings for triage."""
    return reports.top_anomalies(
        score_landed_records(spark, data_dir, model), per_device
    )


def daily_anomaly_reach_approx(
    spark: SparkSession, data_dir: str, *, model: StageRef = PRODUCTION_FOREST
) -> DataFrame:
    """Return daily totals with approximate distinct counts of active and affected devices."""
    return reports.daily_device_summary(score_landed_records(spark, data_dir, model))


def device_signal_ranges_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    fractions: Mapping[str, float] = SIGNAL_QUANTILES
) -> DataFrame:
    """Compute approximate signal quantiles per device as a baseline for flagged values."""
    return reports.approx_signal_quantiles(
        read_rebalanced(spark, data_dir, "labelled_readings"), fractions
    )
