"""Streaming jobs for bus messages and series points. Each reads directly from its source table."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.models.registry import StageRef
from oddbeat.operators.reports import DEVICE_HOUR
from oddbeat.plans.inputs import PRODUCTION_AUTOENCODER, PRODUCTION_FOREST, load_model
from oddbeat.readings import SIGNALS
from oddbeat.sources.commits import UpsertTable
from oddbeat.sources.tables import read_table, stream_table
from oddbeat.sources.workspace import resolve_work_dir
from oddbeat.streaming import bus
from oddbeat.streaming.alerts import WindowAlerts
from oddbeat.streaming.lifecycle import LARGE_STATE_CONF, run_until_caught_up
from oddbeat.streaming.sinks import ResultTable, build_commit_writer


def stream_bus_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
) -> DataFrame:
    """Score and store readings from the message bus, deduplicating redelivered messages."""
    messages = stream_table(spark, data_dir, "bus_messages")
    scored = bus.score_messages(messages, load_model(spark, data_dir, model)).select(
        *bus.ENVELOPE_COLUMNS,
        "is_corrupt",
        "timestamp",
        "device_id",
        *SIGNALS,
        "prediction",
    )
    table = ResultTable(spark, f"{resolve_work_dir(spark, work_dir, 'stream')}/results")
    # Deduplicate after scoring: scoring a few duplicates is cheaper than shuffling every payload.
    run_until_caught_up(
        spark, table.appending(bus.deduplicate_messages(scored)), LARGE_STATE_CONF
    )
    return table.snapshot()


def stream_hourly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    more_than: int = 2,
) -> DataFrame:
    """Upsert the hourly anomaly report as readings arrive on the message bus."""
    report_dir = f"{resolve_work_dir(spark, work_dir, 'stream')}/report"
    messages = stream_table(spark, data_dir, "bus_messages")
    scored = bus.score_messages(messages, load_model(spark, data_dir, model))
    updates = bus.stream_hourly_anomalies(scored, more_than)
    report = UpsertTable(spark, report_dir, updates.schema.toDDL(), DEVICE_HOUR)
    run_until_caught_up(
        spark, build_commit_writer(updates, report, "update"), LARGE_STATE_CONF
    )
    return report.read()


def stream_window_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_AUTOENCODER,
) -> DataFrame:
    """Score streaming sensor series and emit an alert per window with high reconstruction loss.

    Source files may arrive in any order. Series affected by out-of-order data are rescored.
    """
    output_dir = resolve_work_dir(spark, work_dir, "stream")
    alerts = WindowAlerts(spark, output_dir, load_model(spark, data_dir, model))
    run_until_caught_up(
        spark, alerts.watching(stream_table(spark, data_dir, "series_points"))
    )
    alerts.repair(read_table(spark, data_dir, "series_points"))
    return alerts.read()
