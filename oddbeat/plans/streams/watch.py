"""Job that monitors a landing directory."""

from threading import Event

from pyspark.sql import DataFrame, SparkSession

from oddbeat.models.registry import StageRef
from oddbeat.plans.inputs import PRODUCTION_FOREST, load_model
from oddbeat.sources import small
from oddbeat.sources.tables import read_table
from oddbeat.sources.workspace import resolve_work_dir
from oddbeat.streaming.landing import LandingMonitor
from oddbeat.streaming.lifecycle import StreamGroup
from oddbeat.streaming.replay import Replay

_STATUS_SCHEMA = (
    "delivery_no INT, total_records BIGINT, count_anomalies BIGINT, normal_records BIGINT, "
    "unscored_records BIGINT, table_records BIGINT"
)


def watch_landing_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    until: Event | None = None,
    **options,
) -> DataFrame:
    """Monitor a directory of incoming JSON files and report record counts after catching up.

    Watches ``landing_dir`` until the ``until`` event is set or, without one, until the stream has
    caught up. If ``landing_dir`` is omitted, the archived files are replayed in three deliveries:
    one file before startup, a second file, then the rest. ``options`` are passed to
    :class:`LandingMonitor`.
    """
    work_dir = resolve_work_dir(spark, work_dir, "monitor")
    detector = load_model(spark, data_dir, model)
    remaining_deliveries = () if landing_dir else (1, 2)
    if remaining_deliveries:
        archive = read_table(spark, data_dir, "landing_lines")
        replay = Replay(archive, work_dir, "least(place, 2)", as_text=True)
        replay.land(0)
        landing_dir = replay.landing

    with StreamGroup(spark) as streams:
        monitor = LandingMonitor(
            streams, landing_dir, f"{work_dir}/results", detector, **options
        )

        def catch_up_and_count() -> tuple[int, ...]:
            streams.catch_up()
            return *monitor.totals().first(), monitor.table.snapshot().count()

        if until:
            streams.run_until(until)
        status_rows = [(1, *catch_up_and_count())]
        for delivery in remaining_deliveries:
            replay.land(delivery)
            status_rows.append((delivery + 1, *catch_up_and_count()))
    return small.create_dataframe(spark, status_rows, _STATUS_SCHEMA)
