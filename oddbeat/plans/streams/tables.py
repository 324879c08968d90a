"""Jobs that score landing files into a result table or read from that table.

When ``landing_dir`` is given, a job streams the JSON files in that directory instead of the
archived landing lines table.
"""

import uuid
from collections.abc import Mapping
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import identifier, number
from oddbeat.models.detector import Detector
from oddbeat.models.registry import StageRef
from oddbeat.operators.arrivals import LANDING_ORDER, equal_split_rule
from oddbeat.operators.frames import aggregate, union_all
from oddbeat.operators.records import IS_NON_BLANK
from oddbeat.operators.recovery import recover_fields
from oddbeat.operators.reports import hourly_anomalies
from oddbeat.operators.scoring import score_lines
from oddbeat.plans.inputs import (
    PRODUCTION_FOREST,
    stream_landed_lines,
    read_landed_lines,
    load_model,
    score_landed_stream,
)
from oddbeat.readings import IS_FLAGGED, SIGNALS
from oddbeat.sources.commits import publish_table
from oddbeat.sources.workspace import materialize, get_shared_root, resolve_work_dir
from oddbeat.streaming.landing import build_scoring_writer
from oddbeat.streaming.lifecycle import StreamGroup, run_until_caught_up
from oddbeat.streaming.progress import TimedTable
from oddbeat.streaming.replay import Replay
from oddbeat.streaming.sinks import ResultTable

READING_COLUMNS = ("line_id", "timestamp", "device_id", *SIGNALS)
# Additional fields sent by newer devices, mapped to their data types.
NEW_COLUMNS = {"firmware": "string", "battery": "double"}

_FILE_COUNTS = {"records": "count(*)", "anomalies": f"count_if({IS_FLAGGED})"}


def stream_score_to_table(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
) -> DataFrame:
    """Score incoming files and append them to a table, keeping schema drift as rescued data."""
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    detector = load_model(spark, data_dir, model)
    results = _run_scoring_stream(
        work_dir, stream_landed_lines(spark, data_dir, landing_dir), detector
    )
    return results.select(
        *READING_COLUMNS, "anomaly", "_rescued_data", "epoch", "prediction"
    )


def recover_rescued_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    new_columns: Mapping[str, str] = NEW_COLUMNS,
) -> DataFrame:
    """Repair the result table from its rescued data: restore fields, add new columns and rescore.

    The result table is brought up to date first. The output is written to ``<work_dir>/repaired``.
    """
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    detector = load_model(spark, data_dir, model)
    results = _run_scoring_stream(
        work_dir, stream_landed_lines(spark, data_dir, landing_dir), detector
    )
    repaired = publish_table(
        repair_results(results, detector, new_columns), f"{work_dir}/repaired"
    )
    return repaired.selectExpr(
        "line_id",
        "device_id",
        *SIGNALS,
        *map(identifier, new_columns),
        "previous_prediction",
        "prediction",
        "coalesce(json_object_keys(_rescued_data), array()) AS still_rescued",
    )


def repair_results(
    results: DataFrame, detector: Detector, new_columns: Mapping[str, str]
) -> DataFrame:
    """Apply :func:`recover_fields` to stored results and rescore only the unscored rows."""
    if "previous_prediction" not in results.columns:
        results = results.selectExpr("*", "prediction AS previous_prediction")
    recovered = recover_fields(results, new_columns)
    rescored = detector.transform(recovered.filter("prediction IS NULL"))
    return recovered.filter("prediction IS NOT NULL").unionByName(rescored)


def _run_scoring_stream(
    work_dir: str, lines: DataFrame, detector: Detector
) -> DataFrame:
    table = ResultTable(lines.sparkSession, f"{work_dir}/results")
    run_until_caught_up(table.spark, build_scoring_writer(table, lines, detector))
    return table.snapshot()


def hourly_device_report(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    more_than: int = 2,
) -> DataFrame:
    """Bring the result table up to date and report anomalies by hour and device."""
    table = ResultTable(spark, f"{resolve_work_dir(spark, work_dir, 'stream')}/results")
    scored = score_landed_stream(spark, data_dir, model, landing_dir)
    run_until_caught_up(
        spark, table.appending(scored.select(*READING_COLUMNS, "prediction"))
    )
    return hourly_anomalies(table.snapshot(), more_than).orderBy("hour", "device_id")


def stream_outliers_to_named_table(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Stream only the flagged readings into a catalog table, for alerting and dashboards.

    The table is created if it does not exist. It must always use its original checkpoint, so
    ``table_name`` and ``work_dir`` are paired: if one is omitted, it is derived from the other.
    """
    if table_name and not work_dir:
        work_dir = f"{get_shared_root(spark)}/oddbeat/table-{table_name}"
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    table_name = (
        table_name or f"outlier_readings_{uuid.uuid5(uuid.NAMESPACE_URL, work_dir).hex}"
    )
    outliers = score_landed_stream(spark, data_dir, model, landing_dir).filter(
        IS_FLAGGED
    )
    writer = ResultTable(spark, f"{work_dir}/outliers").appending(
        outliers.select(*READING_COLUMNS, "score")
    )
    run_until_caught_up(spark, writer, table_name=table_name)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def stream_from_result_table(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
) -> DataFrame:
    """Run a downstream streaming query on the result table and return its full output.

    The query starts after half of the files are stored and reads both existing and new rows.
    """
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    replay = Replay(read_landed_lines(spark, data_dir), work_dir, equal_split_rule(2))
    results = ResultTable(spark, f"{work_dir}/results")
    downstream = ResultTable(spark, f"{work_dir}/downstream")
    scored = score_lines(replay.stream(), load_model(spark, data_dir, model))
    with StreamGroup(spark) as streams:
        replay.land(0)
        streams.start(results.appending(scored.select(*READING_COLUMNS, "prediction")))
        streams.catch_up()
        streams.start(downstream.appending(results.stream()))
        replay.land(1)
        streams.catch_up()
    return downstream.snapshot()


def snapshot_while_streaming(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    deliveries: int = 3,
) -> DataFrame:
    """Query the result table while the stream writes, and count each snapshot's rows per file.

    Each snapshot is read while the next delivery is being scored and is isolated from its writes.
    """
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    records = read_landed_lines(spark, data_dir).filter(IS_NON_BLANK)
    replay = Replay(records, work_dir, equal_split_rule(deliveries))
    table = ResultTable(spark, f"{work_dir}/results")
    snapshots = []
    # Bound each micro-batch by delivery, since a byte limit could split a file across batches.
    lines = replay.stream(maxBytesPerTrigger=2**62)
    scored = score_lines(lines, load_model(spark, data_dir, model))
    with StreamGroup(spark) as streams:
        replay.land(0)
        streams.start(
            table.appending(
                scored.select(*READING_COLUMNS, "source_file", "prediction")
            )
        )
        for snapshot_no in range(1, deliveries + 1):
            streams.catch_up()
            counts = aggregate(table.snapshot(), ["source_file"], **_FILE_COUNTS)
            replay.land(snapshot_no)
            snapshots.append(
                materialize(counts.selectExpr(f"{snapshot_no} AS snapshot_no", "*"))
            )
    return union_all(snapshots)


def stream_detection_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    goal_seconds: float = 10.0,
    until: Event | None = None,
) -> DataFrame:
    """Measure the latency in seconds from each file's arrival until its predictions are readable.

    The stream runs until the ``until`` event is set or, without one, until it has caught up.
    Returns one row per file with at least one record; see :meth:`TimedTable.latencies`.
    """
    scored = score_landed_stream(spark, data_dir, model, landing_dir)
    predictions = scored.select(*READING_COLUMNS, *LANDING_ORDER, "prediction")
    table = TimedTable(
        predictions, f"{resolve_work_dir(spark, work_dir, 'stream')}/timed_results"
    )
    with StreamGroup(spark) as streams:
        streams.start(table.appending())
        if until:
            streams.run_until(until)
        streams.catch_up()
    within_goal_expr = f"latency_seconds <= {number(goal_seconds)} AS within_goal"
    return table.latencies().selectExpr("*", within_goal_expr)
