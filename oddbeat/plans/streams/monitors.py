"""Jobs that maintain running counts over a scored stream. Reruns resume from the last checkpoint.

When ``landing_dir`` is set, jobs stream JSON files from that directory instead of the
``landing_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import string
from oddbeat.models.registry import StageRef
from oddbeat.operators import reports
from oddbeat.operators.features import with_features
from oddbeat.operators.frames import aggregate, union_all
from oddbeat.plans.inputs import PRODUCTION_FOREST, load_model, score_landed_stream
from oddbeat.plans.streams.tables import READING_COLUMNS
from oddbeat.sources.json_lines import stream_lines
from oddbeat.sources.tables import stream_table
from oddbeat.sources.workspace import resolve_work_dir
from oddbeat.streaming.landing import SCORED_VIEW
from oddbeat.streaming.lifecycle import (
    SMALL_STATE_CONF,
    StreamGroup,
    run_until_caught_up,
)
from oddbeat.streaming.monitors import LiveCounts
from oddbeat.streaming.progress import ProgressLog
from oddbeat.streaming.sinks import ResultTable


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    view: str = SCORED_VIEW,
) -> DataFrame:
    """Maintain total and flagged record counts, exposing the stream as the temp view ``view``."""
    scored = score_landed_stream(spark, data_dir, model, landing_dir)
    scored.createOrReplaceTempView(view)
    return _sum_counts(_run_counts_to_completion(reports.totals(scored), work_dir))


def stream_class_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    view: str = SCORED_VIEW,
) -> DataFrame:
    """Maintain record counts per prediction, exposing the stream as the temp view ``view``."""
    scored = score_landed_stream(spark, data_dir, model, landing_dir)
    scored.createOrReplaceTempView(view)
    return _run_counts_to_completion(reports.class_counts(scored), work_dir)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
) -> DataFrame:
    """Score labelled readings as new files arrive and maintain a running confusion matrix."""
    readings = with_features(stream_table(spark, data_dir, "labelled_readings"))
    scored = load_model(spark, data_dir, model).transform(readings)
    return _run_counts_to_completion(reports.confusion_matrix(scored), work_dir)


def stream_fanout_consumers(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run the result sink, both count queries and a downstream copy concurrently, then stop them.

    Records are scored once, since the other three consumers stream from the result table. Returns
    the totals computed from each consumer's own output.
    """
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    results = ResultTable(spark, f"{work_dir}/results")
    downstream = ResultTable(spark, f"{work_dir}/downstream")
    scored = score_landed_stream(spark, data_dir, model, landing_dir)
    with StreamGroup(spark) as streams:
        streams.start(results.appending(scored.select(*READING_COLUMNS, "prediction")))
        totals = LiveCounts(reports.totals(results.stream()), f"{work_dir}/totals")
        class_counts = LiveCounts(
            reports.class_counts(results.stream()), f"{work_dir}/class_counts"
        )
        streams.start(totals.refreshing(), SMALL_STATE_CONF)
        streams.start(class_counts.refreshing(), SMALL_STATE_CONF)
        streams.start(downstream.appending(results.stream()))
        streams.catch_up()
    totals_by_consumer = {
        "result_table": reports.totals(results.snapshot()),
        "running_totals": _sum_counts(totals.read()),
        "class_counts": reports.summarize_class_counts(class_counts.read()).select(
            *reports.TOTALS
        ),
        "downstream": reports.totals(downstream.snapshot()),
    }
    return union_all(
        counts.selectExpr(f"{string(name)} AS consumer", "*")
        for name, counts in totals_by_consumer.items()
    )


def stream_backlog_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    landing_dir: str | None = None,
    files_per_round: int = 1000,
) -> DataFrame:
    """Process the file backlog in batches and log cumulative totals in landing order."""
    log_dir = f"{resolve_work_dir(spark, work_dir, 'stream')}/progress_log"
    progress_log = ProgressLog(spark, log_dir, files_per_round)
    if landing_dir:
        backlog = stream_lines(spark, landing_dir, maxFilesPerTrigger=files_per_round)
    else:
        backlog = stream_table(spark, data_dir, "landing_lines")
    run_until_caught_up(
        spark, progress_log.following(backlog, load_model(spark, data_dir, model))
    )
    return progress_log.read()


def _run_counts_to_completion(counts: DataFrame, work_dir: str | None) -> DataFrame:
    spark = counts.sparkSession
    live_counts = LiveCounts(
        counts, f"{resolve_work_dir(spark, work_dir, 'stream')}/counts"
    )
    run_until_caught_up(spark, live_counts.refreshing(), SMALL_STATE_CONF)
    return live_counts.read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Return a single row of totals, with zeros if no batch has run yet."""
    return aggregate(
        counts, [], **{name: f"coalesce(sum({name}), 0)" for name in reports.TOTALS}
    )
