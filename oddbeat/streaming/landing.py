"""Continuous monitoring of a landing folder for incoming JSON files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddbeat.models.detector import Detector
from oddbeat.operators import reports
from oddbeat.operators.scoring import score_lines
from oddbeat.readings import RECORD_SCHEMA
from oddbeat.sources import json_lines
from oddbeat.sources.schemas import get_or_create_schema
from oddbeat.streaming.lifecycle import SMALL_STATE_CONF, StreamGroup
from oddbeat.streaming.monitors import LiveCounts
from oddbeat.streaming.sinks import ResultTable

SCORED_VIEW = "scored_readings"


def build_scoring_writer(
    table: ResultTable, lines_df: DataFrame, detector: Detector
) -> DataStreamWriter:
    """Build a stream writer that appends each record, its rescued data and prediction to ``table``.

    The record schema is persisted on the first run and reused on restarts.
    """
    schema = get_or_create_schema(
        table.spark, f"{table.folder}/input", lambda: RECORD_SCHEMA
    )
    return table.appending(score_lines(lines_df, detector, schema, rescue=True))


class LandingMonitor:
    """Scores and stores each file once, and maintains live counts and a SQL view of the records.

    Queries start immediately and run until the ``streams`` context exits. Restarting with the same
    ``folder`` preserves the counts and processes the backlog. ``table_dir`` sets a separate result
    table location, where no folder is ever renamed. With ``skip_damaged``, a truncated gzip file is
    read as far as possible and recorded in the ``damaged`` table.
    """

    def __init__(
        self,
        streams: StreamGroup,
        landing_dir: str,
        folder: str,
        detector: Detector,
        *,
        table_dir: str | None = None,
        view: str = SCORED_VIEW,
        every: str = "0 seconds",
        files_per_batch: int | None = None,
        skip_damaged: bool = False,
    ):
        spark = streams.spark
        self.table = ResultTable(spark, table_dir or folder)
        self.damaged = ResultTable(spark, f"{folder}/damaged_files")
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "ignoreCorruptFiles": skip_damaged,
        }
        lines_df = json_lines.stream_lines(spark, landing_dir, **options)
        streams.start(
            build_scoring_writer(self.table, lines_df, detector).trigger(
                processingTime=every
            )
        )

        self.table.stream().createOrReplaceTempView(view)
        self._counts = LiveCounts(
            reports.class_counts(spark.table(view)), f"{folder}/counts"
        )
        streams.start(
            self._counts.refreshing().trigger(processingTime=every), SMALL_STATE_CONF
        )
        if skip_damaged:
            corrupt_files_writer = self.damaged.appending(
                json_lines.stream_corrupt_files(spark, landing_dir)
            )
            streams.start(corrupt_files_writer.trigger(processingTime=every))

    def class_counts(self) -> DataFrame:
        """Return the current record count per predicted class."""
        return self._counts.read()

    def totals(self) -> DataFrame:
        """Return one row with the current total, flagged, normal and unscored record counts."""
        return reports.summarize_class_counts(self.class_counts())
