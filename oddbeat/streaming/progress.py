"""Per-file progress and latency tracking for streaming queries."""

import time

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddbeat.errors import SettingError
from oddbeat.functions.times import seconds_between
from oddbeat.operators.arrivals import LANDING_ORDER
from oddbeat.operators.features import with_features
from oddbeat.operators.frames import aggregate
from oddbeat.operators.ordering import with_position, with_running_totals
from oddbeat.operators.records import IS_NON_BLANK, parse_lines
from oddbeat.readings import IS_FLAGGED
from oddbeat.sources import files, small
from oddbeat.sources.commits import AppendTable
from oddbeat.sources.workspace import materialize

_ENTRY_SCHEMA = (
    "landed_at TIMESTAMP, source_file STRING, records BIGINT, anomalies BIGINT"
)
# The part files of a large source file may span several batches.
_PER_FILE_AGGREGATES = {
    "records": "sum(records)",
    "anomalies": "sum(anomalies)",
    "landed_at": "min(landed_at)",
}


class ProgressLog:
    """Logs every file that a stream has scored, including files with only blank lines."""

    def __init__(self, spark: SparkSession, folder: str, files_per_round: int):
        if files_per_round < 1:
            raise SettingError("a round must take at least one file")
        self.entries = AppendTable(spark, folder, _ENTRY_SCHEMA)
        self.files_per_round = files_per_round

    def following(self, lines_df: DataFrame, model: Transformer) -> DataStreamWriter:
        """Return an unstarted stream writer that scores ``lines_df`` and appends to the log."""
        parsed_df = parse_lines(lines_df).selectExpr(
            "*", f"{IS_NON_BLANK} AS is_record"
        )
        scored_df = model.transform(with_features(parsed_df))
        writer = scored_df.select(*LANDING_ORDER, "is_record", "prediction").writeStream
        checkpoint_dir = f"{self.entries.path}/_progress"
        return writer.foreachBatch(self._extend).option(
            "checkpointLocation", checkpoint_dir
        )

    def read(self) -> DataFrame:
        """Return one row per file, numbered in landing order, with inclusive running totals."""
        per_file_df = aggregate(
            self.entries.read(), ["source_file"], **_PER_FILE_AGGREGATES
        )
        total_exprs = {
            "file_no": "1L",
            "total_records": "records",
            "count_anomalies": "anomalies",
        }
        return with_running_totals(per_file_df, [], LANDING_ORDER, total_exprs).select(
            "source_file",
            "file_no",
            "records",
            "anomalies",
            "total_records",
            "count_anomalies",
        )

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score a batch in one pass, and commit its per-file counts in chunks, in landing order.

        One part file of an archive table can hold many source files. The commit number encodes the
        batch ID and the number of files committed, so a retried batch resumes where it stopped.
        """
        count_exprs = {
            "records": "count_if(is_record)",
            "anomalies": f"count_if({IS_FLAGGED})",
        }
        per_file_df = materialize(aggregate(batch_df, LANDING_ORDER, **count_exprs))
        indexed_df = with_position(per_file_df, [], LANDING_ORDER)
        num_files = per_file_df.count()
        base_commit_no = batch_id << 32
        for start in range(
            max([base_commit_no, *self.entries.commits()]) - base_commit_no,
            num_files,
            self.files_per_round,
        ):
            end = min(start + self.files_per_round, num_files)
            chunk_df = indexed_df.filter(f"pos >= {start} AND pos < {end}")
            self.entries.write(
                chunk_df.select(*per_file_df.columns), base_commit_no + end
            )


class TimedTable:
    """A table of scored records that tracks the commit time of each batch."""

    def __init__(self, scored_df: DataFrame, folder: str):
        spark = scored_df.sparkSession
        self._scored, self._folder = scored_df, folder
        self.rows = AppendTable(
            spark, f"{folder}/rows", scored_df.schema.toNullable().toDDL()
        )
        self._times = AppendTable(spark, f"{folder}/commit_times", "micros BIGINT")
        if not files.exists(spark, f"{folder}/first_start"):
            files.write_text(spark, folder, "first_start", str(_micros_now()))
        self._first_start = (
            f"timestamp_micros({files.read_text(spark, f'{folder}/first_start')}L)"
        )

    def appending(self) -> DataStreamWriter:
        """Return an unstarted stream writer that appends to the table."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.rows.write(batch_df, batch_id)
            commit_time_df = small.create_dataframe(
                batch_df.sparkSession, [[_micros_now()]], self._times.schema
            )
            self._times.write(commit_time_df, batch_id)

        writer = self._scored.writeStream.foreachBatch(commit_batch)
        return writer.option("checkpointLocation", f"{self._folder}/progress")

    def latencies(self) -> DataFrame:
        """Return each file's delay from ``landed_at`` to the commit of its last record.

        ``backlog_seconds`` is the portion before the stream first started. ``latency_seconds`` is
        the remainder, including any stream downtime.
        """
        count_exprs = {"records": "count(*)", "anomalies": f"count_if({IS_FLAGGED})"}
        per_commit_df = aggregate(
            self.rows.read(), ["commit_no", *LANDING_ORDER], **count_exprs
        )
        per_file_df = aggregate(
            per_commit_df.join(self._times.read(), "commit_no"),
            ["source_file"],
            **_PER_FILE_AGGREGATES,
            stored_at="timestamp_micros(max(micros))",
        )
        latency_start = f"greatest(landed_at, {self._first_start})"
        return per_file_df.selectExpr(
            "*",
            f"{seconds_between('landed_at', latency_start)} AS backlog_seconds",
            f"{seconds_between(latency_start, 'stored_at')} AS latency_seconds",
        )


def _micros_now() -> int:
    return time.time_ns() // 1000
