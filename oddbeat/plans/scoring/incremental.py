"""Incremental jobs that score only the files added since their last run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.times import utc_date
from oddbeat.models.registry import Registry, StageRef, TableRegistry
from oddbeat.operators.arrivals import LANDING_ORDER, summarize_landed_files
from oddbeat.operators.frames import aggregate, join_on_keys
from oddbeat.operators.groups import join_group_columns
from oddbeat.operators.ordering import with_position
from oddbeat.operators.reports import DEVICE_HOUR, hourly_anomalies, with_hour
from oddbeat.operators.scoring import score_lines
from oddbeat.plans.inputs import PRODUCTION_FOREST, read_landed_lines
from oddbeat.readings import IS_FLAGGED, SIGNALS
from oddbeat.session import run_concurrently
from oddbeat.sources.commits import AppendTable, UpsertTable
from oddbeat.sources.workspace import materialize, resolve_work_dir

_CLAIM_SCHEMA = "source_file STRING, landed_at TIMESTAMP, line_count BIGINT"
_RUN_DATE = f"{utc_date('landed_at')} AS run_date"
_RESULT_COLUMNS = (
    "line_id",
    "source_file",
    "timestamp",
    "device_id",
    *SIGNALS,
    "prediction",
)
_RESULT_SCHEMA = (
    "line_id BIGINT, source_file STRING, timestamp TIMESTAMP, device_id BIGINT, "
    "signal_1 DOUBLE, signal_2 DOUBLE, signal_3 INT, prediction DOUBLE, run_date DATE"
)
_REPORT_SCHEMA = "device_id BIGINT, hour TIMESTAMP, anomaly_count BIGINT"


class IncrementalScoring:
    """Incremental scorer that appends each file's results to a table exactly once.

    A run first *claims* any unclaimed files, then scores them. Both steps write sequentially
    numbered commits, so repeated or interrupted runs are safe.
    """

    def __init__(
        self,
        folder: str,
        registry: Registry,
        model: StageRef,
        partition_by: Sequence[str] = (),
    ):
        spark = registry.spark
        self.registry = registry
        self.model = model
        self.claims = AppendTable(spark, f"{folder}/claimed_files", _CLAIM_SCHEMA)
        self.results = AppendTable(
            spark, f"{folder}/results", _RESULT_SCHEMA, partition_by
        )

    def run(self, files: DataFrame, lines: DataFrame) -> None:
        """Score the ``lines`` of new files and complete any interrupted runs.

        ``files`` is the output of :func:`summarize_landed_files`.
        """
        unclaimed_files = files.join(self.claims.read(), "source_file", "left_anti")
        if not unclaimed_files.isEmpty():
            self.claims.write(unclaimed_files)
        for pending_commit in sorted(
            set(self.claims.commits()) - set(self.results.commits())
        ):
            scored = self._scored(self.claims.read_commits([pending_commit]), lines)
            self.results.write(
                scored.selectExpr(*_RESULT_COLUMNS, _RUN_DATE), pending_commit
            )

    def _scored(self, claimed_files: DataFrame, lines: DataFrame) -> DataFrame:
        line_counts = claimed_files.selectExpr(
            "source_file", "line_count AS group_size"
        )
        detector, claimed_lines, arrival_bounds = run_concurrently(
            self.registry.spark,
            lambda: self.registry.load(*self.model),
            lambda: join_group_columns(lines, line_counts, ["source_file"]),
            claimed_files.selectExpr(
                "unix_micros(min(landed_at))", "unix_micros(max(landed_at))"
            ).first,
        )
        # The arrival time filter is pushed down to the scan, so older data is skipped.
        min_time, max_time = (
            f"timestamp_micros({micros or 0}L)" for micros in arrival_bounds
        )
        lines_in_range = claimed_lines.filter(
            f"landed_at >= {min_time} AND landed_at <= {max_time}"
        )
        return score_lines(lines_in_range, detector)


class StoredHourlyReport:
    """The hourly report over an incremental result table, upserted by device and hour."""

    def __init__(self, folder: str, results: AppendTable, more_than: int = 2):
        self.results = results
        self.more_than = more_than
        self.table = UpsertTable(results.spark, folder, _REPORT_SCHEMA, DEVICE_HOUR)

    def refresh(self) -> None:
        """Recompute counts from all results for the (device, hour) keys with new anomalies."""
        report_commits = self.table.commits()
        new_commits = [
            commit
            for commit in self.results.commits()
            if not report_commits or commit > report_commits[-1]
        ]
        if not new_commits:
            return
        new_anomalies = with_hour(
            self.results.read_commits(new_commits).filter(IS_FLAGGED)
        )
        affected_keys = new_anomalies.select(*DEVICE_HOUR).distinct()
        counts = hourly_anomalies(self.results.read(), self.more_than)
        self.table.write(
            join_on_keys(counts, affected_keys, DEVICE_HOUR, "left_semi"),
            new_commits[-1],
        )


def scheduled_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
) -> DataFrame:
    """Run end-of-day scoring for each date with landed files and return a summary per date.

    All pending dates are scored in one pass, and each file is assigned to its landing date.
    Files already processed in ``work_dir`` are skipped.
    """
    output_dir = f"{resolve_work_dir(spark, work_dir, 'scoring')}/daily_scoring"
    scorer = IncrementalScoring(
        output_dir, TableRegistry(spark, data_dir), model, ["run_date"]
    )
    lines = read_landed_lines(spark, data_dir)
    scorer.run(materialize(summarize_landed_files(lines)), lines)

    record_counts = aggregate(
        scorer.results.read(),
        ["run_date"],
        records="count(*)",
        anomalies=f"count_if({IS_FLAGGED})",
        unscored="count_if(prediction IS NULL)",
    )
    file_counts = aggregate(
        scorer.claims.read().selectExpr(_RUN_DATE), ["run_date"], files="count(*)"
    )
    # The unpartitioned window only processes one row per day.
    running_total_expr = "sum(records) OVER (ORDER BY run_date) AS table_records"
    return (
        file_counts.join(record_counts, "run_date", "left")
        .fillna(0)
        .selectExpr("*", running_total_expr)
    )


def refresh_hourly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
    more_than: int = 2,
) -> DataFrame:
    """Build the hourly report from the first half of the files, then refresh it with the rest.

    Subsequent runs refresh it with newly landed files. Returns the stored report, with each row
    marked as inserted, updated or unchanged by the latest refresh.
    """
    output_dir = f"{resolve_work_dir(spark, work_dir, 'report')}/refreshed_report"
    # Partition results by prediction so that a refresh scans only the flagged rows.
    scorer = IncrementalScoring(
        output_dir, TableRegistry(spark, data_dir), model, ["prediction"]
    )
    report = StoredHourlyReport(f"{output_dir}/report", scorer.results, more_than)
    lines = read_landed_lines(spark, data_dir)
    files = materialize(summarize_landed_files(lines))
    if not report.table.commits():
        initial_files = with_position(files, [], LANDING_ORDER).filter(
            "2 * pos < group_size"
        )
        scorer.run(initial_files.select(*files.columns), lines)
        report.refresh()
    scorer.run(files, lines)
    report.refresh()

    previous_report = report.table.read(before=max([1, *report.table.commits()]))
    previous_counts = previous_report.withColumnRenamed(
        "anomaly_count", "previous_count"
    )
    change_kind_expr = """CASE WHEN previous_count IS NULL THEN 'inserted'
                          WHEN anomaly_count > previous_count THEN 'updated'
                          ELSE 'unchanged' END AS change_kind"""
    joined = join_on_keys(report.table.read(), previous_counts, DEVICE_HOUR, "left")
    return joined.selectExpr("*", change_kind_expr)
