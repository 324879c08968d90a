"""Test rerunning jobs in the same working directory."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddbeat import plans
from oddbeat.models.registry import TableRegistry
from oddbeat.operators.arrivals import summarize_landed_files
from oddbeat.operators.records import json_key, parse_records
from oddbeat.plans.equivalent_sql import load_job_statements
from oddbeat.plans.ingest.landing import load_landing_schema
from oddbeat.plans.inputs import PRODUCTION_FOREST, read_landed_lines
from oddbeat.plans.scoring.incremental import IncrementalScoring, StoredHourlyReport
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.growing import GrowingTable
from tests.support.hostile import FILE_NAMES

STATEMENTS = load_job_statements()
# The first and second batches each contain a file from the same day.
DELIVERIES = (
    FILE_NAMES[1:2],
    FILE_NAMES[2:4],
    (FILE_NAMES[0], *FILE_NAMES[4:], "only blank"),
)
ALL_RECORDS_SQL = "SELECT line_id FROM landed_records"
RECORDS_PER_FILE_SQL = (
    "SELECT source_file, count(*) AS records FROM landed_records GROUP BY ALL"
)

# Job name -> (incrementally loaded source table, SQL for the expected result after the last batch).
INCREMENTAL_JOBS = {
    job: (source_table, STATEMENTS.get(expected or job, expected))
    for job, source_table, expected in [
        ("hourly_device_report", "landing_lines", None),
        ("promote_and_rescore_table", "landing_lines", None),
        ("quarantine_incomplete_records", "landing_lines", None),
        ("recover_rescued_fields", "landing_lines", None),
        ("register_and_serve_own_model", "landing_lines", None),
        ("scheduled_batch_scoring", "landing_lines", None),
        ("stream_backlog_progress", "landing_lines", None),
        ("stream_class_counts", "landing_lines", None),
        ("stream_from_result_table", "landing_lines", None),
        ("stream_outliers_to_named_table", "landing_lines", None),
        ("stream_running_totals", "landing_lines", None),
        ("stream_schema_kept_on_restart", "landing_lines", None),
        ("refresh_hourly_report", "landing_lines", "hourly_device_report"),
        ("stream_detection_latency", "landing_lines", RECORDS_PER_FILE_SQL),
        ("stream_model_swap_on_restart", "landing_lines", ALL_RECORDS_SQL),
        ("stream_restart_with_late_files", "landing_lines", ALL_RECORDS_SQL),
        (
            "stream_score_to_table",
            "landing_lines",
            "SELECT line_id, prediction FROM landed_scored",
        ),
        ("backfill_raw_history", "raw_readings", None),
        ("stream_quality_monitor", "labelled_readings", None),
        ("stream_bus_scoring", "bus_messages", None),
        ("stream_hourly_report", "bus_messages", None),
        ("stream_window_alerts", "series_points", None),
    ]
}


@pytest.fixture(scope="module")
def regrown(request, spark, hostile_dir, tmp_path_factory):
    """Run each job after every batch, then again with no new data, and yield a future per job."""

    def run_incrementally(job, base_dir):
        table = GrowingTable(hostile_dir, base_dir / "data", INCREMENTAL_JOBS[job][0])
        for batch_index, file_names in enumerate(DELIVERIES):
            if "source_file" in table.rows.column_names:
                table.add_files(*file_names)
            else:
                table.add(table.rows[batch_index :: len(DELIVERIES)])
            getattr(plans, job)(spark, table.data_dir, work_dir=f"{base_dir}/work")
        return getattr(plans, job)(spark, table.data_dir, work_dir=f"{base_dir}/work")

    selected_tests = {item.name for item in request.session.items}
    jobs = [
        job
        for job in INCREMENTAL_JOBS
        if f"test_reruns_take_each_new_row_once[{job}]" in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_incrementally, job, tmp_path_factory.mktemp(job))
            for job in jobs
        }


@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_reruns_take_each_new_row_once(regrown, hostile_dir, job):
    expected = query_duckdb(hostile_dir, INCREMENTAL_JOBS[job][1])
    assert_same_rows(regrown[job].result().select(*expected[0]), expected)


@pytest.mark.parametrize(
    "job, folder, file_format",
    [
        (plans.backfill_raw_history, "scored_history", "parquet"),
        (plans.build_feature_table, "features", "parquet"),
        (plans.prepare_labelled_files, "labelled", "json"),
        (plans.promote_and_rescore_table, "versioned_results", "parquet"),
    ],
)
def test_direct_read_returns_only_latest_run(
    spark, hostile_dir, tmp_path, job, folder, file_format
):
    row_counts = [
        job(spark, hostile_dir, work_dir=str(tmp_path)).count() for _ in range(2)
    ]
    assert (
        row_counts == [spark.read.load(f"{tmp_path}/{folder}", file_format).count()] * 2
    )


def test_rerun_completes_interrupted_run(spark, hostile_dir, tmp_path):
    registry = TableRegistry(spark, hostile_dir)
    scoring = IncrementalScoring(str(tmp_path), registry, PRODUCTION_FOREST)
    report = StoredHourlyReport(f"{tmp_path}/report", scoring.results)
    lines_df = read_landed_lines(spark, hostile_dir)
    scoring.claims.write(
        summarize_landed_files(lines_df).filter("source_file = 'hot.json.gz'"), 1
    )
    for _ in range(2):
        scoring.run(summarize_landed_files(lines_df), lines_df)
        report.refresh()
        assert_same_rows(
            scoring.results.read().select("line_id", "prediction"),
            query_duckdb(hostile_dir, "SELECT line_id, prediction FROM landed_scored"),
        )
        assert_same_rows(
            report.table.read(),
            query_duckdb(hostile_dir, STATEMENTS["hourly_device_report"]),
        )


def test_inferred_schema_parses_all_fields_without_rescued_data(
    spark, hostile_dir, tmp_path
):
    fields = plans.infer_landing_schema(
        spark, hostile_dir, work_dir=str(tmp_path)
    ).collect()
    schema = load_landing_schema(spark, str(tmp_path))
    records_df = parse_records(
        read_landed_lines(spark, hostile_dir), schema, rescue=True
    )
    assert sorted(map(json_key, schema)) == sorted(row.field for row in fields)
    assert records_df.filter("size(rescued) > 0 AND NOT is_corrupt").count() == 0
