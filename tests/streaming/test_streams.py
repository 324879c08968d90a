"""Streaming tests for incremental input, failures and restarts."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from oddbeat import plans
from oddbeat.operators import reports
from oddbeat.operators.groups import deduplicate_stream
from oddbeat.plans.equivalent_sql import load_job_statements
from oddbeat.session import overridden_settings
from oddbeat.settings import MAX_BATCH_BYTES
from oddbeat.sources import files, small
from oddbeat.sources.commits import UpsertTable
from oddbeat.streaming import bus
from oddbeat.streaming.lifecycle import (
    SMALL_STATE_CONF,
    LARGE_STATE_CONF,
    StreamGroup,
    run_until_caught_up,
)
from oddbeat.streaming.monitors import LiveCounts
from oddbeat.streaming.sinks import ResultTable
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.growing import GrowingTable


class LandingFolder:
    """A landing directory that tests write Parquet files to and read as a stream."""

    def __init__(self, spark, tmp_path, schema):
        self.spark = spark
        self.folder = f"{tmp_path}/inbox"
        self.schema = schema
        files.make_folder(spark, self.folder)

    def land(self, *rows):
        name = str(len(files.list_visible_names(self.spark, self.folder)))
        writer = small.create_dataframe(self.spark, rows, self.schema).write
        files.create_if_absent(self.spark, self.folder, name, writer.parquet)

    def stream(self):
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)


@pytest.fixture
def one_file_per_batch(spark):
    with overridden_settings(spark, {MAX_BATCH_BYTES.key: 1}):
        yield


def write_lines(spark, data_dir, rows):
    lines_df = small.create_dataframe(
        spark, rows, "line_id BIGINT, source_file STRING, line_text STRING"
    )
    landing_df = lines_df.selectExpr("*", "timestamp_seconds(0) AS landed_at")
    landing_df.write.parquet(f"{data_dir}/landing_lines.parquet")


def assert_matches_sql(result, job, data_dir):
    assert_same_rows(result, query_duckdb(data_dir, load_job_statements()[job]))


def test_live_counts_update_as_files_arrive(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "prediction DOUBLE")
    live_counts = LiveCounts(reports.totals(landing.stream()), f"{tmp_path}/totals")
    observed = []
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with StreamGroup(spark) as streams:
        streams.start(live_counts.refreshing(), SMALL_STATE_CONF)
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        for predictions in ([1, -1], [None], [-1]):
            landing.land(*zip(predictions))
            streams.catch_up()
            observed.append(tuple(live_counts.read().first()))
    assert observed == [(2, 1), (3, 1), (4, 2)]


def test_scored_stream_is_queryable_as_sql_view(spark, hostile_dir, tmp_path):
    totals = plans.stream_running_totals(spark, hostile_dir, view="my_stream").first()
    live_counts = LiveCounts(
        spark.sql("SELECT count(*) AS n FROM my_stream"), str(tmp_path)
    )
    run_until_caught_up(spark, live_counts.refreshing(), SMALL_STATE_CONF)
    assert live_counts.read().first().n == totals.total_records


def test_query_failure_propagates_and_stops_only_its_group(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "id INT")
    landing.land([1])

    def build_writer(table_name, expr):
        table = ResultTable(spark, f"{tmp_path}/{table_name}")
        return table.appending(landing.stream().selectExpr(expr))

    with StreamGroup(spark) as other_streams:
        unrelated_query = other_streams.start(build_writer("bystander", "id"))
        with pytest.raises(StreamingQueryException, match="broken"), StreamGroup(
            spark
        ) as streams:
            streams.start(build_writer("healthy", "id"))
            streams.start(
                build_writer("failing", "if(id = 1, raise_error('broken'), id) AS id")
            )
            streams.catch_up()
        assert [query.id for query in spark.streams.active] == [unrelated_query.id]


def test_snapshot_ignores_uncommitted_files(spark, tmp_path):
    table = ResultTable(spark, f"{tmp_path}/table")
    table.appending(LandingFolder(spark, tmp_path, "id BIGINT").stream())
    spark.range(5).write.mode("append").parquet(table.path)
    assert table.snapshot().count() == 0


def test_redelivered_messages_are_deduplicated_across_restarts(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "partition INT, offset BIGINT")
    kafka_df = landing.stream().selectExpr(
        "*", "timestamp_seconds(offset) AS timestamp", "binary('{}') AS value"
    )
    table = ResultTable(spark, f"{tmp_path}/table")
    for batch in ([(0, 1), (1, 1)], [(0, 1), (0, 0), (0, 0)]):
        landing.land(*batch)
        messages_df = bus.deduplicate_messages(bus.from_kafka(kafka_df))
        run_until_caught_up(spark, table.appending(messages_df), LARGE_STATE_CONF)
    stored_rows = table.snapshot().select("shard", "sequence_no").collect()
    assert sorted(map(tuple, stored_rows)) == [(0, 0), (0, 1), (1, 1)]


@pytest.mark.parametrize("has_written", [False, True])
@pytest.mark.parametrize(
    "job, source",
    [
        ("stream_hourly_report", "bus_messages"),
        ("stream_window_alerts", "series_points"),
    ],
)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, hostile_dir, tmp_path, monkeypatch, job, source, has_written
):
    original_write = UpsertTable.write
    table = GrowingTable(hostile_dir, tmp_path / "data", source)
    sorted_rows = table.rows.sort_by(
        "received_at" if source == "series_points" else "enqueued_at"
    )

    def failing_write(upsert_table, rows, commit_no):
        if has_written:
            original_write(upsert_table, rows, commit_no)
        raise OSError("power cut")

    def append_and_run(rows):
        table.add(rows)
        return getattr(plans, job)(spark, table.data_dir, work_dir=f"{tmp_path}/work")

    append_and_run(sorted_rows[:300])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(UpsertTable, "write", failing_write)
        append_and_run(sorted_rows[300:600])
    assert_matches_sql(append_and_run(sorted_rows[600:]), job, hostile_dir)


@pytest.mark.parametrize("is_mixed", [False, True])
def test_alerts_follow_arrival_order_regardless_of_file_order(
    spark, hostile_dir, tmp_path, one_file_per_batch, is_mixed
):
    table = GrowingTable(hostile_dir, tmp_path / "data", "series_points")
    seconds = table.rows["received_at"].to_numpy().astype("datetime64[s]").astype(int)
    time_buckets = ((seconds - seconds.min()) // 15).clip(max=2)
    for bucket in (1, 0, 2) if is_mixed else (0, 1, 2):
        table.add(table.rows.filter(time_buckets == bucket))
    alerts_df = plans.stream_window_alerts(
        spark, table.data_dir, work_dir=f"{tmp_path}/work"
    )
    assert_matches_sql(alerts_df, "stream_window_alerts", hostile_dir)
    assert len(list(tmp_path.glob("work/alerts/commit_no=*"))) == 3 + is_mixed


@pytest.mark.parametrize(
    "files_per_round, rounds", [(1, [1] * 7), (3, [3, 3, 1]), (1000, [7])]
)
def test_backlog_log_is_independent_of_files_per_round(
    spark, hostile_dir, tmp_path, files_per_round, rounds
):
    options = {"work_dir": str(tmp_path), "files_per_round": files_per_round}
    progress_df = plans.stream_backlog_progress(spark, hostile_dir, **options)
    assert_matches_sql(progress_df, "stream_backlog_progress", hostile_dir)
    commit_counts = (
        spark.read.parquet(f"{tmp_path}/progress_log")
        .groupBy("commit_no")
        .count()
        .collect()
    )
    assert [count for _, count in sorted(commit_counts)] == rounds


def test_table_directory_is_streamed_in_place(spark, hostile_dir, tmp_path):
    table = GrowingTable(hostile_dir, tmp_path, "landing_lines")
    for batch in (table.rows[:400], table.rows[400:]):
        table.add(batch)
        outliers_df = plans.stream_outliers_to_named_table(
            spark, table.data_dir, table_name="followed_outliers"
        )
    assert_matches_sql(outliers_df, "stream_outliers_to_named_table", hostile_dir)
    assert spark.sql("SELECT * FROM followed_outliers").count() == outliers_df.count()


def test_infers_empty_schema_when_first_file_has_no_json_objects(spark, tmp_path):
    lines = [(1, "a", "not json"), (2, "b", '{"x":1,"y":null}'), (3, "b", '{"x":[2]}')]
    write_lines(spark, tmp_path, lines)
    [row] = plans.stream_schema_kept_on_restart(spark, str(tmp_path)).collect()
    assert tuple(row) == ("x", False, 0, 2)


def test_infers_schema_when_first_file_has_over_ten_thousand_keys(spark, tmp_path):
    keys = [f"k{i}" for i in range(10_001)]
    first_file_lines = [
        (i, "a", json.dumps(dict.fromkeys(keys[i::50], i))) for i in range(50)
    ]
    write_lines(
        spark, tmp_path, [*first_file_lines, (-1, "b", '{"k0":"","K0":1,"k1":null}')]
    )
    counts = plans.stream_schema_kept_on_restart(spark, str(tmp_path)).collect()
    expected = {(key, True, 1 + (key == "k0"), 0) for key in keys}
    assert set(map(tuple, counts)) == expected | {("K0", False, 0, 1)}


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path, "key INT")
    table = ResultTable(spark, f"{tmp_path}/table")
    landing.land(*([i if i < 5 else None] for i in range(30_000)))
    with StreamGroup(spark) as streams:
        query = streams.start(
            table.appending(deduplicate_stream(landing.stream(), ["key"]))
        )
        streams.catch_up()
    [state] = next(
        batch for batch in query.recentProgress if batch.numInputRows
    ).stateOperators
    assert table.snapshot().count() == 6
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
