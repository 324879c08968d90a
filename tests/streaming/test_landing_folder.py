"""Test jobs against a real landing directory of incoming JSON files."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql.functions import spark_partition_id

from oddbeat import plans
from oddbeat.plans.inputs import PRODUCTION_FOREST, load_model
from oddbeat.session import overridden_settings
from oddbeat.settings import MAX_FILE_BYTES
from oddbeat.sources import json_lines
from oddbeat.streaming.landing import LandingMonitor
from oddbeat.streaming.lifecycle import StreamGroup
from oddbeat.streaming.sinks import ResultTable
from tests.support.growing import ABSURD, WALK, upload


def test_counts_update_on_new_files_and_persist_across_restart(
    spark, hostile_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    model = load_model(spark, hostile_dir, PRODUCTION_FOREST)
    upload(landing_dir, "a.gz", WALK, "", ABSURD)
    with StreamGroup(spark) as streams:
        monitor = LandingMonitor(
            streams, str(landing_dir), f"{tmp_path}/results", model, view="live"
        )
        streams.catch_up()
        assert (
            tuple(monitor.totals().first()) == (2, 1, 1, 0)
            and spark.table("live").isStreaming
        )
        upload(landing_dir, "b.gz", "not json", ABSURD)
        streams.catch_up()
        assert dict(monitor.class_counts().collect()) == {1: 1, -1: 2, None: 1}

    upload(landing_dir, "c.gz", WALK)
    stop_event = Event()
    options = {"work_dir": str(tmp_path), "landing_dir": str(landing_dir)}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            plans.watch_landing_folder, spark, hostile_dir, until=stop_event, **options
        )
        upload(landing_dir, "d.gz", WALK)
        stop_event.set()
    assert (
        tuple(future.result().first()) == (1, 6, 2, 3, 1, 6)
        and not spark.streams.active
    )


def test_totals_and_backlog_jobs_read_landing_directory(spark, hostile_dir, tmp_path):
    upload(tmp_path, "a.gz", WALK, ABSURD)
    upload(tmp_path, "b.gz", " ")
    options = {"landing_dir": str(tmp_path)}
    assert tuple(
        plans.stream_running_totals(spark, hostile_dir, **options).first()
    ) == (2, 1)
    progress = plans.stream_backlog_progress(
        spark, hostile_dir, files_per_round=1, **options
    ).collect()
    assert sorted(map(tuple, progress)) == [
        ("a.gz", 1, 2, 1, 2, 1),
        ("b.gz", 2, 0, 0, 2, 1),
    ]


def test_large_gzip_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table = ResultTable(spark, f"{tmp_path}/table")
    upload(landing_dir, "huge.gz", *map(str, range(4000)))
    upload(landing_dir, "small.gz", "x")
    with overridden_settings(spark, {MAX_FILE_BYTES.key: 1000}):
        batch_df, stream_df = (
            read(spark, str(landing_dir)).withColumn("task", spark_partition_id())
            for read in (json_lines.read_lines, json_lines.stream_lines)
        )
    with StreamGroup(spark) as streams:
        query = streams.start(table.appending(stream_df))
        streams.catch_up()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4001
    for lines_df in (batch_df, table.snapshot()):
        partition_sizes = [
            size for _, size in lines_df.groupBy("task").count().collect()
        ]
        assert sum(partition_sizes) == 4001 and max(partition_sizes) == 1000


def test_delayed_file_reports_higher_latency(spark, hostile_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    options = {"work_dir": str(tmp_path), "landing_dir": str(landing_dir)}
    upload(landing_dir, "waiting.gz", WALK)
    plans.stream_detection_latency(spark, hostile_dir, **options)
    upload(landing_dir, "held.gz", ABSURD)
    time.sleep(1)
    start_time = time.time()
    upload(landing_dir, "prompt.gz", WALK)
    result_df = plans.stream_detection_latency(spark, hostile_dir, **options)
    elapsed, (delayed, on_time, backlogged) = (
        time.time() - start_time,
        result_df.orderBy("source_file").collect(),
    )
    assert (
        0 < on_time.latency_seconds < min(elapsed + 0.1, delayed.latency_seconds - 0.9)
    )
    assert backlogged.backlog_seconds > delayed.backlog_seconds == 0
