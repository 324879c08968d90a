"""Check the invariants of jobs whose results depend on random sampling, sketches or timing."""

import gzip
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from oddbeat import plans
from oddbeat.models.registry import FolderRegistry
from oddbeat.readings import SIGNALS
from tests.support import by_hand
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    query_duckdb,
    read_table_rows,
)

FILE_COUNTS_SQL = """SELECT source_file, count(*) AS records,
                        count(*) FILTER (prediction = -1) AS anomalies
                 FROM landed_scored GROUP BY ALL"""


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_prepare_labelled_files(spark, data_dir, tmp_path):
    first_run, second_run = (
        collect_rows(
            plans.prepare_labelled_files(spark, data_dir, work_dir=str(tmp_path))
        )
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)
    for rows in group_rows(first_run, "source_file").values():
        assert sum(row["anomaly"] == -1 for row in rows) == len(rows) // 200
    anomaly_ids = [row["reading_id"] for row in first_run if row["anomaly"] == -1]
    expected_sql = f"""
        SELECT reading_id, source_file, clock_text AS timestamp, timestamp AS event_time, device_id,
               if(isfinite(signal_1), signal_1 * if(planted, 2, 1), NULL) AS signal_1,
               if(isfinite(signal_2), signal_2 / if(planted, 2, 1), NULL) AS signal_2,
               signal_3, if(planted, -1, 1) AS anomaly
        FROM (SELECT *, reading_id IN {anomaly_ids} AS planted FROM raw_features)"""
    assert anomaly_ids
    assert_same_rows(first_run, query_duckdb(data_dir, expected_sql))
    part_files = tmp_path.glob("labelled/**/part-*")
    content = b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
    assert (
        b"signal_1" in content
        and b"diagnostics" not in content
        and b"user_id" not in content
    )


def test_split_train_test(spark, data_dir):
    subset_by_id = dict(
        plans.split_train_test(spark, data_dir).drop("anomaly").collect()
    )
    readings = read_table_rows(data_dir, "labelled_readings")
    test_size = math.ceil(len(readings) / 4)
    assert Counter(subset_by_id.values()) == {
        "test": test_size,
        "train": len(readings) - test_size,
    }
    for key in ("source_file", "device_id", "anomaly"):
        for rows in group_rows(readings, key).values():
            group_test_size = sum(
                subset_by_id[row["reading_id"]] == "test" for row in rows
            )
            assert abs(group_test_size - len(rows) / 4) <= 3 * math.sqrt(len(rows))


def test_raw_files_to_hourly_report(spark, data_dir, tmp_path):
    report = collect_rows(
        plans.raw_files_to_hourly_report(spark, data_dir, work_dir=str(tmp_path))
    )
    row_count = len(read_table_rows(data_dir, "raw_readings"))
    assert (
        row_count / 1000
        <= sum(row["anomaly_count"] for row in report)
        <= row_count / 100 + 10
    )
    assert [row["hour"] for row in report] == sorted(row["hour"] for row in report)
    run = (
        FolderRegistry(spark, f"{tmp_path}/registry")
        .find("reading_forest", "Production")
        .run
    )
    results_glob = f"'{tmp_path}/results/{run.run_id}/rows/*.parquet'"
    expected_sql = f"""
        SELECT r.device_id, date_trunc('hour', r.timestamp) AS hour,
               count(DISTINCT r.timestamp) AS reading_count,
               count(DISTINCT r.timestamp) FILTER (prediction = -1) AS anomaly_count
        FROM raw_features AS r JOIN {results_glob} USING (reading_id)
        GROUP BY ALL HAVING anomaly_count > 0"""
    assert_same_rows(report, query_duckdb(data_dir, expected_sql))
    assert query_duckdb(data_dir, f"SELECT count(*) AS n FROM {results_glob}") == [
        {"n": row_count}
    ]


def test_contamination_cutoff_approx(spark, data_dir):
    scored_rows = query_duckdb(
        data_dir, "SELECT score FROM labelled_scored WHERE score IS NOT NULL"
    )
    scores = np.array([row["score"] for row in scored_rows])
    actual = plans.contamination_cutoff_approx(spark, data_dir).collect()
    assert [row.contamination for row in actual] == [0.001, 0.005, 0.01]
    for contamination, row_count, cutoff in actual:
        rank_tolerance = 0.0001 * row_count + 1
        assert row_count == len(scores) and np.abs(scores - cutoff).min() < 1e-12
        assert (
            scores > cutoff + 1e-12
        ).sum() <= contamination * row_count + rank_tolerance
        assert (
            scores >= cutoff - 1e-12
        ).sum() >= contamination * row_count - rank_tolerance


def test_device_signal_ranges_approx(spark, data_dir):
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "labelled_readings"):
        for signal in SIGNALS:
            if None not in (row["device_id"], row[signal]) and math.isfinite(
                row[signal]
            ):
                values[row["device_id"], signal].append(row[signal])
    actual = plans.device_signal_ranges_approx(spark, data_dir).collect()
    assert len(actual) == len(values)
    for device_id, signal, row_count, *estimates in actual:
        group_values = np.array(values[device_id, signal])
        rank_tolerance = 0.001 * row_count + 1
        assert row_count == len(group_values)
        for quantile, estimate in zip((0.005, 0.5, 0.995), estimates, strict=True):
            assert estimate in group_values
            assert (
                group_values < estimate
            ).sum() <= quantile * row_count + rank_tolerance
            assert (
                group_values <= estimate
            ).sum() >= quantile * row_count - rank_tolerance


def test_daily_anomaly_reach_approx(spark, data_dir):
    exact_sql = """SELECT timestamp::DATE AS event_date, count(*) AS total_records,
                      count(*) FILTER (prediction = -1) AS count_anomalies,
                      count(DISTINCT device_id) AS active_devices,
                      count(DISTINCT device_id) FILTER (prediction = -1) AS affected_devices
               FROM landed_scored GROUP BY ALL"""
    # The distinct-count sketch is exact at this low device cardinality.
    assert_same_rows(
        plans.daily_anomaly_reach_approx(spark, data_dir),
        query_duckdb(data_dir, exact_sql),
    )


def test_stream_score_to_table(spark, data_dir):
    actual = collect_rows(plans.stream_score_to_table(spark, data_dir))
    text_by_id = {
        row["line_id"]: row["line_text"]
        for row in read_table_rows(data_dir, "landing_lines")
    }
    for row in actual:
        _, rescued = by_hand.parse_record(text_by_id[row["line_id"]])
        assert json.loads(row.pop("_rescued_data") or "null") == (rescued or None)
    expected_sql = f"SELECT {', '.join(actual[0])} FROM landed_scored"
    assert_same_rows(actual, query_duckdb(data_dir, expected_sql))


def test_snapshot_while_streaming(spark, data_dir):
    expected_counts = {
        tuple(row.values()) for row in query_duckdb(data_dir, FILE_COUNTS_SQL)
    }
    snapshots = defaultdict(set)
    for snapshot_no, *counts in plans.snapshot_while_streaming(
        spark, data_dir
    ).collect():
        snapshots[snapshot_no].add(tuple(counts))
    assert sorted(snapshots) == [1, 2, 3]
    assert snapshots[1] < snapshots[2] < snapshots[3] == expected_counts


def test_stream_detection_latency(spark, data_dir):
    result_df = plans.stream_detection_latency(spark, data_dir, goal_seconds=600)
    counts_df = result_df.select("source_file", "records", "anomalies")
    assert_same_rows(counts_df, query_duckdb(data_dir, FILE_COUNTS_SQL))
    assert all(
        row.latency_seconds > 0 and row.within_goal for row in result_df.collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.prepare_labelled_files,
        plans.label_and_train_from_folder,
        plans.split_train_test,
        plans.fit_forest_nodes,
        plans.fit_forest_scores,
        plans.fit_forest_per_device,
        plans.train_autoencoder_and_flag,
        plans.device_signal_autoencoder,
        plans.autoencoder_loss_curve,
        plans.stream_score_to_table,
        plans.stream_detection_latency,
        plans.snapshot_while_streaming,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
