"""Test operators on small inputs with hand-computed expected results."""

from datetime import UTC, datetime

import pytest

from oddbeat.operators import reports, series
from oddbeat.operators.evaluation import classification_report, roc_auc
from oddbeat.operators.labelling import inject_outliers
from oddbeat.operators.statistics import (
    histogram,
    histogram_from_stats,
    compute_summary_stats,
)
from oddbeat.sources import small
from tests.support.compare import get_executed_plan, collect_rows


def create_loss_df(spark, values):
    return small.create_dataframe(spark, [[value] for value in values], "loss DOUBLE")


def create_series_df(spark, length):
    return spark.range(length).selectExpr(
        "1L AS series_id", "timestamp_seconds(id) AS measured_at", "double(id) AS value"
    )


def test_injects_one_outlier_in_200_readings(spark):
    readings_df = spark.range(200).selectExpr(
        "id AS reading_id", "'f' AS source_file", "100D AS signal_1", "4D AS signal_2"
    )
    counts_df = (
        inject_outliers(readings_df).groupBy("signal_1", "signal_2", "anomaly").count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (100, 4, 1, 199),
        (200, 2, -1, 1),
    ]


def test_classification_report(spark):
    pairs = [(-1, -1)] * 2 + [(-1, 1)] + [(1, -1)] * 2 + [(1, 1)] * 5
    pairs += [(None, 1), (0, 1), (1, None)]
    scored_df = small.create_dataframe(
        spark, pairs, "anomaly BIGINT, prediction DOUBLE"
    )
    report = {
        name: metrics for name, *metrics in classification_report(scored_df).collect()
    }
    assert report == {
        "-1": pytest.approx([0.5, 0.666667, 0.571429, 3], abs=1e-6),
        "1": pytest.approx([0.833333, 0.714286, 0.769231, 7], abs=1e-6),
        "accuracy": pytest.approx([0.7, 0.7, 0.7, 10]),
        "macro avg": pytest.approx([0.666667, 0.690476, 0.670330, 10], abs=1e-6),
        "weighted avg": pytest.approx([0.733333, 0.7, 0.709890, 10], abs=1e-6),
    }


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(-1, 0.9), (-1, 0.5), (1, 0.5), (1, 0.1), (1, None), (None, 0.7)]
    scored_df = small.create_dataframe(spark, rows, "anomaly BIGINT, score DOUBLE")
    assert roc_auc(scored_df).first().roc_auc == 3.5 / 4
    assert roc_auc(scored_df.filter("anomaly = 1")).first().roc_auc is None


def test_hourly_report_counts_distinct_timestamps(spark):
    times_by_device = {
        1: ["10:00", "10:20", "10:59:59.999999"],
        2: ["10:00", "10:00", "10:30"],
        3: ["10:58", "10:59", "11:00"],
    }
    rows = [
        (
            device_id,
            datetime.fromisoformat(f"2025-03-02 {time}").replace(tzinfo=UTC),
            -1,
        )
        for device_id in times_by_device
        for time in times_by_device[device_id]
    ]
    scored_df = small.create_dataframe(
        spark, rows, "device_id BIGINT, timestamp TIMESTAMP, prediction DOUBLE"
    )
    assert collect_rows(reports.hourly_anomalies(scored_df)) == [
        {"device_id": 1, "hour": datetime(2025, 3, 2, 10), "anomaly_count": 3}
    ]


def test_threshold_uses_sample_stddev(spark):
    loss_df = create_loss_df(spark, [1] * 9 + [11])
    assert compute_summary_stats(loss_df, "loss").threshold() == pytest.approx(8.324555)
    assert (
        compute_summary_stats(create_loss_df(spark, [1, None]), "loss").threshold()
        is None
    )
    assert (
        compute_summary_stats(create_loss_df(spark, [0.1] * 1000), "loss").threshold()
        == 0.1
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 5, 10], [(0, 0, 5, 1), (1, 5, 10, 2)]),
        ([3, 3], [(0, 2.5, 3, 0), (1, 3, 3.5, 2)]),
        ([None], []),
    ],
)
def test_histogram_bin_edges(spark, values, bins):
    loss_df = create_loss_df(spark, values)
    histogram_df = histogram_from_stats(
        loss_df, "loss", compute_summary_stats(loss_df, "loss"), bins=2
    )
    assert sorted(map(tuple, histogram_df.collect())) == bins


def test_histogram_bins_include_lower_edge(spark):
    edges_df = create_loss_df(spark, [step / 50 for step in range(50)])
    assert {row.records for row in histogram(edges_df, "loss", 0, 1).collect()} == {1}


@pytest.mark.parametrize(("length", "count"), [(300, 290), (11, 1), (10, 0)])
def test_sliding_window_counts(spark, length, count):
    assert (
        series.build_sliding_windows(create_series_df(spark, length)).count() == count
    )
    assert (
        series.build_sliding_windows(
            create_series_df(spark, length), include_last=True
        ).count()
        == count + 1
    )


def test_get_latest_windows_applies_partial_limit_before_shuffle(spark):
    points_df = create_series_df(spark, 30).selectExpr(
        "value % 2 AS series_id", "measured_at", "value"
    )
    latest_df = series.get_latest_windows(points_df, width=3)
    assert "Partial" in get_executed_plan(latest_df)
    assert sorted(map(tuple, latest_df.collect())) == [
        (0, 11, 22, 24, 26),
        (1, 11, 23, 25, 27),
    ]


def test_merges_overlapping_windows(spark, any_limits):
    start_positions = [0, 10, 19, 29, *range(45, 140, 9), 200]
    flagged_df = small.create_dataframe(
        spark, [[pos] for pos in start_positions], "pos BIGINT"
    ).selectExpr(
        "*",
        "1L AS series_id",
        "pos AS measured_at",
        "pos + 9 AS end_time",
        "double(pos) AS loss",
    )
    ranges_df = series.merge_overlapping_windows(flagged_df).select(
        "start_pos", "end_pos", "flagged_windows"
    )
    expected = [(0, 9, 1), (10, 28, 2), (29, 38, 1), (45, 144, 11), (200, 209, 1)]
    assert sorted(map(tuple, ranges_df.collect())) == expected
