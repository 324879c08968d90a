"""Test physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from oddbeat import plans
from oddbeat.operators.frames import aggregate
from oddbeat.plans.evaluation import versions
from oddbeat.session import overridden_settings
from oddbeat.sources import json_lines
from oddbeat.sources.tables import read_rebalanced
from oddbeat.sources.workspace import materialize
from tests.support.compare import get_executed_plan

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    "job",
    [
        plans.rescue_drifted_fields,
        plans.top_anomalies_per_device,
        plans.window_reconstruction_loss,
        plans.series_anomaly_ranges,
    ],
)
def test_generated_methods_stay_below_jit_size_limit(spark, small_dir, capsys, job):
    with overridden_settings(spark, {"spark.sql.adaptive.enabled": False}):
        job(spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_typical_series_use_single_shuffle_and_pruned_scan(spark, small_dir):
    plan = get_executed_plan(plans.window_reconstruction_loss(spark, small_dir))
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert "PushedFilters: [IsNotNull(series_id)" in plan and "received_at" not in plan


def test_scores_table_with_many_splits_without_shuffle(spark, medium_dir):
    with overridden_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert "Exchange" not in get_executed_plan(
            plans.prediction_review(spark, medium_dir)
        )


def test_repartitions_when_splits_share_one_row_group(spark, medium_dir):
    with overridden_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert "Exchange" in get_executed_plan(
            read_rebalanced(spark, medium_dir, "labelled_readings")
        )


def test_filter_does_not_duplicate_regex_matching_or_scoring(spark, small_dir):
    plan = get_executed_plan(plans.top_anomalies_per_device(spark, small_dir))
    assert plan.count("regexp_replace(") == plan.count("ArrowEvalPython") == 1
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_leaderboard_scores_all_forests_in_one_arrow_eval(
    spark, small_dir, monkeypatch
):
    captured_plans = []

    def materialize_spy(df):
        captured_plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(versions, "materialize", materialize_spy)
    plans.model_version_leaderboard(spark, small_dir)
    [plan] = captured_plans
    assert plan.count("ArrowEvalPython") == 1 and plan.count("anomaly_score(") == 4


def test_large_source_file_is_read_back_by_multiple_tasks(spark, tmp_path):
    df = spark.range(60_000).selectExpr(
        "id", "string(if(id < 40000, 99, id % 7)) AS source_file"
    )
    partitioned_df = json_lines.repartition_by_file(df)
    part_rows = json_lines.compute_file_stats(df).part_rows
    output_dir = json_lines.write_records(
        partitioned_df, f"{tmp_path}/files", part_rows
    )
    lines_df = json_lines.read_lines(spark, output_dir).withColumn(
        "task", spark_partition_id()
    )
    task_counts = aggregate(
        lines_df, ["task"], rows="count_if(source_file = '99')"
    ).collect()
    assert (
        sum(task.rows for task in task_counts)
        == 40_000
        > 1.25 * max(task.rows for task in task_counts)
    )
