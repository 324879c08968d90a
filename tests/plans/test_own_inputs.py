"""Test jobs with user-supplied files and models."""

import json
import math
from collections import Counter

import pytest

from oddbeat import plans
from oddbeat.errors import SettingError
from oddbeat.models.detector import FunctionDetector
from oddbeat.models.registry import FolderRegistry
from oddbeat.plans.inputs import PRODUCTION_FOREST, load_model
from oddbeat.plans.scoring.batch import EFFORT_RULE
from oddbeat.plans.streams.tables import NEW_COLUMNS, repair_results
from oddbeat.readings import RAW_SIGNALS
from oddbeat.session import overridden_settings
from oddbeat.sources import json_lines, small
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows, query_duckdb
from tests.support.growing import WALK, upload
from tests.support.hostile import TIGHT_LIMITS


def test_label_and_train_from_archived_files(spark, medium_dir, tmp_path):
    rows = collect_rows(
        plans.label_and_train_from_folder(spark, medium_dir, work_dir=str(tmp_path))
    )
    row_counts = Counter(row["source_file"] for row in rows)
    anomaly_counts = Counter(row["source_file"] for row in rows if row["anomaly"] == -1)
    assert anomaly_counts == +Counter(
        {name: count // 200 for name, count in row_counts.items()}
    )

    def restore_original_record(row):
        factor = 2 if row["anomaly"] == -1 else 1
        signal_1 = row["signal_1"]
        signal_2 = row["signal_2"]
        restored = {
            "signal_1": signal_1 and signal_1 / factor,
            "signal_2": signal_2 and signal_2 * factor,
        }
        return (
            dict(list(row.items())[:5])
            | restored
            | {"is_complete": row["subset"] != "unused"}
        )

    columns = ", ".join(restore_original_record(rows[0]))
    expected = query_duckdb(
        medium_dir, f"SELECT {columns} FROM landed_records WHERE NOT is_corrupt"
    )
    assert_same_rows(list(map(restore_original_record, rows)), expected)
    subset_counts = Counter(row["subset"] for row in rows if row["score"] is not None)
    assert subset_counts.total() == sum(row["is_complete"] for row in expected)
    assert (
        subset_counts["test"] == math.ceil(subset_counts.total() / 4)
        and by_hand.roc_auc(rows) > 0.9
    )
    run = FolderRegistry(spark, f"{tmp_path}/registry").find("reading_forest").run
    assert {row["threshold"] for row in rows} == {run.threshold}


def test_custom_raw_and_labelled_directories(spark, tmp_path):
    raw_dir = tmp_path / "uploads"
    base_record = {"timestamp": "2025-03-08 10:00:00.5"}
    lines = [
        json.dumps(base_record | dict(zip(RAW_SIGNALS, (i, i % 7, 5))))
        for i in range(200)
    ]
    upload(raw_dir, "a.json.gz", *lines, *lines[:1] * 200, "broken {")
    options = {"work_dir": str(tmp_path), "trees": 10}
    input_options = {"raw_dir": str(raw_dir), "measures": list(RAW_SIGNALS)}
    first_run = collect_rows(
        plans.label_and_train_from_folder(spark, "", **input_options, **options)
    )
    assert Counter(row["anomaly"] for row in first_run) == {1: 398, -1: 2}
    with overridden_settings(spark, TIGHT_LIMITS):
        assert_same_rows(
            plans.label_and_train_from_folder(spark, "", **input_options, **options),
            first_run,
        )

    plans.prepare_labelled_files(
        spark, "", work_dir=str(tmp_path), raw_dir=str(raw_dir)
    )
    labelled_dir = f"{tmp_path}/labelled"
    metrics_df = plans.train_and_register_forest(
        spark, "", labelled_dir=labelled_dir, **options
    )
    assert sorted(row.records for row in metrics_df.collect()) == [100, 100, 100, 300]
    assert [path.name for path in raw_dir.iterdir()] == ["a.json.gz"]


def test_skips_scoring_with_too_few_rows(spark, tmp_path):
    upload(tmp_path, "a.gz", WALK, WALK, "{}")
    rows = collect_rows(
        plans.label_and_train_from_folder(spark, "", raw_dir=str(tmp_path))
    )
    assert sorted(row["subset"] for row in rows) == ["test", "train", "unused"]
    assert {
        row[name] for row in rows for name in ("score", "threshold", "prediction")
    } == {None}


def test_loads_function_model_by_name_and_stage(spark, hostile_dir, tmp_path):
    registry = FolderRegistry(spark, str(tmp_path))
    run = registry.promote(
        registry.register("rule", registry.save_run(EFFORT_RULE))
    ).run
    run_metadata = registry.record_of(run.run_id)["run"]
    assert run_metadata["outputs"] == [["score", "double"], ["prediction", "double"]]
    actual_df = plans.score_with_any_flavor(
        spark, hostile_dir, registry_dir=str(tmp_path)
    )
    expected_df = plans.custom_model_scoring(spark, hostile_dir)
    columns = ["reading_id", "prediction"]
    assert_same_rows(
        actual_df.select(columns), collect_rows(expected_df.select(columns))
    )
    with pytest.raises(SettingError, match="top level"):
        registry.save_run(
            FunctionDetector(["signal_1"], 1, lambda features: features[:, 0])
        )


def test_recovery_uses_first_compatible_key_and_is_idempotent(
    spark, hostile_dir, tmp_path
):
    drifted_fields = {
        "signal_1": "2,5",
        "SIGNAL_1": "x",
        "Signal_1": "300",
        "sIGNAL_1": 7,
        "SIGNAL_2": 1,
    }
    extra_fields = {"firmware": [1], "battery": "low", "Battery": 1, "DEVICE_ID": 4}
    upload(
        tmp_path / "in",
        "a.gz",
        json.dumps(json.loads(WALK) | drifted_fields | extra_fields),
    )
    options = {"work_dir": str(tmp_path), "landing_dir": f"{tmp_path}/in"}
    [row] = plans.recover_rescued_fields(spark, hostile_dir, **options).collect()
    assert row[1:-1] == (4, 300, 3, 6000, "[1]", None, None, 1)
    assert row[-1] == [
        "Battery",
        "SIGNAL_1",
        "SIGNAL_2",
        "battery",
        "sIGNAL_1",
        "signal_1",
    ]
    repaired_df = spark.read.parquet(f"{tmp_path}/repaired")
    model = load_model(spark, hostile_dir, PRODUCTION_FOREST)
    assert_same_rows(
        repair_results(repaired_df, model, NEW_COLUMNS), collect_rows(repaired_df)
    )


@pytest.mark.parametrize("part_rows", [1, 1000])
def test_preserves_byte_order_mark_for_any_part_size(
    spark, tmp_path, monkeypatch, part_rows
):
    monkeypatch.setattr(json_lines, "_MAX_PART_ROWS", part_rows)
    bom_line = "\N{BYTE ORDER MARK}" + WALK
    schema = "line_id BIGINT, source_file STRING, line_text STRING"
    lines_df = small.create_dataframe(
        spark, [(i, "a", bom_line) for i in range(3)], schema
    )
    json_lines.lines_writer(lines_df).save(f"{tmp_path}/files")
    restored_df = json_lines.read_lines(spark, f"{tmp_path}/files").filter(
        "line_text != ''"
    )
    assert [row.line_text for row in restored_df.collect()] == [bom_line] * 3
