import gzip
import json
import os

import pytest

from oddbeat import cli, plans
from oddbeat.streaming.sinks import ResultTable
from tests.support.growing import ABSURD, WALK, upload


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_jobs_command_lists_all_jobs(capsys):
    cli.main(["jobs"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == plans.__all__


def test_run_applies_options_and_writes_output(spark, small_dir, tmp_path):
    output_path = f"{tmp_path}/windows"
    cli.main(
        [
            "run",
            "sliding_windows",
            "--data",
            small_dir,
            "--set=width=3",
            "--output",
            output_path,
        ]
    )
    assert len(spark.read.parquet(output_path).first().window_values) == 3


@pytest.mark.parametrize(
    ("job", "option", "message"),
    [
        ("prediction_review", "--set=model=('nope','Staging')", "no version of 'nope'"),
        ("prediction_review", "--set=colour=red", "unexpected keyword"),
        ("fit_forest_scores", "--set=tress=5", "'tress' is not one of the settings"),
        ("fit_forest_scores", "--set=trees=0", "trees: 0 is not a positive"),
        ("fit_forest_scores", "--set=contamination=5", "contamination: a share must"),
        ("split_train_test", "--set=test_share=25", "a share must lie between 0 and 1"),
        ("split_train_test", "--data=/nowhere", "Path does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(small_dir, job, option, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(["run", job, "--data", small_dir, option])


def test_watch_scores_each_uploaded_file_exactly_once(spark, small_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    table_path = f"{tmp_path}/table"
    landing_dir.mkdir()
    # Synthetic readings: a normal walk and an extreme outlier.
    for name, (calories, miles, steps) in {
        "a.gz": (300, 3, 6000),
        "b.gz": (9e4, 0, 65535),
    }.items():
        signals = {"signal_1": calories, "signal_2": miles, "signal_3": steps}
        line = json.dumps(
            {"timestamp": "2025-03-08 10:00:00.5", "firmware": 2, **signals}
        )
        (landing_dir / name).write_bytes(gzip.compress(line.encode()))
        if name == "b.gz":
            # Simulate a late-arriving file that retains its old modification time.
            os.utime(landing_dir / name, (1e9, 1e9))
        path_args = [
            f"--landing={landing_dir}",
            f"--registry={small_dir}",
            f"--table={table_path}",
        ]
        cli.main(["watch", "--once", *path_args])
    snapshot_df = ResultTable(spark, table_path).snapshot()
    result_df = snapshot_df.select("source_file", "prediction", "_rescued_data")
    assert sorted(map(tuple, result_df.collect())) == [
        ("a.gz", 1, '{"firmware":"2"}'),
        ("b.gz", -1, '{"firmware":"2"}'),
    ]


def test_watch_prints_counts_and_records_corrupt_files(
    spark, small_dir, tmp_path, capsys
):
    upload(tmp_path / "landing", "whole.gz", WALK, ABSURD)
    # Deliberately truncate the file before its first record.
    truncated_path = upload(tmp_path / "landing", "cut.gz", WALK)
    truncated_path.write_bytes(truncated_path.read_bytes()[:11])
    path_args = [
        f"--landing={truncated_path.parent}",
        f"--registry={small_dir}",
        f"--table={tmp_path}/table",
    ]
    cli.main(["watch", "--once", "--skip-damaged", *path_args])
    assert list(json.loads(capsys.readouterr().out).values()) == [2, 1, 1, 0]
    [corrupt_file] = (
        ResultTable(spark, f"{tmp_path}/table/damaged_files").snapshot().collect()
    )
    assert corrupt_file.path.endswith("cut.gz")
