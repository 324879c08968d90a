import gzip
from types import SimpleNamespace

import pytest

from oddbeat import plans
from oddbeat.errors import OddbeatError
from oddbeat.session import overridden_settings
from oddbeat.sources import commits, json_lines, small
from oddbeat.sources.commits import AppendTable, UpsertTable, publish_table
from oddbeat.sources.tables import SCHEMAS, read_table
from oddbeat.sources.workspace import materialize, get_shared_root, resolve_work_dir
from tests.support.compare import assert_same_rows, collect_rows


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")

    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        table.commit(write_then_fail, 7)
    assert table.read().count() == 0
    table.write(spark.range(2), 7)
    table.write(spark.range(9), 7)
    assert sorted(map(tuple, table.read().collect())) == [(0, 7), (1, 7)]


def test_publish_overwrites_only_on_success_and_archives_previous_version(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    initial_df = publish_table(spark.range(3), path)
    publish_table(initial_df.union(initial_df), path)
    with pytest.raises(Exception, match="broken"):
        publish_table(
            spark.range(9).filter("if(id = 8, raise_error('broken'), true)"), path
        )
    assert spark.read.parquet(path).count() == 6
    assert spark.read.parquet(f"{tmp_path}/_superseded/table/1").count() == 3


def test_upserts_are_preserved_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_FULL_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), "key STRING, value INT", ["key"])
    snapshots = [{}]
    for value, key in enumerate(["old", None, "a", "a", None, "b", "a", "c"]):
        table.write(
            small.create_dataframe(spark, [(key, value)], table.schema), 10 * value
        )
        snapshots.append(snapshots[-1] | {key: value})
    for value, expected in enumerate(snapshots):
        assert dict(table.read(before=10 * value).collect()) == expected
    assert table.read().count() == 5 and len(table.read().inputFiles()) <= 5
    # Removing superseded commits does not change the table contents.
    monkeypatch.setattr(table, "commits", lambda: [40, 50, 60, 70])
    assert dict(table.read().collect()) == snapshots[-1]


def test_json_round_trip_preserves_values(spark, hostile_dir, tmp_path):
    raw_df = read_table(spark, hostile_dir, "raw_readings")
    raw_df = raw_df.unionByName(raw_df.limit(1).replace(raw_df.first().source_file, ""))
    output_dir = json_lines.write_records(raw_df, f"{tmp_path}/raw")
    restored_df = json_lines.read_records(spark, output_dir, SCHEMAS["raw_readings"])
    assert_same_rows(restored_df.select(raw_df.columns), collect_rows(raw_df))
    assert sorted(json_lines.read_records(spark, output_dir).columns) == sorted(
        raw_df.columns
    )


def test_unpartitioned_files_use_file_name_as_source_file(spark, tmp_path):
    (tmp_path / "one.json.gz").write_bytes(
        gzip.compress(b'{"device_id":1}\r\n\nnot json')
    )
    lines = json_lines.read_lines(spark, str(tmp_path)).collect()
    assert [line.line_text for line in lines] == ['{"device_id":1}', "", "not json"]
    assert {line.source_file for line in lines} == {"one.json.gz"}
    [audit] = plans.landing_file_audit(spark, "", landing_dir=str(tmp_path)).collect()
    assert (audit.readable_records, audit.blank_lines, audit.corrupt_lines) == (1, 1, 1)


def test_work_dir_and_checkpoints_use_configured_shared_directory(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": tmp_path,
    }
    with overridden_settings(spark, settings):
        assert resolve_work_dir(spark, None, "job").startswith(f"file:{tmp_path}/")
        materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_shared_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OddbeatError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
