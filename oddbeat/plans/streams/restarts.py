"""Recovery scenarios that stop and resume the scoring stream to demonstrate restart guarantees.

A rerun in the same ``work_dir`` repeats the scenario with the lines added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, json_object_keys, lit, to_json
from pyspark.sql.types import StructType

from oddbeat.functions.sql_text import identifier
from oddbeat.models.registry import PRODUCTION, STAGING, StageRef, TableRegistry
from oddbeat.operators.arrivals import equal_split_rule
from oddbeat.operators.frames import aggregate
from oddbeat.operators.records import (
    parse_records,
    build_schema_from_types,
    to_raw_string_schema,
    infer_value_types,
)
from oddbeat.operators.scoring import score_lines
from oddbeat.plans.inputs import (
    PRODUCTION_FOREST,
    READING_FOREST,
    read_landed_lines,
    load_model,
)
from oddbeat.settings import MAX_FIELDS
from oddbeat.sources import small
from oddbeat.sources.schemas import get_or_create_schema
from oddbeat.sources.workspace import resolve_work_dir
from oddbeat.streaming.lifecycle import StreamGroup, run_until_caught_up
from oddbeat.streaming.replay import Replay
from oddbeat.streaming.sinks import ResultTable


def stream_restart_with_late_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_FOREST,
) -> DataFrame:
    """Deliver every second file while the stream is down, then resume without loss or duplicates.

    A third run finds no new data. ``run_no`` identifies the run that wrote each row.
    """
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    replay = Replay(
        read_landed_lines(spark, data_dir), work_dir, "place % 2", ["source_file"]
    )
    table = ResultTable(spark, f"{work_dir}/results")
    scored = score_lines(replay.stream(), load_model(spark, data_dir, model))
    for run_no in (1, 2, 3):
        replay.land(run_no - 1)
        output = scored.selectExpr(
            "line_id", "source_file", f"{run_no} AS run_no", "timestamp", "prediction"
        )
        run_until_caught_up(spark, table.appending(output))
    return table.snapshot()


def stream_model_swap_on_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model_name: str = READING_FOREST,
) -> DataFrame:
    """Promote the Staging version while a stream is running. It takes effect only on restart."""
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    source_registry = TableRegistry(spark, data_dir)
    registry = source_registry.copy_to(f"{work_dir}/registry")
    replay = Replay(read_landed_lines(spark, data_dir), work_dir, equal_split_rule(2))
    table = ResultTable(spark, f"{work_dir}/results")

    def score_with_production_version() -> DataFrame:
        version = registry.find(model_name, PRODUCTION)
        return score_lines(replay.stream(), registry.model_of(version.run)).selectExpr(
            "line_id", "source_file", f"{version.number} AS model_version", "prediction"
        )

    with StreamGroup(spark) as streams:
        streams.start(table.appending(score_with_production_version()))
        registry.promote(source_registry.find(model_name, STAGING))
        replay.land(0)
        streams.catch_up()
    replay.land(1)
    run_until_caught_up(spark, table.appending(score_with_production_version()))
    return table.snapshot()


def stream_schema_kept_on_restart(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Infer the schema from the first file, reuse it on restart and keep new fields as rescued data.

    Returns the number of values per key stored in a schema column and in the rescued data.
    """
    work_dir = resolve_work_dir(spark, work_dir, "stream")
    replay = Replay(read_landed_lines(spark, data_dir), work_dir, "least(place, 1)")
    table = ResultTable(spark, f"{work_dir}/records")
    for batch_index in (0, 1):
        replay.land(batch_index)
        schema = get_or_create_schema(
            spark,
            f"{table.folder}/input",
            lambda: _infer_string_schema(replay.landed()),
        )
        records = parse_records(replay.stream(), schema, rescue=True).drop("line_text")
        run_until_caught_up(spark, table.appending(records))
    return _count_values_per_key(table.snapshot(), schema)


def _infer_string_schema(lines: DataFrame) -> StructType:
    fields = infer_value_types(lines).select("field").distinct()
    keys = small.collect_bounded(fields, MAX_FIELDS.of(lines.sparkSession), "fields")
    return build_schema_from_types(dict.fromkeys(keys["field"].to_pylist(), "string"))


def _count_values_per_key(records: DataFrame, schema: StructType) -> DataFrame:
    raw_struct = expr(f"struct({', '.join(map(identifier, schema.names))})").cast(
        to_raw_string_schema(schema)
    )
    non_null_keys = json_object_keys(to_json(raw_struct, {"ignoreNullFields": "true"}))
    schema_keys = records.select(explode(non_null_keys), lit(True))
    rescued_keys = records.filter("NOT is_corrupt").selectExpr(
        "explode(rescued.field)", "false"
    )
    all_keys = (
        rescued_keys.union(schema_keys)
        .toDF("field", "in_schema")
        .filter("field IS NOT NULL")
    )
    return aggregate(
        all_keys,
        ["field", "in_schema"],
        column_values="count_if(in_schema)",
        rescued_values="count_if(NOT in_schema)",
    )
