"""End-to-end pipeline from raw device files to the hourly report."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.models.registry import PRODUCTION, FolderRegistry
from oddbeat.operators.features import with_features
from oddbeat.operators.reports import hourly_activity
from oddbeat.plans.ingest.labelled import write_labelled_files, load_raw_files
from oddbeat.plans.inputs import READING_FOREST
from oddbeat.plans.training.forests import train_and_save
from oddbeat.sources import json_lines
from oddbeat.sources.tables import SCHEMAS
from oddbeat.sources.workspace import resolve_work_dir
from oddbeat.streaming.lifecycle import run_until_caught_up
from oddbeat.streaming.sinks import ResultTable


def raw_files_to_hourly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    raw_dir: str | None = None,
    model_name: str = READING_FOREST,
    more_than: int = 0,
    **forest_params,
) -> DataFrame:
    """Label the raw files, train and promote a forest, score them as a stream, and report by hour.

    Reads raw files from ``raw_dir`` if given, otherwise from the archive. Intermediate outputs are
    written to ``work_dir``, whose ``labelled`` subdirectory is the stream's landing directory. A
    rerun trains the next model version and writes to a separate result table. ``forest_params``
    are passed to :class:`IsolationForest`.
    """
    work_dir = resolve_work_dir(spark, work_dir, "end-to-end")
    landing_dir = f"{work_dir}/labelled"
    labelled_df = write_labelled_files(
        landing_dir, load_raw_files(spark, data_dir, work_dir, raw_dir)
    )

    registry = FolderRegistry(spark, f"{work_dir}/registry")
    trained = train_and_save(with_features(labelled_df), registry, **forest_params)
    version = registry.promote(registry.register(model_name, trained.run))

    stream_df = json_lines.stream_records(
        spark, landing_dir, SCHEMAS["labelled_readings"]
    )
    scored_df = registry.load(model_name, PRODUCTION).transform(
        with_features(stream_df)
    )
    table = ResultTable(spark, f"{work_dir}/results/{version.run.run_id}")
    run_until_caught_up(spark, table.appending(scored_df))
    return hourly_activity(table.snapshot(), more_than).orderBy("hour", "device_id")
