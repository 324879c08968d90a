"""Jobs that generate labelled readings and prepare them for training."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from oddbeat.errors import VerificationError
from oddbeat.functions.times import parse_event_time
from oddbeat.operators.audits import audit_labelled_files
from oddbeat.operators.features import HAS_COMPLETE_FEATURES, select_signals
from oddbeat.operators.labelling import inject_outliers
from oddbeat.operators.sampling import SamplingIndex, with_train_test_split
from oddbeat.operators.uploads import parse_uploaded_readings
from oddbeat.plans.inputs import load_labelled_features
from oddbeat.readings import FEATURES, RAW_SIGNALS, SIGNALS
from oddbeat.sources import json_lines
from oddbeat.sources.commits import publish_table
from oddbeat.sources.tables import SCHEMAS, read_table
from oddbeat.sources.workspace import resolve_work_dir


class ReadingFiles(NamedTuple):
    """Readings from JSON files, with file statistics and an ID table that avoids reparsing them."""

    readings: DataFrame
    ids: DataFrame
    volume: json_lines.FileStats


def prepare_labelled_files(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    raw_dir: str | None = None,
    outlier_share: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Convert raw device files to labelled JSON files by injecting outliers into each file.

    Returns the readings as read back from the ``labelled`` subdirectory of ``work_dir``. A rerun
    overwrites that directory. See :func:`load_raw_files` for ``raw_dir``.
    """
    work_dir = resolve_work_dir(spark, work_dir, "labelling")
    raw_files = load_raw_files(spark, data_dir, work_dir, raw_dir)
    return write_labelled_files(
        f"{work_dir}/labelled", raw_files, outlier_share, seed
    ).selectExpr(
        "reading_id",
        "source_file",
        "timestamp",
        f"{parse_event_time('timestamp')} AS event_time",
        "device_id",
        *SIGNALS,
        "anomaly",
    )


def load_raw_files(
    spark: SparkSession, data_dir: str, work_dir: str, raw_dir: str | None
) -> ReadingFiles:
    """Load JSON files from ``raw_dir`` if given, otherwise from an export of ``raw_readings``."""
    if raw_dir:
        return load_uploaded_files(spark, raw_dir, list(RAW_SIGNALS))
    exported = export_table(spark, data_dir, "raw_readings", f"{work_dir}/raw")
    return exported._replace(readings=select_signals(exported.readings))


def load_uploaded_files(
    spark: SparkSession, input_dir: str, signal_cols: Sequence[str] = SIGNALS
) -> ReadingFiles:
    """Load user-supplied JSON files in the format accepted by :func:`parse_uploaded_readings`."""
    readings_df = parse_uploaded_readings(
        json_lines.read_lines(spark, input_dir), signal_cols
    )
    return ReadingFiles(
        readings_df, readings_df, json_lines.compute_file_stats(readings_df)
    )


def export_table(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> ReadingFiles:
    """Export a table of archived readings to JSON, recreating its source files."""
    table_df = read_table(spark, data_dir, table_name)
    file_stats = json_lines.compute_file_stats(table_df)
    json_lines.write_records(
        json_lines.repartition_by_file(table_df), output_dir, file_stats.part_rows
    )
    return ReadingFiles(
        json_lines.read_records(spark, output_dir, SCHEMAS[table_name]),
        table_df,
        file_stats,
    )


def write_labelled_files(
    output_dir: str,
    raw_files: ReadingFiles,
    outlier_share: float = 0.005,
    seed: int = 42,
) -> DataFrame:
    """Write labelled JSON files, verify the row count, and return the rows read back."""
    sampling_index = SamplingIndex(raw_files.ids, raw_files.volume.file_sizes)
    labelled_df = inject_outliers(
        raw_files.readings, outlier_share, seed=seed, census=sampling_index
    )
    json_lines.write_records(labelled_df, output_dir, raw_files.volume.part_rows)
    written_df = json_lines.read_records(
        labelled_df.sparkSession, output_dir, SCHEMAS["labelled_readings"]
    )
    if (
        row_count := written_df.filter("anomaly IS NOT NULL").count()
    ) != raw_files.volume.rows:
        raise VerificationError(
            f"labelled {raw_files.volume.rows:,} readings, but read back {row_count:,}"
        )
    return written_df


def validate_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each labelled file before training: invalid values, duplicates, labels and time range."""
    return audit_labelled_files(read_table(spark, data_dir, "labelled_readings"))


def build_feature_table(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write a table with each labelled reading's four features, label and completeness flag."""
    features_df = load_labelled_features(spark, data_dir).selectExpr(
        "reading_id", *FEATURES, "anomaly", f"{HAS_COMPLETE_FEATURES} AS is_complete"
    )
    return publish_table(
        features_df, f"{resolve_work_dir(spark, work_dir, 'features')}/features"
    )


def split_train_test(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.25, seed: int = 123
) -> DataFrame:
    """Assign labelled readings to 'train' or 'test' with a reproducible, exact-size random split."""
    labels_df = read_table(spark, data_dir, "labelled_readings").select(
        "reading_id", "anomaly"
    )
    return with_train_test_split(labels_df, "reading_id", test_share, seed)
