"""Input table readers. Each table is a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from oddbeat.sources import files

SCHEMAS = {
    "raw_readings": (
        "reading_id BIGINT, source_file STRING, timestamp STRING, device_id BIGINT, "
        "user_id BIGINT, calories_burnt DOUBLE, miles_walked DOUBLE, num_steps BIGINT, "
        "diagnostics STRING"
    ),
    "labelled_readings": (
        "reading_id BIGINT, source_file STRING, timestamp STRING, device_id BIGINT, "
        "signal_1 DOUBLE, signal_2 DOUBLE, signal_3 BIGINT, anomaly BIGINT"
    ),
    "landing_lines": "line_id BIGINT, source_file STRING, landed_at TIMESTAMP, line_text STRING",
    "bus_messages": "sequence_no BIGINT, shard INT, enqueued_at TIMESTAMP, body BINARY",
    "series_points": "series_id BIGINT, measured_at TIMESTAMP, value DOUBLE, received_at TIMESTAMP",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_rebalanced(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with enough parallelism for expensive per-row work.

    A table with too few input splits to keep all cores busy is repartitioned. A large table has
    enough splits and is not shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    return _repartition_across_cores(df) if _is_underpartitioned(df) else df


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table in place as a stream, picking up files that are added later."""
    path = f"{data_dir}/{table_name}.parquet"
    if not files.is_folder(spark, path):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table_name}}}.parquet"
    stream_df = files.stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)
    needs_repartition = _is_underpartitioned(read_table(spark, data_dir, table_name))
    return _repartition_across_cores(stream_df) if needs_repartition else stream_df


def _is_underpartitioned(df: DataFrame) -> bool:
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_splits <= num_cores / 2:
        return True
    if num_splits > 2 * num_cores:
        return False
    # A split without a row group is empty. Counting rows reads only the Parquet footers.
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts, default=0) * num_cores > 2 * sum(row_counts)


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    # Hash partitioning on a unique ID, if there is one, avoids the local sort that round-robin needs.
    id_cols = [name for name in df.columns if name in ("reading_id", "line_id")]
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *id_cols)
