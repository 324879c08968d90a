"""Helpers for reading corpus tables and materialising intermediate tables on shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from oddbeat.session import overridden_settings
from oddbeat.settings import IntSetting
from oddbeat.sources import workspace

# Row limit for broadcasting a narrow numeric lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = IntSetting("spark.oddbeat.maxBroadcastRows", 300_000)

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 2**27
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Larger scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = (
        size <= _ROW_GROUP_BYTES * num_cores / 2
        and len(df.inputFiles()) <= num_cores / 2
    )
    return df.repartition(num_cores) if is_small else df


def stored(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Materialise ``df`` with :func:`workspace.stored` and delete its shuffle files immediately."""
    with overridden_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return workspace.stored(df, directory)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary directory on shared storage and delete it on exit."""
    path = spark._jvm.org.apache.hadoop.fs.Path(
        workspace.resolve_work_dir(spark, None, "scratch")
    )
    try:
        yield path.toString()
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it is within the row limit.

    Larger tables use a shuffle join. Because the table is materialised, that join has a plain
    exchange on both sides, which adaptive query execution needs to split skewed partitions.
    """
    max_rows = MAX_BROADCAST_ROWS.of(df.sparkSession)
    return broadcast(df) if df.count() <= max_rows else df
