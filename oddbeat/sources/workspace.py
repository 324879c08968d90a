"""Working directories and intermediate results on the cluster's shared storage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from oddbeat.errors import SettingError
from oddbeat.sources import files


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return files.qualify_path(spark, root)
    if not sc.master.startswith("local"):
        raise SettingError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddbeat-"))
    return sc.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None, prefix: str) -> str:
    """Return ``work_dir`` if set, otherwise a unique path under the shared root."""
    return work_dir or f"{get_shared_root(spark)}/oddbeat/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` under the shared root, so the result survives executor loss."""
    root = get_shared_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    # Spark reads the checkpoint directory setting only at application startup.
    if not f"{sc.getCheckpointDir()}/".startswith(f"{root}/"):
        sc.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table under ``folder`` or the shared root.

    Unlike a checkpoint, Parquet allows column pruning, which helps when many scans read few columns.
    """
    path = f"{resolve_work_dir(df.sparkSession, folder, 'table')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
