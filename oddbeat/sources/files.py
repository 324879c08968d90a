"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from oddbeat.settings import MAX_BATCH_BYTES


def _to_hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _pending_path(folder: str) -> str:
    return f"{folder}/_pending-{uuid.uuid4().hex}"


def stream_reader(spark: SparkSession, **options) -> DataStreamReader:
    """Return a file stream reader that ingests every new file, regardless of modification time.

    By default, Spark silently skips files that are a week older than the newest it has seen. Batch
    size is limited in bytes unless ``maxFilesPerTrigger`` is set. Options set to None are ignored.
    """
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    if "maxFilesPerTrigger" not in reader_options:
        reader_options.setdefault("maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark))
    return spark.readStream.options(**{"maxFileAge": "36500d"} | reader_options)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way in any application."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those that Spark's readers treat as hidden."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Publish a staged file or folder with a single rename. Never overwrites ``target_path``."""
    fs, hadoop_path = _locate(spark, target_path)
    if fs.exists(hadoop_path):
        raise FileExistsError(target_path)
    if not fs.rename(_to_hadoop_path(spark, staging_path), hadoop_path):
        raise OSError(f"could not rename {staging_path} to {target_path}")


def create_if_absent(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> str:
    """If ``name`` is not in ``folder``, call ``write_fn`` on a staging path and publish it."""
    target_path = f"{folder}/{name}"
    if not exists(spark, target_path):
        staging_path = _pending_path(folder)
        write_fn(staging_path)
        publish(spark, staging_path, target_path)
    return target_path


def replace(spark: SparkSession, folder: str, write_fn: Callable[[str], None]) -> str:
    """Replace ``folder`` with what ``write_fn`` writes to a staging path, and return ``folder``.

    ``write_fn`` may read the existing data, which is left intact if it fails. Nothing is deleted:
    the previous version is archived next to the folder as ``_superseded/<name>/<version>``.
    """
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    staging_path = _pending_path(parent)
    archive_dir = f"{parent}/_superseded/{name}"
    write_fn(staging_path)
    if exists(spark, folder):
        make_folder(spark, archive_dir)
        version = max(map(int, list_visible_names(spark, archive_dir)), default=0) + 1
        publish(spark, folder, f"{archive_dir}/{version}")
    publish(spark, staging_path, folder)
    return folder


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically."""
    staging_path = _pending_path(folder)
    fs, hadoop_path = _locate(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
