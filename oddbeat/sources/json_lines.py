"""Readers and writers for gzip JSON Lines datasets partitioned as ``source_file=<name>``.

Gzip is not splittable, so a large source file is stored as several part files for parallel reads.
The readers also accept folders of raw device uploads, where ``source_file`` is the file name.
"""

import gzip
import io
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from oddbeat.operators.groups import count_by_group
from oddbeat.settings import MAX_FILE_BYTES
from oddbeat.sources import files
from oddbeat.sources.workspace import materialize

_MIN_PART_ROWS = 5_000
_MAX_PART_ROWS = 1_000_000
# Spark's partition directory name for an empty partition value.
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_IS_PART_FILE = "_metadata.file_path LIKE '%/source_file=%'"


def repartition_by_file(rows: DataFrame) -> DataFrame:
    """Rebalance into evenly sized partitions, colocating each source file's rows where they fit."""
    return rows.hint("rebalance", "source_file")


class FileStats(NamedTuple):
    """Total row count, target rows per part file, and row count per source file."""

    rows: int
    part_rows: int
    file_sizes: DataFrame


def compute_file_stats(rows: DataFrame) -> FileStats:
    """Count rows per source file in one pass, and derive the part file size from the average.

    Spark packs the largest part files of a folder into the same task. If those of a huge source
    file were much larger than the rest, one task would read most of it.
    """
    counts_df = materialize(count_by_group(rows, ["source_file"]))
    total_rows, num_files = counts_df.selectExpr(
        "coalesce(sum(group_size), 0)", "count(*)"
    ).first()
    num_parts = max(num_files, rows.sparkSession.sparkContext.defaultParallelism)
    return FileStats(
        total_rows,
        min(max(total_rows // num_parts, _MIN_PART_ROWS), _MAX_PART_ROWS),
        counts_df,
    )


def write_records(
    rows: DataFrame, folder: str, rows_per_part: int = _MAX_PART_ROWS
) -> str:
    """Overwrite ``folder`` with ``rows`` as JSON records, and return the folder."""
    writer = _partitioned_writer(rows, rows_per_part).option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    return files.replace(rows.sparkSession, folder, writer.json)


def lines_writer(lines_df: DataFrame, *outer_partition_cols: str) -> DataFrameWriter:
    """Return a writer that restores archived ``line_text`` to text files, valid JSON or not."""
    # Readers strip a byte-order mark at the start of a part file, so precede each with a blank line.
    text_expr = r"if(startswith(line_text, '\ufeff'), '\n' || line_text, line_text)"
    partitioned_df = repartition_by_file(lines_df).selectExpr(
        *outer_partition_cols, "source_file", text_expr
    )
    output_df = partitioned_df.toDF(*outer_partition_cols, "source_file", "value")
    return _partitioned_writer(
        output_df, compute_file_stats(lines_df).part_rows, *outer_partition_cols
    ).format("text")


def read_records(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read well-formed records. If ``schema`` is omitted, it is inferred in an extra pass."""
    return _with_source_file(spark.read.json(folder, schema))


def stream_records(
    spark: SparkSession, folder: str, schema: str, **options
) -> DataFrame:
    """Streaming version of :func:`read_records` that picks up new files."""
    return _with_source_file(files.stream_reader(spark, **options).json(folder, schema))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw text as ``source_file``, ``landed_at`` and ``line_text``.

    A large uploaded file is decompressed by a single task, after which its lines are repartitioned.
    """
    # An explicit schema prevents a partition value such as 007 from being inferred as a number.
    if files.has_glob_match(spark, f"{folder}/source_file=*"):
        return _to_lines(
            spark.read.schema("value STRING, source_file STRING").text(folder)
        )
    return _to_rebalanced_lines(spark.read.text(folder, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Streaming version of :func:`read_lines` that picks up new files."""
    reader = files.stream_reader(spark, **options)
    return _to_rebalanced_lines(reader.text(folder, recursiveFileLookup=True))


def stream_corrupt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` and ``error`` of each incoming gzip file that is corrupt or truncated."""

    @arrow_udf("string")
    def gzip_error(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_gzip_error(content.as_py()) for content in contents], pa.string()
        )

    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = files.stream_reader(spark, pathGlobFilter="*.gz", recursiveFileLookup=True)
    error_col = gzip_error.asNondeterministic()("content").alias("error")
    return reader.load(folder, "binaryFile", schema).select("path", error_col).dropna()


def _gzip_error(content: bytes) -> str | None:
    try:
        with gzip.open(io.BytesIO(content)) as gzip_file:
            gzip_file.seek(0, io.SEEK_END)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        return str(error)
    return None


def _partitioned_writer(
    rows: DataFrame, rows_per_part: int, *outer_partition_cols: str
) -> DataFrameWriter:
    writer = rows.write.partitionBy(*outer_partition_cols, "source_file")
    return writer.options(compression="gzip", maxRecordsPerFile=rows_per_part)


def _to_rebalanced_lines(df: DataFrame) -> DataFrame:
    # A filter on file metadata prunes whole files, so each is still read only once.
    spark = df.sparkSession
    is_large = expr(
        f"_metadata.file_size > {MAX_FILE_BYTES.of(spark)} AND NOT {_IS_PART_FILE}"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = _to_lines(df.filter(is_large)).repartition(num_partitions)
    return _to_lines(df.filter(~is_large)).union(repartitioned_df)


def _to_lines(df: DataFrame) -> DataFrame:
    timestamped_df = df.selectExpr("*", "_metadata.file_modification_time AS landed_at")
    return _with_source_file(timestamped_df).selectExpr(
        "source_file", "landed_at", "value AS line_text"
    )


def _with_source_file(df: DataFrame) -> DataFrame:
    # Decode twice: the name is escaped once as a partition value, and again as part of a URI.
    partition_expr = f"regexp_extract(_metadata.file_path, '/source_file=(?:{_DEFAULT_PARTITION_NAME}|([^/]*))/')"
    for _ in range(2):
        partition_expr = f"url_decode(replace({partition_expr}, '+', '%2B'))"
    name_expr = f"if({_IS_PART_FILE}, {partition_expr}, _metadata.file_name)"
    if "source_file" in df.columns:
        name_expr = f"coalesce(string(source_file), {name_expr})"
    return df.withColumn("source_file", expr(name_expr))
