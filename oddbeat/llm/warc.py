"""Web archives (WARC): writing pages, making whole-file gzip archives seekable, reading records.

A single-stream gzip archive is not splittable, so one task must read it sequentially.
Normalisation does this once, rewriting every record as a separate gzip member and storing the
offsets in a sidecar index. Tasks can then read only the records they need, in parallel.
"""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    left,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from oddbeat.llm import warc_files
from oddbeat.llm.columns import quoted_col
from oddbeat.llm.tables import scratch_folder, stored
from oddbeat.llm.wide_join import join_wide
from oddbeat.sources import files

PAGE_ID = "Page-ID"
REFERRED_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**23
_STRETCH_BYTES = 2**20
_TASK_BYTES = 2**26
_SUMMARY_SCHEMA = pa.schema(
    {
        "source": "utf8",
        "archive": "utf8",
        "records": "int64",
        "bytes": "int64",
        "error": "utf8",
    }
)
_RECORD_SCHEMA = pa.schema(
    {"warc_header": "utf8", "http_header": "utf8", "payload": "binary"}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per page to a new directory, as one gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. Only digests are
    aggregated to find duplicates.

    Null HTML becomes an empty payload, and the header field of a null id or URL is omitted. Spaces
    and line breaks in URLs are percent-encoded. Rows that share the smallest id are all responses,
    and null ids sort last. Other columns are ignored. Empty input writes no records.
    """
    payload = coalesce(quoted_col(html_col), lit(""))
    hashed_pages = pages.select(
        quoted_col(id_col).alias("page_id"),
        quoted_col(url_col).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with scratch_folder(pages.sparkSession) as scratch:
        records = join_wide(
            hashed_pages, stored(duplicates, scratch), ["digest"], keep_unmatched=True
        )
        writer = records.select(_build_record(captured_at or datetime.now(UTC))).write
        writer.option("zlib.compress.level", "BEST_SPEED").text(
            output_dir, compression="gzip", lineSep=warc_files.BLANK_LINE.decode()
        )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite the archives in ``source`` with one gzip member per record, and index them.

    Source files may be single-stream gzip, multi-stream gzip or uncompressed. Each task holds one
    record in memory at a time. Each file produces ``<name>.warc.gz`` and ``<name>.warc.gz.idx`` in
    ``target``. Returns one row per file: ``source``, ``archive``, ``records``, ``bytes`` and
    ``error``. If a file is corrupt, the records before the corruption are kept and ``error``
    describes the failure.
    """
    files.make_folder(spark, target)
    target_uri = quote(files.qualify_path(spark, target), safe="/:@")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                warc_files.normalise_archive(uri, target_uri, level)
                for uri in batch[0].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)

    # With the content column pruned, binaryFile only lists files and partitions them by size.
    source_files = spark.read.format("binaryFile").load(
        source, recursiveFileLookup=True
    )
    uris = source_files.select("_metadata.file_path")
    return stored(
        uris.mapInArrow(normalise_partition, from_arrow_schema(_SUMMARY_SCHEMA))
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes in ``archive_dir``.

    Returns one row per record: ``archive``, ``offset``, ``length``, ``record_type`` and ``url``.
    """
    reader = spark.read.schema(
        "offset BIGINT, length BIGINT, record_type STRING, url STRING"
    )
    entries = reader.json(
        archive_dir, pathGlobFilter=f"*{warc_files.INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_path = col("_metadata.file_path")
    archive_path = left(index_path, length(index_path) - len(warc_files.INDEX_SUFFIX))
    return entries.select(archive_path.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in ``index`` as ``warc_header``, ``http_header`` and ``payload``.

    Filter the index first to decompress only the records you need. Reads are spread across tasks
    even for a single archive.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for row in batch.to_pylist())
        records, buffered_bytes = [], 0
        for uri, members in groupby(entries, itemgetter("archive")):
            with warc_files.open_file(uri) as archive:
                for byte_range in map(itemgetter("offset", "length"), members):
                    records.append(warc_files.read_member(archive, *byte_range))
                    buffered_bytes += sum(
                        len(part or "") for part in records[-1].values()
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    locations = index.select("archive", "offset", "length")
    total_bytes = locations.select(F.sum("length")).first()[0] or 0
    n_tasks = max(
        total_bytes // _TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = locations.repartition(
        n_tasks, "archive", expr(f"offset div {_STRETCH_BYTES}")
    )
    sorted_locations = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def header_field(header: str, name: str) -> Column:
    """Extract a field from the ``warc_header`` or ``http_header`` column, or null if missing."""
    return nullif(
        regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _build_record(captured_at: datetime) -> Column:
    is_revisit = expr("first_id IS NOT NULL AND page_id IS DISTINCT FROM first_id")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("payload"),
        },
    )
    block = concat(http_header, when(is_revisit, "").otherwise(col("payload")))
    url = col("url")
    for character in " \r\n":
        url = replace(url, lit(character), lit(quote(character)))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        PAGE_ID: col("page_id"),
        REFERRED_PAGE_ID: when(is_revisit, col("first_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(block),
    }
    return concat(_build_header("WARC/1.1", fields), block)


def _build_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(id_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can reference its response without a lookup."""
    md5_hex = md5(concat_ws(":", id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
