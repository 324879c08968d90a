import gzip
import random
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from oddbeat.llm import queries, warc
from oddbeat.sources.small import create_dataframe
from tests.llm.by_hand import sha256
from tests.llm.corpus import LONG_TEXT
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic page body and URL that mimic WARC record headers and delimiters.
FORGED_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é" * 4
FORGED_URL = "http://example.org/a b\r\nPage-ID: 99\r\n\r\n"
EDGE_CASE_PAGES = [
    *[
        (1, None, None),
        (2, "", ""),
        (3, FORGED_URL, FORGED_HTML),
        (4, "u", FORGED_HTML),
    ],
    *[
        (6, "u", LONG_TEXT),
        (5, "u", LONG_TEXT),
        (5, "u", LONG_TEXT),
        (None, "u", LONG_TEXT),
    ],
    *[(7, "u", "x" * 99), (8, "u", "x" * 99), (9, "u", "é" * 50), (10, "u", "é" * 50)],
]


def record(body: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        body
    )
    return header + body + b"\r\n\r\n"


def expected_records(pages):
    for page_id, _, html in pages:
        size = len((html or "").encode())
        canonical_id = min(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        is_revisit = size >= 100 and page_id != canonical_id
        yield {
            "page_id": page_id,
            "payload_bytes": size,
            "payload_digest": sha256(html or ""),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": canonical_id if is_revisit else None,
        }


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["awkward", "empty"])
def test_pages_round_trip(spark, tmp_path, pages):
    extra_cols_df = create_dataframe(spark, pages, PAGES_SCHEMA).withColumns(
        {"digest": lit(0), "payload": lit(0)}
    )
    extra_cols_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.archived_pages(
        spark, str(tmp_path), f"{tmp_path}/an ärchive 100%"
    )
    assert_same_rows(result_df, list(expected_records(pages)))


def test_detects_revisits_without_broadcasting_digests(spark, tmp_path, long_lookups):
    create_dataframe(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_same_rows(result_df, list(expected_records(EDGE_CASE_PAGES)))


def test_sample_pages_round_trip(spark, medium_dir):
    pages = [tuple(row.values()) for row in read_table_rows(medium_dir, "pages")]
    assert_same_rows(
        queries.archived_pages(spark, medium_dir), list(expected_records(pages))
    )


def test_normalises_external_archives_to_one_gzip_member_per_record(spark, tmp_path):
    bodies = [random.Random(i).randbytes(i * 2000) for i in range(60)]
    records = list(map(record, bodies))
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    single_member_gzip = gzip.compress(b"".join(records), 1)
    # The last two archives are intentionally corrupt.
    archives = {
        "whole.warc.gz": single_member_gzip,
        "members.warc.gz": b"".join(map(gzip.compress, records[:3])),
        "plain.warc": b"".join(records[:3]),
        "cut.warc.gz": single_member_gzip[:15_000],
        "garbled.warc": records[0] + b"not a record",
    }
    source.mkdir()
    for name, content in archives.items():
        (source / name).write_bytes(content)

    for _ in range(2):
        summary = collect_rows(warc.normalise_archives(spark, str(source), target))
    outcomes = {
        Path(row["source"]).name: (row["records"], bool(row["error"]))
        for row in summary
    }
    assert [outcomes[name] for name in archives] == [
        (60, 0),
        (3, 0),
        (3, 0),
        (4, 1),
        (1, 1),
    ]

    index_df = warc.read_index(spark, target).filter("archive LIKE '%/whole-%'")
    entries = collect_rows(index_df.orderBy("offset"))
    content = Path(unquote(urlparse(entries[0]["archive"]).path)).read_bytes()
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert (
        list(map(gzip.decompress, members)) == records and b"".join(members) == content
    )

    rows = collect_rows(
        warc.read_records(index_df).withColumn("task", spark_partition_id())
    )
    assert sorted((row["payload"] for row in rows), key=len) == bodies
    assert len({row["task"] for row in rows}) > 1
