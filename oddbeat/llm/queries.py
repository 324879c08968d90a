"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from oddbeat.errors import VerificationError
from oddbeat.llm import warc
from oddbeat.llm.decontamination import find_contamination
from oddbeat.llm.language_id import fit_languages
from oddbeat.llm.licenses import scan_licenses
from oddbeat.llm.near_duplicates import jaccard_components
from oddbeat.llm.packing import pack_documents
from oddbeat.llm.pii import find_personal_data
from oddbeat.llm.pii_patterns import PATTERN_KINDS
from oddbeat.llm.search import quantize, top_k
from oddbeat.llm.tables import read_corpus_table, scratch_folder, repartition_small_scan
from oddbeat.llm.token_counts import count_tokens
from oddbeat.llm.toxicity import ToxicityModel, fit_toxicity
from oddbeat.sources import files
from oddbeat.sources.workspace import resolve_work_dir

TOXICITY_THRESHOLD = 0.5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    return pack_documents(_read_documents(spark, data_dir), capacity=2048)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, licence class and matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_class",
        array_join("license_sentences", ",").alias("sentences"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by quantised inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), 256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), width=4, threshold=0.85
    ).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one fifth of the labels from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the fixed-format ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 1,024-token context."""
    counts = count_tokens(_read_documents(spark, data_dir))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "n_tokens > 1024 AS over_limit"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's primary language, holding out one third from training."""
    docs = _read_documents(spark, data_dir)
    return (
        fit_languages(docs.filter(~_is_in_fold(1, 3)))
        .identify(docs)
        .select(
            "doc_id",
            _is_in_fold(1, 3).alias("held_out"),
            col("language").alias("lang_pred"),
            col("language_share").alias("score"),
            size("language_spans").alias("n_spans"),
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC files, then read them back and summarise each record.

    The files are written to ``archives`` under ``work_dir``, and a rerun overwrites them.
    """

    def write_and_verify(target_dir: str) -> None:
        with scratch_folder(spark) as scratch_dir:
            warc.write_archives(
                repartition_small_scan(read_corpus_table(spark, data_dir, "pages")),
                scratch_dir,
            )
            if (
                failure := warc.normalise_archives(spark, scratch_dir, target_dir)
                .dropna()
                .first()
            ):
                raise VerificationError(
                    f"{failure.source} does not read back: {failure.error}"
                )

    archive_dir = files.replace(
        spark,
        f"{resolve_work_dir(spark, work_dir, 'pages')}/archives",
        write_and_verify,
    )
    records = warc.read_records(warc.read_index(spark, archive_dir))

    warc_field = partial(warc.header_field, "warc_header")
    header_length = warc.header_field("http_header", "Content-Length").cast("long")
    header_digest = substring_index(warc_field("WARC-Payload-Digest"), ":", -1)
    is_revisit = warc_field("WARC-Type") == "revisit"
    return records.select(
        warc_field(warc.PAGE_ID).cast("long").alias("page_id"),
        when(is_revisit, header_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field(warc.REFERRED_PAGE_ID).cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams, and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window=13
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, holding out one fifth."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold
