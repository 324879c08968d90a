"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve their input columns, regardless of column names or nulls. Every stage processes texts of
any length without truncation, and empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from oddbeat.llm.decontamination import find_contamination
from oddbeat.llm.near_duplicates import drop_near_duplicates
from oddbeat.llm.packing import pack_documents
from oddbeat.llm.pii import find_personal_data
from oddbeat.llm.queries import TOXICITY_THRESHOLD, train_toxicity_model
from oddbeat.llm.tables import read_corpus_table, repartition_small_scan, stored
from oddbeat.sources.workspace import resolve_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``data_dir``.

    A score of exactly 0.5 is toxic. Null text is scored as empty text, and duplicate rows are kept
    or dropped together. If there are no toxic labels, all rows are kept.
    """
    scored = train_toxicity_model(spark, data_dir).score(_wrap_row_in_struct(docs))
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("row.*")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Clusters are connected by a Jaccard similarity of at least 0.8 on 5-word shingles. Null ids sort
    last, and distinct texts tied for the smallest id are all kept, as are texts that are null or
    have no words. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(repartition_small_scan(docs), width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``data_dir``.

    The threshold is inclusive. Null and empty texts are kept, and duplicate rows are kept or
    dropped together. If the benchmark is empty, all rows are kept.
    """
    flagged = find_contamination(
        _wrap_row_in_struct(docs), read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Rows without PII are unchanged, so nulls are preserved.
    """
    masked_row = col("row").withField("text", col("masked_text"))
    if "n_chars" in docs.columns:
        masked_length = length("masked_text").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", masked_length)
    row = when(size("pii_spans") > 0, masked_row).otherwise(col("row"))
    return (
        find_personal_data(_wrap_row_in_struct(docs), mask=True)
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece.

    A null or empty text yields only the end token. Duplicate rows and null ids are packed like any
    others, and extra columns are ignored.
    """
    return pack_documents(repartition_small_scan(docs), capacity=2048)


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materialising each result as Parquet."""
    output_dir = resolve_work_dir(spark, work_dir, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        docs = stored(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct that protects input columns from being overwritten."""
    return repartition_small_scan(docs).select("text", struct("*").alias("row"))
