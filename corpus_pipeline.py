"""Pipeline from raw documents to packed training sequences. See ``oddbeat.llm.stages``."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean and pack the documents in a data directory. Returns one row per packed piece.

    Each stage's output is persisted as Parquet under ``work_dir`` (default: the shared directory).
    """
    return stages.run_stages(spark, STAGES, sf_dir, work_dir)
