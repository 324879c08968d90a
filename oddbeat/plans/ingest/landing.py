"""Jobs that profile and validate landed JSON files before scoring.

When ``landing_dir`` is given, a job reads that directory instead of the ``landing_lines`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddbeat.errors import VerificationError
from oddbeat.operators import audits
from oddbeat.operators.features import with_features
from oddbeat.operators.records import (
    IS_NON_BLANK,
    parse_records,
    build_schema_from_types,
)
from oddbeat.plans.inputs import read_landed_lines
from oddbeat.settings import MAX_FIELDS
from oddbeat.sources import json_lines, small
from oddbeat.sources.commits import publish_table
from oddbeat.sources.tables import read_table
from oddbeat.sources.workspace import resolve_work_dir


def landing_file_audit(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Report each landed file's size and number of parseable lines."""
    return audits.audit_files(_load_lines(spark, data_dir, landing_dir))


def infer_landing_schema(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Infer each field's type from all landed lines and persist the result for later reads.

    :func:`load_landing_schema` converts the stored types into a schema for the record parser.
    """
    fields_df = audits.infer_fields(read_landed_lines(spark, data_dir))
    return publish_table(
        fields_df, f"{resolve_work_dir(spark, work_dir, 'schema')}/landing_fields"
    )


def load_landing_schema(spark: SparkSession, work_dir: str) -> StructType:
    """Load the schema that :func:`infer_landing_schema` last stored in ``work_dir``."""
    fields_df = spark.read.parquet(f"{work_dir}/landing_fields")
    field_rows = small.collect_bounded(
        fields_df, MAX_FIELDS.of(spark), "fields"
    ).to_pylist()
    return build_schema_from_types(
        {row["field"]: row["inferred_type"] for row in field_rows}
    )


def rescue_drifted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown keys, type mismatches and corrupt lines so no data is lost to schema drift."""
    records_df = parse_records(read_landed_lines(spark, data_dir), rescue=True)
    return records_df.selectExpr("line_id", "inline(rescued)")


def schema_drift_report(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Report schema drift per field: when it began and how many files and devices it affects."""
    return audits.build_drift_report(_load_lines(spark, data_dir, landing_dir))


def arrival_delay_report(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Measure the arrival delay of readings per file, a lower bound on scoring latency."""
    return audits.compute_arrival_delays(_load_lines(spark, data_dir, landing_dir))


def quarantine_incomplete_records(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return records missing a feature, with their raw text and rejection reason.

    A single pass writes both partitions: ``verdict=accepted`` with typed readings and
    ``verdict=quarantined`` with the lines to repair. The job fails if their combined row count
    differs from the number of non-blank landed lines.
    """
    records_df = with_features(parse_records(read_landed_lines(spark, data_dir)))
    classified_df = audits.with_rejection_reason(records_df).selectExpr(
        "* EXCEPT (line_text, is_corrupt)",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "if(reason IS NULL, 'accepted', 'quarantined') AS verdict",
    )
    output_dir = f"{resolve_work_dir(spark, work_dir, 'quarantine')}/checked_records"
    written_df = publish_table(classified_df, output_dir, ["verdict"])
    written_counts = dict(written_df.groupBy("verdict").count().collect())
    landed_count = (
        read_table(spark, data_dir, "landing_lines").filter(IS_NON_BLANK).count()
    )
    if sum(written_counts.values()) != landed_count:
        raise VerificationError(
            f"{landed_count:,} records landed, but the tables hold {written_counts}"
        )
    quarantined_df = written_df.filter("verdict = 'quarantined'")
    return quarantined_df.select("line_id", "source_file", "reason", "line_text")


def _load_lines(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir:
        return json_lines.read_lines(spark, landing_dir)
    return read_landed_lines(spark, data_dir)
