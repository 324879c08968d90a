"""Data quality checks on incoming data: file audits, schema drift and invalid records."""

from pyspark.sql import DataFrame

from oddbeat.functions.numbers import all_finite
from oddbeat.functions.times import parse_event_time, seconds_between
from oddbeat.operators.features import with_features
from oddbeat.operators.frames import aggregate
from oddbeat.operators.ordering import with_position
from oddbeat.operators.quantiles import quantiles_by_group
from oddbeat.operators.records import (
    IS_NON_BLANK,
    parse_lines,
    parse_records,
    infer_value_types,
)
from oddbeat.readings import IS_LABELLED, OUTLIER, SIGNALS
from oddbeat.sources.workspace import materialize

_FILE_KEYS = ["source_file"]


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return each landed file's size and counts of blank, corrupt, readable and drifted lines."""
    return aggregate(
        parse_lines(lines_df, rescue=True),
        _FILE_KEYS,
        landed_at="min(landed_at)",
        line_count="count(*)",
        text_bytes="sum(octet_length(line_text) + 1L)",
        blank_lines=f"count_if(NOT {IS_NON_BLANK})",
        corrupt_lines="count_if(is_corrupt)",
        readable_records=f"count_if({IS_NON_BLANK} AND NOT is_corrupt)",
        drifted_records="count_if(size(rescued) > 0 AND NOT is_corrupt)",
    )


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Infer the schema: one row per top-level field, with a type that fits all of its values."""
    type_counts_df = aggregate(
        infer_value_types(lines_df), ["field", "kind"], filled="count(*)"
    )
    fields_df = aggregate(
        type_counts_df,
        ["field"],
        inferred_type="""CASE WHEN count(*) = 1 THEN min(kind)
                              WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                              ELSE 'string' END""",
        commonest_type="min_by(kind, struct(-filled, kind))",
        filled_records="sum(filled)",
    )
    return with_position(materialize(fields_df), [], ["field"]).selectExpr(
        "field",
        "int(pos) AS field_no",
        "inferred_type",
        "commonest_type",
        "filled_records",
    )


def build_drift_report(lines_df: DataFrame) -> DataFrame:
    """Report schema drift per rescued field and reason: time range, and file and device counts."""
    # Records without drift form a single group, so the same pass also gives the total record count.
    entries_df = (
        parse_records(lines_df, rescue=True)
        .selectExpr("*", "posexplode_outer(rescued) AS (entry_no, entry)")
        .selectExpr(
            "entry.field",
            "entry.reason",
            "source_file",
            "landed_at",
            "if(entry IS NULL, NULL, device_id) AS device_id",
            "coalesce(entry_no, 0) = 0 AS opens_record",
        )
    )
    device_counts_df = aggregate(
        entries_df,
        ["field", "reason", "source_file", "landed_at", "device_id"],
        entries="count(*)",
        opened="count_if(opens_record)",
    )
    drift_df = aggregate(
        device_counts_df,
        ["field", "reason"],
        records="sum(entries)",
        files="count(DISTINCT source_file)",
        devices="count(DISTINCT device_id)",
        first_landed_at="min(landed_at)",
        last_landed_at="max(landed_at)",
        opened="sum(opened)",
    )
    drift_df = materialize(drift_df)
    total_records = drift_df.selectExpr("coalesce(sum(opened), 0)").first()[0]
    return drift_df.filter("reason IS NOT NULL").selectExpr(
        "* EXCEPT (opened)", f"try_divide(records, {total_records}L) AS record_share"
    )


def compute_arrival_delays(lines_df: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum arrival delay per landed file."""
    delay = f"{seconds_between('timestamp', 'landed_at')} AS delay"
    delays_df = materialize(
        with_features(parse_records(lines_df)).selectExpr("source_file", delay)
    )
    counts_df = aggregate(
        delays_df,
        _FILE_KEYS,
        records="count(*)",
        timed_records="count(delay)",
        early_records="count_if(delay < 0)",
    )
    quantiles = {"median_delay": 0.5, "p99_delay": 0.99, "max_delay": 1.0}
    quantiles_df = quantiles_by_group(delays_df, _FILE_KEYS, "delay", quantiles).drop(
        "group_size"
    )
    return counts_df.join(quantiles_df, _FILE_KEYS, "left")


def audit_labelled_files(labelled_df: DataFrame) -> DataFrame:
    """Report each labelled file's rows, invalid values, outliers, duplicates and time range."""
    data_cols = ["timestamp", "device_id", *SIGNALS, "anomaly"]
    distinct_df = aggregate(
        labelled_df, [*_FILE_KEYS, *data_cols], copies="count(*)"
    ).selectExpr(
        "*",
        f"{parse_event_time('timestamp')} AS time",
        f"{all_finite(*SIGNALS)} AS has_signals",
    )

    def count_where(condition: str) -> str:
        return f"sum(if({condition}, copies, 0))"

    return aggregate(
        distinct_df,
        _FILE_KEYS,
        records="sum(copies)",
        bad_times=count_where("time IS NULL"),
        bad_signals=count_where("NOT has_signals"),
        missing_devices=count_where("device_id IS NULL"),
        bad_labels=count_where(f"NOT {IS_LABELLED}"),
        complete_records=count_where("time IS NOT NULL AND has_signals"),
        outliers=count_where(f"anomaly = {OUTLIER}"),
        repeats="sum(copies - 1)",
        first_time="min(time)",
        last_time="max(time)",
    )


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: 'corrupt', the first required field that is null, or null for valid rows."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in ("timestamp", *SIGNALS)
    )
    return df.selectExpr(
        "*", f"CASE WHEN is_corrupt THEN 'corrupt' {null_checks} END AS reason"
    )
