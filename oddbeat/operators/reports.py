"""Reports over scored readings. A null ``device_id`` counts as one device unless noted otherwise."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oddbeat.functions.numbers import all_finite
from oddbeat.functions.sql_text import number, inline_rows, string
from oddbeat.functions.times import hour_start, utc_date
from oddbeat.operators.frames import aggregate, join_on_keys
from oddbeat.readings import IS_FLAGGED, NORMAL, SIGNALS
from oddbeat.settings import MAX_BROADCAST_GROUPS
from oddbeat.sources.workspace import materialize

DEVICE_HOUR = ("device_id", "hour")
TOTALS = {"total_records": "count(*)", "count_anomalies": f"count_if({IS_FLAGGED})"}

# 2^15 HyperLogLog buckets estimate a distinct count with a standard error below 0.6%.
_SKETCH_BITS = 15


def totals(scored_df: DataFrame) -> DataFrame:
    """Return one row with the total and flagged record counts."""
    return aggregate(scored_df, [], **TOTALS)


def class_counts(scored_df: DataFrame) -> DataFrame:
    """Count records per prediction. Unscored records are grouped under null."""
    return aggregate(scored_df, ["prediction"], count_records="count(*)")


def summarize_class_counts(counts_df: DataFrame) -> DataFrame:
    """Summarize :func:`class_counts` as one row of total, flagged, normal and unscored counts."""
    filters = {
        "total_records": "true",
        "count_anomalies": IS_FLAGGED,
        "normal_records": f"prediction = {NORMAL}",
        "unscored_records": "prediction IS NULL",
    }
    sums = {
        name: f"sum(count_records) FILTER (WHERE {cond})"
        for name, cond in filters.items()
    }
    return aggregate(counts_df, [], **sums).fillna(0)


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return the row count and mean score for each label and prediction pair."""
    return aggregate(
        scored_df,
        ["anomaly", "prediction"],
        count_records="count(*)",
        mean_score="avg(score)",
    )


def with_hour(scored_df: DataFrame) -> DataFrame:
    """Drop rows without an event time and add ``hour``, the event time truncated to the hour."""
    timestamped_df = scored_df.filter("timestamp IS NOT NULL")
    return timestamped_df.selectExpr("*", f"{hour_start('timestamp')} AS hour")


def hourly_anomalies(scored_df: DataFrame, threshold: int = 2) -> DataFrame:
    """Return the device-hours whose ``anomaly_count`` exceeds ``threshold``.

    The count is of distinct flagged event times, which deduplicates re-sent readings.
    """
    flagged_df = with_hour(scored_df.filter(IS_FLAGGED))
    counts_df = aggregate(
        flagged_df, DEVICE_HOUR, anomaly_count="count(DISTINCT timestamp)"
    )
    return counts_df.filter(f"anomaly_count > {threshold}")


def hourly_activity(scored_df: DataFrame, threshold: int = 2) -> DataFrame:
    """Return :func:`hourly_anomalies` with ``reading_count``, the count of all distinct event times.

    If the reported hours are few enough to broadcast, only their readings are shuffled.
    """
    anomalies_df = materialize(hourly_anomalies(scored_df, threshold))
    readings = with_hour(scored_df)
    if anomalies_df.count() <= MAX_BROADCAST_GROUPS.of(scored_df.sparkSession):
        anomalies_df = broadcast(anomalies_df)
        readings = join_on_keys(readings, anomalies_df, DEVICE_HOUR, "left_semi")
    counts_df = aggregate(
        readings, DEVICE_HOUR, reading_count="count(DISTINCT timestamp)"
    )
    return join_on_keys(counts_df, anomalies_df, DEVICE_HOUR)


def hourly_series_by_device(hourly_df: DataFrame) -> DataFrame:
    """Aggregate an hourly report to one row per device, with sorted ``hours`` and their counts.

    Each array has one entry per hour, regardless of how many readings the device sends.
    """
    return aggregate(
        hourly_df,
        ["device_id"],
        series="sort_array(collect_list(struct(hour, anomaly_count)))",
        total_anomalies="sum(anomaly_count)",
    ).selectExpr(
        "device_id",
        "series.hour AS hours",
        "series.anomaly_count AS anomaly_counts",
        "total_anomalies",
    )


def top_anomalies(scored_df: DataFrame, per_device: int = 5) -> DataFrame:
    """Return the highest-scoring flagged readings per non-null device, ranked in ``score_rank``.

    Readings are deduplicated, keeping the lowest ``line_id``, which also breaks ties between scores
    rounded to nine decimals. Spark applies the limit before the shuffle by device.
    """
    deduplicated_df = aggregate(
        scored_df.filter(f"{IS_FLAGGED} AND device_id IS NOT NULL"),
        ["device_id", "timestamp", *SIGNALS],
        line_id="min(line_id)",
        score="max(score)",
    )
    rank = "row_number() OVER (PARTITION BY device_id ORDER BY round(score, 9) DESC, line_id)"
    return deduplicated_df.selectExpr(
        "device_id", f"{rank} AS score_rank", "line_id", "timestamp", *SIGNALS, "score"
    ).filter(f"score_rank <= {per_device}")


def hourly_signal_stats(scored_df: DataFrame) -> DataFrame:
    """Return each signal's minimum, mean and maximum per hour and prediction."""
    agg_funcs = {"min_value": "min", "mean_value": "avg", "max_value": "max"}
    wide_df = aggregate(
        with_hour(scored_df),
        ["hour", "prediction"],
        records="count(*)",
        **{
            f"{fn}_{name}": f"{fn}(double({name}))"
            for name in SIGNALS
            for fn in agg_funcs.values()
        },
    )
    unpivot_expr = inline_rows(
        {"signal_name": string(name), "records": "records"}
        | {column: f"{fn}_{name}" for column, fn in agg_funcs.items()}
        for name in SIGNALS
    )
    return wide_df.selectExpr("hour", "prediction", unpivot_expr)


def daily_device_summary(scored_df: DataFrame) -> DataFrame:
    """Return exact totals and approximate active and affected device counts per event date."""

    def approx_distinct_sql(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS}))"

    return aggregate(
        scored_df.selectExpr("*", f"{utc_date('timestamp')} AS event_date"),
        ["event_date"],
        **TOTALS,
        active_devices=approx_distinct_sql("device_id"),
        affected_devices=approx_distinct_sql(f"if({IS_FLAGGED}, device_id, NULL)"),
    )


def approx_signal_quantiles(
    readings: DataFrame, fractions: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Return the named approximate quantiles of finite values per non-null device and signal."""
    unpivot_expr = inline_rows(
        {"signal_name": string(name), "value": f"double({name})"} for name in SIGNALS
    )
    values_df = readings.filter("device_id IS NOT NULL").selectExpr(
        "device_id", unpivot_expr
    )
    fractions_sql = f"array({', '.join(map(number, fractions.values()))})"
    quantiles_df = aggregate(
        values_df.filter(all_finite("value")),
        ["device_id", "signal_name"],
        value_count="count(*)",
        # Double the accuracy to allow for the error introduced by merging sketches.
        found=f"percentile_approx(value, {fractions_sql}, {int(2 / rank_error)})",
    )
    quantile_exprs = (f"found[{i}] AS {name}" for i, name in enumerate(fractions))
    return quantiles_df.selectExpr(
        "device_id", "signal_name", "value_count", *quantile_exprs
    )
