"""Streaming operators for readings from a message bus with at-least-once delivery.

Messages have ``shard``, ``sequence_no``, ``enqueued_at`` and ``body``. Neither stateful operator
uses a watermark: redeliveries and readings can be arbitrarily late, and device clocks can be years
ahead. State therefore grows with the number of keys, so start them with ``LARGE_STATE_CONF``.
"""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from oddbeat.operators.frames import aggregate
from oddbeat.operators.groups import deduplicate_stream
from oddbeat.operators.reports import DEVICE_HOUR, with_hour
from oddbeat.operators.scoring import score_lines
from oddbeat.readings import IS_FLAGGED

ENVELOPE_COLUMNS = ("shard", "sequence_no", "enqueued_at")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns of a single topic to the message schema."""
    return kafka_df.selectExpr(
        "partition AS shard",
        "offset AS sequence_no",
        "timestamp AS enqueued_at",
        "value AS body",
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by shard and sequence number. State holds every key, but no bodies."""
    return deduplicate_stream(messages_df, ["shard", "sequence_no"])


def score_messages(messages_df: DataFrame, model: Transformer) -> DataFrame:
    """Score each body as one input line, treating null as blank and invalid UTF-8 as corrupt."""
    return score_lines(
        messages_df.selectExpr("* EXCEPT (body)", "string(body) AS line_text"), model
    )


def stream_hourly_anomalies(
    scored_df: DataFrame, count_threshold: int = 2
) -> DataFrame:
    """Stream updates to hourly counts above ``count_threshold``, with first and last event times.

    Only flagged readings are kept in state.
    """
    flagged_df = scored_df.filter(IS_FLAGGED).select("device_id", "timestamp")
    counts_df = aggregate(
        with_hour(deduplicate_stream(flagged_df, flagged_df.columns)),
        DEVICE_HOUR,
        anomaly_count="count(*)",
        first_time="min(timestamp)",
        last_time="max(timestamp)",
    )
    return counts_df.filter(f"anomaly_count > {count_threshold}")
