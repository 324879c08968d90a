"""Feature engineering shared by training, batch and streaming jobs."""

from pyspark.sql import DataFrame

from oddbeat.functions.numbers import all_finite
from oddbeat.functions.times import parse_event_time
from oddbeat.operators.frames import with_expressions_once, with_expressions
from oddbeat.readings import FEATURES, RAW_SIGNALS, SIGNALS

HAS_COMPLETE_FEATURES = all_finite(*FEATURES)

# Calories per step and miles per step are nearly independent of walk length.
STEP_RATIOS = {
    "signal_1_per_step": "try_divide(signal_1, signal_3)",
    "signal_2_per_step": "try_divide(signal_2, signal_3)",
}


def select_signals(raw_df: DataFrame) -> DataFrame:
    """Rename raw measurements to signal columns, and drop the user and diagnostic columns."""
    renamed_df = raw_df.withColumnsRenamed(RAW_SIGNALS)
    return renamed_df.select(
        "reading_id", "source_file", "timestamp", "device_id", *SIGNALS
    )


def with_features(readings_df: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string as event time and add ``epoch`` in whole Unix seconds."""
    parsed_df = with_expressions_once(
        readings_df, {"timestamp": parse_event_time("timestamp")}
    )
    return parsed_df.selectExpr("*", "unix_seconds(timestamp) AS epoch")


def with_step_ratios(readings_df: DataFrame) -> DataFrame:
    """Add the per-step ratio columns defined in ``STEP_RATIOS``."""
    return with_expressions(readings_df, STEP_RATIOS)
