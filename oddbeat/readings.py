"""The reading schema, column names and labels shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

NORMAL = 1
OUTLIER = -1

IS_FLAGGED = f"prediction = {OUTLIER}"
IS_LABELLED = f"coalesce(anomaly IN ({NORMAL}, {OUTLIER}), false)"

# Maps each raw device field to its signal column.
RAW_SIGNALS = {
    "calories_burnt": "signal_1",
    "miles_walked": "signal_2",
    "num_steps": "signal_3",
}
SIGNALS = tuple(RAW_SIGNALS.values())
FEATURES = (*SIGNALS, "epoch")

# Schema of a JSON record from a landing file or the message bus.
RECORD_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("device_id", LongType()),
        StructField("signal_1", DoubleType()),
        StructField("signal_2", DoubleType()),
        StructField("signal_3", IntegerType()),
        StructField("anomaly", LongType()),
    ]
)
