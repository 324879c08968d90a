"""Limits that can be tuned through the Spark configuration."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark setting and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A device, series or file with more rows than this is split across multiple tasks.
MAX_GROUP_ROWS = IntSetting("spark.oddbeat.maxGroupRows", 200_000)
# Maximum number of groups whose size, cutoff or threshold is broadcast. The rest are joined.
MAX_BROADCAST_GROUPS = IntSetting("spark.oddbeat.maxBroadcastGroups", 100_000)
# Maximum nodes in a forest broadcast for scoring. 1,000 trees of 256 rows have up to 511,000 nodes.
MAX_FOREST_NODES = IntSetting("spark.oddbeat.maxForestNodes", 2_000_000)
# Maximum bytes a file stream reads per micro-batch before checkpointing its progress.
MAX_BATCH_BYTES = IntSetting("spark.oddbeat.maxBatchBytes", 256 * 2**30)
# The lines of an uploaded file larger than this are repartitioned before parsing.
MAX_FILE_BYTES = IntSetting("spark.oddbeat.maxFileBytes", 2 * 2**20)
# An inferred schema must fit in a single process's memory, so one with more fields is rejected.
MAX_FIELDS = IntSetting("spark.oddbeat.maxFields", 10_000_000)
