"""Helpers for starting, awaiting and stopping streaming queries."""

import math
import threading
import time
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from oddbeat.session import overridden_settings

Settings = Mapping[str, object]

# State store settings. A query's checkpoint pins them on the first run.
# A few counters that tasks have already pre-aggregated need only one state store partition.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": 1}
# Keep unbounded state off-heap in RocksDB, and checkpoint only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}

# A query copies the session config on start, so only one thread may override it at a time.
_START_LOCK = threading.Lock()
_POLL_SECONDS = 0.2


class StreamGroup:
    """Context manager for concurrent streaming queries. Stops only its own queries on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        with ExitStack() as stack:
            for query in self.queries:
                stack.callback(query.stop)
        if error is None:
            self._raise_failures()

    def start(
        self,
        writer: DataStreamWriter,
        state_conf: Settings | None = None,
        table_name: str | None = None,
    ) -> StreamingQuery:
        """Start a query. Pass ``SMALL_STATE_CONF`` or ``LARGE_STATE_CONF`` if it is stateful.

        If ``table_name`` is set, the query writes to that catalog table, creating it if needed.
        """
        with _START_LOCK, overridden_settings(self.spark, state_conf or {}):
            self.queries.append(
                writer.toTable(table_name) if table_name else writer.start()
            )
        return self.queries[-1]

    def catch_up(self) -> None:
        """Wait for each query, in start order, to process all available data. Raises on failure."""
        for query in self.queries:
            # The first call can return early if a file listing began before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def run_until(
        self, stop_event: threading.Event, timeout_seconds: float = math.inf
    ) -> None:
        """Block until ``stop_event`` is set or the timeout expires. Raises if a query fails."""
        deadline = time.monotonic() + timeout_seconds
        while not stop_event.wait(_POLL_SECONDS) and time.monotonic() < deadline:
            self._raise_failures()

    def _raise_failures(self) -> None:
        for query in self.queries:
            if error := query.exception():
                raise error


def run_until_caught_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    state_conf: Settings | None = None,
    table_name: str | None = None,
) -> None:
    """Start or resume a query with the ``availableNow`` trigger, and wait for it to terminate."""
    with StreamGroup(spark) as streams:
        streams.start(
            writer.trigger(availableNow=True), state_conf, table_name
        ).awaitTermination()
