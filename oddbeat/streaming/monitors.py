"""Live counts over a scored stream, persisted in tables that any application can read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddbeat.sources.commits import SnapshotTable
from oddbeat.streaming.sinks import build_commit_writer


@dataclass(frozen=True)
class LiveCounts:
    """A small streaming aggregate that is written as a full snapshot after each micro-batch."""

    counts: DataFrame
    folder: str

    def refreshing(self) -> DataStreamWriter:
        """Return a stream writer that refreshes the counts. Start it with ``SMALL_STATE_CONF``."""
        return build_commit_writer(self.counts, self._table(), "complete")

    def read(self) -> DataFrame:
        """Return the counts as of the latest batch. Empty until the first batch commits."""
        return self._table().read()

    def _table(self) -> SnapshotTable:
        return SnapshotTable(
            self.counts.sparkSession, self.folder, self.counts.schema.toDDL()
        )
