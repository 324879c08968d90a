"""Streaming sinks with exactly-once writes, including across restarts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddbeat.sources import files
from oddbeat.sources.commits import ParquetTable
from oddbeat.sources.schemas import get_or_create_schema, load_schema


@dataclass(frozen=True)
class ResultTable:
    """An append-only table with a single streaming writer, readable as a snapshot or a stream.

    The data and the checkpoint share one folder because they must be reset together: with a new
    checkpoint and existing data, Spark's file sink silently skips batches.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    @property
    def path(self) -> str:
        """Path to the table's data files."""
        return f"{self.folder}/rows"

    def appending(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that appends ``stream_df`` to the table."""
        get_or_create_schema(self.spark, self.folder, lambda: stream_df.schema)
        # Create the metadata log up front so readers never see files from an uncommitted batch.
        files.make_folder(self.spark, f"{self.path}/_spark_metadata")
        return stream_df.writeStream.format(self.file_format).options(
            path=self.path, checkpointLocation=f"{self.folder}/progress"
        )

    def snapshot(self) -> DataFrame:
        """Return a snapshot of the committed batches. Later commits do not affect it."""
        schema = load_schema(self.spark, self.folder)
        return self.spark.read.load(self.path, self.file_format, schema)

    def stream(self) -> DataFrame:
        """Read all existing and future rows as a stream."""
        schema = load_schema(self.spark, self.folder)
        return files.stream_reader(self.spark).load(self.path, self.file_format, schema)


def build_commit_writer(
    stream_df: DataFrame, table: ParquetTable, output_mode: str
) -> DataStreamWriter:
    """Build an unstarted stream writer that commits each micro-batch under its batch ID."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A retried batch must still be evaluated, or the query's state is not committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{table.path}/_progress")
