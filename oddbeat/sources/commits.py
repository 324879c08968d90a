"""Output tables with atomic, idempotent writes.

Each write is staged in a hidden directory and then renamed to ``commit_no=<n>``. Readers never see
a partial write, and retrying an existing commit number is a no-op, which gives scheduled jobs and
``foreachBatch`` sinks exactly-once output. Nothing is ever deleted. Like streaming checkpoints, a
table supports one writer at a time and requires atomic renames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import identifier
from oddbeat.operators.frames import aggregate
from oddbeat.sources import files, small

_PREFIX = "commit_no="
# Compaction interval for upsert tables. A read never merges more than this many commits.
_FULL_EVERY = 16
_FULL_COMMIT_MARKER = "_FULL"


class CommitFolder:
    """A directory of numbered commits in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        names = files.list_visible_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def has(self, commit_no: int) -> bool:
        """Return whether the commit exists."""
        return files.exists(self.spark, self.folder_of(commit_no))

    def folder_of(self, commit_no: int) -> str:
        """Return the path of the commit's directory."""
        return f"{self.path}/{_PREFIX}{commit_no}"

    def commit(
        self, write_fn: Callable[[str], None], commit_no: int | None = None
    ) -> str:
        """Call ``write_fn`` with a staging path and publish it, unless the commit already exists.

        ``commit_no`` defaults to the next commit number. Returns the commit's directory.
        """
        if commit_no is None:
            commit_no = max(self.commits(), default=-1) + 1
        return files.create_if_absent(
            self.spark, self.path, f"{_PREFIX}{commit_no}", write_fn
        )


class ParquetTable(CommitFolder):
    """Parquet commits that share a schema. Subclasses define how commits are combined on read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def write(self, rows: DataFrame, commit_no: int | None = None) -> None:
        """Write ``rows`` as a single commit."""
        writer = (
            rows.write.partitionBy(self.partition_by)
            if self.partition_by
            else rows.write
        )
        self.commit(writer.parquet, commit_no)

    def read_commits(self, commits: Sequence[int]) -> DataFrame:
        """Read the rows of the given commits, including the ``commit_no`` column."""
        schema = f"{self.schema}, commit_no BIGINT"
        if not commits:
            return small.create_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder_of, commits))


class AppendTable(ParquetTable):
    """An append-only table containing the rows of all commits."""

    def read(self) -> DataFrame:
        """Read all currently committed rows, including the ``commit_no`` column."""
        return self.read_commits(self.commits())


class SnapshotTable(ParquetTable):
    """A table where each commit is a full snapshot. Active readers keep their original snapshot."""

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_commits(self.commits()[-1:]).drop("commit_no")


class UpsertTable(ParquetTable):
    """A merge-on-read table that holds the latest row for each key.

    Most commits write only the changed rows. Periodic compaction writes all rows to a commit
    marked as full, which supersedes all earlier commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def write(self, rows: DataFrame, commit_no: int | None = None) -> None:
        """Upsert ``rows``, which must contain at most one row per key."""
        active_commits = self._since_last_full(self.commits())
        if len(active_commits) < _FULL_EVERY:
            super().write(rows, commit_no)
            return

        def write_compacted(staging_dir: str) -> None:
            changes = rows.selectExpr("*", f"{active_commits[-1] + 1}L AS commit_no")
            self._latest(
                changes.unionByName(self.read_commits(active_commits))
            ).write.parquet(staging_dir)
            files.write_text(self.spark, staging_dir, _FULL_COMMIT_MARKER, "")

        self.commit(write_compacted, commit_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to commit number ``before``."""
        commits = [
            commit_no
            for commit_no in self.commits()
            if before is None or commit_no < before
        ]
        active_commits = self._since_last_full(commits)
        versions = self.read_commits(active_commits)
        return (
            self._latest(versions)
            if len(active_commits) > 1
            else versions.drop("commit_no")
        )

    def _since_last_full(self, commits: list[int]) -> list[int]:
        for index in reversed(range(len(commits))):
            if files.exists(
                self.spark, f"{self.folder_of(commits[index])}/{_FULL_COMMIT_MARKER}"
            ):
                return commits[index:]
        return commits

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row_expr = "max_by(struct(* EXCEPT (commit_no)), commit_no)"
        return aggregate(versions, self.key, row=latest_row_expr).select("row.*")


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a plain Parquet directory with ``rows`` and read it back."""
    spark = rows.sparkSession
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    files.replace(spark, path, writer.parquet)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(*map(identifier, rows.columns))
    )
