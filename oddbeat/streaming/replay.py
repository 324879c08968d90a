"""File replay for simulations that need to control when files land.

Jobs that only need to keep up with their source read it in place and do not use this module.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddbeat.operators.arrivals import LANDING_ORDER, with_delivery
from oddbeat.sources import files, json_lines
from oddbeat.sources.commits import CommitFolder


class Replay:
    """Stages archived lines as whole files, grouped into deliveries by :func:`with_delivery`.

    Each delivery lands with a single rename, so streams see it atomically. When a folder is reused,
    only lines that have not been staged before are added. With ``as_text`` they land as gzip JSON
    Lines files, and otherwise as Parquet with all their columns.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        folder: str,
        delivery_rule: str,
        order: Sequence[str] = LANDING_ORDER,
        as_text: bool = False,
    ):
        self.spark = lines_df.sparkSession
        self.schema = lines_df.schema
        self.landing = f"{folder}/landing"
        self._staged = CommitFolder(self.spark, f"{folder}/staged")
        if staged_id_paths := [
            f"{self._staged.folder_of(commit_no)}/line_ids"
            for commit_no in self._staged.commits()
        ]:
            lines_df = lines_df.join(
                self.spark.read.parquet(*staged_id_paths), "line_id", "left_anti"
            )

        def stage_deliveries(path: str) -> None:
            deliveries_df = with_delivery(lines_df, delivery_rule, order)
            if as_text:
                json_lines.lines_writer(deliveries_df, "delivery").save(
                    f"{path}/waiting"
                )
            else:
                deliveries_df.write.partitionBy("delivery").parquet(f"{path}/waiting")
            lines_df.select("line_id").write.parquet(f"{path}/line_ids")

        self._staged.commit(stage_deliveries)
        files.make_folder(self.spark, self.landing)

    def land(self, delivery_no: int) -> None:
        """Move a delivery into the landing folder. No-op if it is empty or has already landed."""
        for commit_no in self._staged.commits():
            staging_path = (
                f"{self._staged.folder_of(commit_no)}/waiting/delivery={delivery_no}"
            )
            if files.exists(self.spark, staging_path):
                files.publish(
                    self.spark,
                    staging_path,
                    f"{self.landing}/{commit_no}-{delivery_no}",
                )

    def landed(self) -> DataFrame:
        """Read the Parquet rows that have landed so far."""
        return self.spark.read.schema(self.schema).parquet(
            self.landing, recursiveFileLookup=True
        )

    def stream(self, **options) -> DataFrame:
        """Read the Parquet files in the landing folder as a stream."""
        reader = files.stream_reader(self.spark, **options).schema(self.schema)
        return reader.parquet(self.landing, recursiveFileLookup=True)
