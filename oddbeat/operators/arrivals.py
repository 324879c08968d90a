"""Source file metadata and arrival order for landed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddbeat.operators.frames import aggregate
from oddbeat.operators.groups import join_group_columns
from oddbeat.operators.ordering import with_position
from oddbeat.sources.workspace import materialize

LANDING_ORDER = ("landed_at", "source_file")


def summarize_landed_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``source_file``, with its ``landed_at`` and ``line_count``."""
    return aggregate(
        lines_df, ["source_file"], landed_at="min(landed_at)", line_count="count(*)"
    )


def equal_split_rule(num_deliveries: int) -> str:
    """Return a :func:`with_delivery` rule that splits files into near-equal contiguous batches.

    If the files do not divide evenly, some batches, including the first, get one extra file.
    """
    return f"place * {num_deliveries} DIV files"


def with_delivery(
    lines_df: DataFrame, rule: str, order_by: Sequence[str] = LANDING_ORDER
) -> DataFrame:
    """Assign each file to a delivery batch and add the ``delivery`` column to its lines.

    ``rule`` is a SQL expression over ``place`` (the file's zero-based position when sorted by
    ``order_by``) and ``files`` (the total file count).
    """
    ranked_df = with_position(
        materialize(summarize_landed_files(lines_df)), [], order_by
    )
    delivery_df = ranked_df.withColumnsRenamed(
        {"pos": "place", "group_size": "files"}
    ).selectExpr("source_file", f"{rule} AS delivery", "line_count AS group_size")
    return join_group_columns(lines_df, delivery_df, ["source_file"]).drop("group_size")
