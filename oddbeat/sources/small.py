"""Helpers for moving small datasets, such as models and settings, to and from the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddbeat.errors import SizeLimitError


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raises ``SizeLimitError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise SizeLimitError(f"more than {max_rows:,} {description}")
    return table


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python worker task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
