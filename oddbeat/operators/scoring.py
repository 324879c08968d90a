"""Parse and score readings from JSON lines, using the same plan for batch and streaming."""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from oddbeat.operators.features import with_features
from oddbeat.operators.records import parse_records, with_rescued_data
from oddbeat.readings import RECORD_SCHEMA


def parse_readings(
    lines: DataFrame, schema: StructType = RECORD_SCHEMA, rescue: bool = False
) -> DataFrame:
    """Return one row per record, replacing ``line_text`` with its parsed fields and features.

    With ``rescue``, data that does not match the schema is kept in ``_rescued_data``.
    """
    records = parse_records(lines, schema, rescue)
    return with_features(with_rescued_data(records) if rescue else records).drop(
        "line_text"
    )


def score_lines(
    lines: DataFrame,
    model: Transformer,
    schema: StructType = RECORD_SCHEMA,
    rescue: bool = False,
) -> DataFrame:
    """Parse lines with :func:`parse_readings` and add the model's ``score`` and ``prediction``."""
    return model.transform(parse_readings(lines, schema, rescue))
