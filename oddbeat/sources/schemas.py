"""Schemas persisted alongside the data, so they stay stable across restarts."""

import json
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from oddbeat.sources import files

_FILE_NAME = "_schema.json"


def load_schema(spark: SparkSession, folder: str) -> StructType:
    """Load the schema stored in ``folder``."""
    return StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/{_FILE_NAME}"))
    )


def get_or_create_schema(
    spark: SparkSession, folder: str, schema_fn: Callable[[], StructType]
) -> StructType:
    """Load the schema in ``folder``, creating it with ``schema_fn`` if absent. Never updates it."""
    if not files.exists(spark, f"{folder}/{_FILE_NAME}"):
        files.write_text(spark, folder, _FILE_NAME, schema_fn().json())
    return load_schema(spark, folder)
