"""Utilities for applying vectorized functions to a DataFrame's text column in chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from oddbeat.llm.columns import sanitize_utf8, expand_struct
from oddbeat.llm.texts import CHUNK_BYTES, chunks

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class CachedBroadcast[T]:
    """A broadcast variable that is deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        # Broadcasts use plain pickle, which would require this package on the executors.
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit.

    Spark defaults to 64 MB per batch, and both the JVM and Python hold copies of it. The config
    is read at execution time, so it must remain set after the plan is built.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 8 * CHUNK_BYTES)


def with_text_results(
    docs: DataFrame,
    text_col: str,
    schema: str,
    chunk_fn: Callable[[pa.Array], Mapping],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``chunk_fn`` to each chunk of texts and add the result columns defined by ``schema``.

    ``chunk_fn`` returns a mapping of column name to values. Only the text column is sent to
    Python, and there is no shuffle. Null texts are passed as empty strings. Result columns
    overwrite existing columns of the same name.
    """
    use_small_batches(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_chunk(chunk: pa.Array) -> pa.StructArray:
        results = chunk_fn(chunk)
        arrays = [pa.array(results[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_memory()
        for batch in batches:
            chunk_results = map(process_chunk, chunks(batch, chunk_bytes))
            yield pa.concat_arrays([pa.array([], pa.struct(fields)), *chunk_results])

    return expand_struct(
        docs, arrow_udf(process_batches, result_type)(sanitize_utf8(text_col))
    )


def _release_memory() -> None:
    """Return freed memory to the OS so a reused worker does not retain earlier stages' peaks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
