"""Spark session helpers. Every job can also run in a caller-provided session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the session configured by ``spark-submit``, or create one on ``local_cores`` cores."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM does not JIT-compile larger methods, so they run slower than without codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Recording the Python call site of each column expression costs several JVM calls.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores is not None:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.python.unix.domain.socket.enabled": "true",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("oddbeat").config(map=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent tasks in threads so their small Spark jobs overlap, and return the results.

    The threads inherit the caller's job group and tags, so they can be cancelled with its jobs.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in reversed(previous.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
