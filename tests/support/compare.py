"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from oddbeat.plans.equivalent_sql import CTES, resolve_required_ctes


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    """Run a statement in DuckDB, materializing its CTEs so each is computed once per directory."""
    connection = _cached_database(data_dir)
    for cte_name in resolve_required_ctes(statement):
        connection.execute(f"CREATE TABLE IF NOT EXISTS {cte_name} AS {CTES[cte_name]}")
    return collect_rows(pa.table(connection.sql(statement)))


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: Sequence[dict]
) -> None:
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted)
        assert _values_match(
            list(got.values()), list(wanted.values())
        ), f"{got} != {wanted}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def database_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table."""
    connection = duckdb.connect(config={"memory_limit": "12GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


_cached_database = cache(database_over)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _sort_key(row: dict):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(got) is type(wanted) and got == wanted
