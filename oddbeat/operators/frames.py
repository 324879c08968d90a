"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddbeat.functions.sql_text import identifier


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Compute SQL aggregate expressions per group, or globally if ``keys`` is empty."""
    agg_cols = (
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in aggregates.items()
    )
    return rows.groupBy(*keys).agg(*agg_cols)


def with_expressions_once(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot do that with generator output, so the columns are exploded from a single-element array.
    """
    other_cols = [identifier(name) for name in rows.columns if name not in expressions]
    pushdown_barrier = (
        f"inline(array(struct({', '.join(map(identifier, expressions))})))"
    )
    return with_expressions(rows, expressions).selectExpr(*other_cols, pushdown_barrier)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())
