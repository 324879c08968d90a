"""Quoting and boilerplate for generated Spark SQL.

Wide generated expressions are passed to Spark as SQL strings. This takes one JVM call, whereas
building the same expression tree from ``Column`` objects takes thousands.
"""

from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Format a string literal, escaping dollar signs to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def number(value: float | None) -> str:
    """Format a BIGINT or DOUBLE literal at full precision. None becomes a null DOUBLE."""
    if value is None:
        return "double(NULL)"
    return f"{value}L" if isinstance(value, Integral) else f"double('{float(value)!r}')"


def literal(value: str | float | None) -> str:
    """Format a STRING, BOOLEAN, INT or DOUBLE literal based on the value's Python type."""
    if isinstance(value, str):
        return string(value)
    return str(value) if isinstance(value, int) else number(value)


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    clauses = [
        f"{clause} {', '.join(map(identifier, names))}"
        for clause, names in (
            ("PARTITION BY", partition_cols),
            ("ORDER BY", order_cols),
        )
        if names
    ]
    return f"OVER ({' '.join([*clauses, frame])})"


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes a row into ``rows``, each mapping columns to expressions."""
    structs = (
        f"named_struct({', '.join(f'{string(name)}, {expr}' for name, expr in row.items())})"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"
