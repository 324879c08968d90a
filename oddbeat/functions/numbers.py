"""Numeric helpers that safely handle nulls, NaN, infinities and zero denominators."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from oddbeat.errors import SettingError
from oddbeat.functions.sql_text import identifier


def all_finite(*col_names: str) -> str:
    """Return a non-nullable SQL predicate that none of the columns is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions = [
        f"abs(double({identifier(name)})) < double('inf')" for name in col_names
    ]
    return f"coalesce({' AND '.join(conditions) or 'true'}, false)"


def finite_or_null(col_name: str) -> Column:
    """Return the column with NaN and infinities replaced by null."""
    return expr(f"if({all_finite(col_name)}, {identifier(col_name)}, NULL)")


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def to_exact_decimal(fraction: float | Decimal) -> Decimal:
    """Convert a fraction in [0, 1] to an exact Decimal, so that 0.995 * 200 is exactly 199."""
    if not 0 <= fraction <= 1:
        raise SettingError(f"a share must lie between 0 and 1, but {fraction} does not")
    return Decimal(str(fraction))
