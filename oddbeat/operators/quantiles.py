"""Exact quantiles that, unlike ``percentile``, never collect all of a column's values in one task."""

import math
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oddbeat.functions.numbers import to_exact_decimal
from oddbeat.functions.sql_text import identifier, number
from oddbeat.operators.frames import aggregate
from oddbeat.operators.ordering import with_position

# One pass divides a range of values into at most this many bins.
BINS_PER_PASS = 4096


class _Bin(NamedTuple):
    first_rank: int
    size: float
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        return self.first_rank <= rank < self.first_rank + self.size

    def part_of(self, value: str) -> str | None:
        """Return SQL for a value's equal-width sub-bin index, or None if too small to split."""
        # Halve before subtracting so that the difference of two extreme values cannot overflow.
        half_width = (self.high / 2 - self.low / 2) / BINS_PER_PASS
        if self.size <= BINS_PER_PASS or half_width == 0:
            return None
        return f"floor(({value} / 2 - {number(self.low / 2)}) / {number(half_width)})"


class Distribution:
    """Exact order statistics for a column of finite numbers, computed without sorting.

    A histogram locates the bin that contains a rank, and only that bin is refined further. Every
    pass is a map-side aggregate, and a trillion uniformly distributed values need four passes.
    ``rows`` is scanned once per pass, so it should be cheap to scan. Nulls are ignored. ``bounds``
    is a range known to contain all values; providing it saves a pass.
    """

    def __init__(
        self, rows: DataFrame, column: str, bounds: tuple[float, float] | None = None
    ):
        self._values = rows.selectExpr(f"{identifier(column)} AS value")
        low, high = (
            bounds or self._values.selectExpr("min(value)", "max(value)").first()
        )
        self._bins = [] if low is None else self._divide([_Bin(0, math.inf, low, high)])
        self.size: int = sum(b.size for b in self._bins)

    def at_ranks(self, ranks: Iterable[int]) -> dict[int, float]:
        """Return the value at each of the zero-based ``ranks``, where rank 0 is the minimum."""
        targets = set(ranks)
        if not all(0 <= rank < self.size for rank in targets):
            raise IndexError(
                f"ranks {sorted(targets)} do not all lie among {self.size} values"
            )
        bins, values = self._bins, {}
        while True:
            bin_by_rank = {
                rank: next(b for b in bins if b.holds(rank))
                for rank in targets - set(values)
            }
            values |= {
                rank: b.low for rank, b in bin_by_rank.items() if b.low == b.high
            }
            if len(values) == len(targets):
                return values
            bins = self._divide(
                sorted({b for b in bin_by_rank.values() if b.low != b.high})
            )

    def quantiles(self, fractions: Sequence[float | Decimal]) -> list[float | None]:
        """Return quantiles interpolated at rank ``fraction * (size - 1)``; all None if empty."""
        if self.size == 0:
            return [None] * len(fractions)
        ranks = [to_exact_decimal(fraction) * (self.size - 1) for fraction in fractions]
        values = self.at_ranks(
            fn(rank) for rank in ranks for fn in (math.floor, math.ceil)
        )
        pairs = [(values[math.floor(rank)], values[math.ceil(rank)]) for rank in ranks]
        return [
            low + (high - low) * float(rank % 1)
            for rank, (low, high) in zip(ranks, pairs)
        ]

    def _divide(self, parents: Sequence[_Bin]) -> list[_Bin]:
        conditions = [
            f"value >= {number(p.low)} AND value <= {number(p.high)}" for p in parents
        ]

        def build_case_sql(results: Iterable[object]) -> str:
            cases = (
                f"WHEN {cond} THEN {result}"
                for cond, result in zip(conditions, results)
            )
            return f"CASE {' '.join(cases)} END"

        sub_bin_exprs = [parent.part_of("value") for parent in parents]
        binned_df = self._values.filter(" OR ".join(conditions)).selectExpr(
            "value",
            f"{build_case_sql(range(len(parents)))} AS parent",
            f"{build_case_sql(expr or 0 for expr in sub_bin_exprs)} AS part",
            f"{build_case_sql(0 if expr else 'value' for expr in sub_bin_exprs)} AS exact",
        )
        summary_df = aggregate(
            binned_df,
            ["parent", "part", "exact"],
            low="min(value)",
            high="max(value)",
            size="count(*)",
        )
        # Safe to collect: each parent produces at most BINS_PER_PASS + 1 rows.
        bin_stats = summary_df.select("low", "high", "size", "parent").collect()
        next_rank = [parent.first_rank for parent in parents]
        bins = []
        for low, high, size, parent in sorted(bin_stats):
            bins.append(_Bin(next_rank[parent], size, low, high))
            next_rank[parent] += size
        return bins


def quantiles_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float | Decimal],
) -> DataFrame:
    """Return ``group_size`` and the named exact quantiles for each group with non-null values."""
    values_df = rows.select(*keys, col(column).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    quantiles = {}
    for name, fraction in fractions.items():
        rank = f"({number(float(fraction))} * (group_size - 1))"
        low, high = (
            f"max(if(pos = {fn}{rank}, _value, NULL))" for fn in ("floor", "ceil")
        )
        quantiles[name] = f"{low} + ({high} - {low}) * ({rank} - floor{rank})"
    return aggregate(
        with_position(values_df, keys, ["_value"]), [*keys, "group_size"], **quantiles
    )
