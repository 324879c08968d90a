"""Whole-table column statistics, collected to the driver and used as literals in query plans."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from oddbeat.functions.sql_text import identifier, number
from oddbeat.operators.frames import aggregate


class Scaling(NamedTuple):
    """Z-score standardization parameters. A standard deviation of 0 maps every value to 0."""

    mean: float
    deviation: float

    def apply(self, value: str) -> str:
        """Return SQL that standardizes ``value``."""
        factor = 1 / self.deviation if self.deviation else 0.0
        return f"({value} - {number(self.mean)}) * {number(factor)}"


class SummaryStats(NamedTuple):
    """Statistics of a column's non-null values. The sample standard deviation needs at least two."""

    size: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None

    def threshold(self, num_stddevs: float = 2.0) -> float | None:
        """Return the value ``num_stddevs`` standard deviations above the mean."""
        return (
            None if self.deviation is None else self.mean + num_stddevs * self.deviation
        )

    def scaling(self) -> Scaling:
        """Return the scaling that standardizes the values to zero mean and unit variance."""
        return Scaling(self.mean or 0.0, self.deviation or 0.0)


def compute_summary_stats(df: DataFrame, column: str) -> SummaryStats:
    """Compute a column's summary statistics in one pass."""
    agg_funcs = ("count", "avg", "stddev_samp", "min", "max")
    stats = SummaryStats(
        *df.selectExpr(*(f"{fn}({identifier(column)})" for fn in agg_funcs)).first()
    )
    if stats.size > 1 and stats.low == stats.high:
        # Floating-point error must not leave every value of a constant column above its mean.
        return stats._replace(mean=stats.low, deviation=0.0)
    return stats


def histogram(
    df: DataFrame, column: str, low: float, high: float, bins: int = 50
) -> DataFrame:
    """Count values between ``low`` and ``high`` in equal-width bins, including empty bins.

    Returns ``bin_no``, ``lower_edge``, ``upper_edge`` and ``records``. Only the last bin includes
    its upper edge.
    """
    value = identifier(column)
    start = number(float(low))
    width = number(float(high - low))

    def edge_sql(bin_no: str) -> str:
        inner_edge = f"{start} + {width} * ({bin_no}) / {bins}"
        return f"if({bin_no} = {bins}, {number(float(high))}, {inner_edge})"

    # Floating-point division can be off by one bin, so correct the estimate against the bin edges.
    bin_no = f"guess - int({value} < {edge_sql('guess')}) + int({value} >= {edge_sql('guess + 1')})"
    binned_df = (
        df.filter(f"{value} IS NOT NULL")
        .selectExpr(
            value, f"floor(try_divide({value} - {start}, {width}) * {bins}) AS guess"
        )
        .selectExpr(f"int(least({bin_no}, {bins - 1})) AS bin_no", "1L AS records")
    )
    empty_bins_df = df.sparkSession.range(0, bins, 1, 1).selectExpr(
        "int(id) AS bin_no", "0L AS records"
    )
    return aggregate(
        binned_df.unionByName(empty_bins_df), ["bin_no"], records="sum(records)"
    ).selectExpr(
        "bin_no",
        f"{edge_sql('bin_no')} AS lower_edge",
        f"{edge_sql('bin_no + 1')} AS upper_edge",
        "records",
    )


def histogram_from_stats(
    df: DataFrame, column: str, stats: SummaryStats, bins: int = 50
) -> DataFrame:
    """Return a :func:`histogram` from the minimum to the maximum; empty if there are no values."""
    if stats.size == 0:
        return histogram(df, column, 0.0, 1.0, bins).filter("false")
    margin = 0.5 if stats.low == stats.high else 0.0
    return histogram(df, column, stats.low - margin, stats.high + margin, bins)
