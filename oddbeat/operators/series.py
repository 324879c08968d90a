"""Long-format sensor time series: positions, sliding windows, injected spikes and incidents.

A *point* is a row with a series id, a timestamp and a finite value. A *window* holds consecutive
values of one series. It is stored on the row of its first point, as ``x0``, ``x1`` and so on.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from oddbeat.functions.numbers import all_finite
from oddbeat.functions.sql_text import number, over, inline_rows
from oddbeat.operators.frames import aggregate, with_expressions
from oddbeat.operators.ordering import with_position
from oddbeat.settings import MAX_GROUP_ROWS

WINDOW_WIDTH = 10
# Synthetic test spikes: maps each position to the magnitude added to its value.
SPIKES = {50: 6.0, 150: 7.0, 250: 8.0}

_SERIES_KEYS = ["series_id"]
_TIME_ORDER = ("measured_at", "value")


def window_columns(width: int = WINDOW_WIDTH) -> list[str]:
    """Return the names of a window's value columns, which are also a window model's inputs."""
    return [f"x{offset}" for offset in range(width)]


def window_array_sql(width: int = WINDOW_WIDTH) -> str:
    """Return SQL for a window's values as one array."""
    return f"array({', '.join(window_columns(width))})"


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep only rows with a series id, a timestamp and a finite value."""
    non_null_df = df.filter("series_id IS NOT NULL AND measured_at IS NOT NULL")
    return non_null_df.filter(all_finite("value"))


def with_positions(points: DataFrame) -> DataFrame:
    """Add each point's ``pos`` in its series and the series' length, ``group_size``."""
    return with_position(points, _SERIES_KEYS, _TIME_ORDER)


def with_sliding_windows(
    points: DataFrame,
    width: int = WINDOW_WIDTH,
    order: Sequence[str] = _TIME_ORDER,
    include_last: bool = False,
) -> DataFrame:
    """Extend :func:`with_positions` with the window starting at each point and its ``end_time``.

    ``is_window`` marks the rows that start a valid window. The last full window of a series counts
    only with ``include_last``, so by default n points produce ``n - width`` windows.
    """
    leads = {
        name: ("value", offset) for offset, name in enumerate(window_columns(width))
    }
    leads["end_time"] = ("measured_at", width - 1)
    is_window = f"pos + {width} {'<=' if include_last else '<'} group_size AS is_window"
    return with_position(points, _SERIES_KEYS, order, leads).selectExpr("*", is_window)


def build_sliding_windows(points: DataFrame, **options) -> DataFrame:
    """Return only the rows of :func:`with_sliding_windows` that start a valid window."""
    return (
        with_sliding_windows(points, **options)
        .filter("is_window")
        .drop("is_window", "group_size")
    )


def get_latest_windows(points: DataFrame, width: int = WINDOW_WIDTH) -> DataFrame:
    """Return each series' last :func:`build_sliding_windows` window without numbering all points.

    Spark applies the rank limit before the shuffle, so a long series shuffles only a few points.
    """
    recency_rank = "row_number() OVER (PARTITION BY series_id ORDER BY measured_at DESC, value DESC) AS age"
    latest_df = points.selectExpr("series_id", "value", recency_rank).filter(
        f"age <= {width + 1}"
    )
    value_exprs = {
        name: f"max(if(age = {width + 1 - offset}, value, NULL))"
        for offset, name in enumerate(window_columns(width))
    }
    starts_df = aggregate(points, _SERIES_KEYS, pos=f"count(*) - {width + 1}").filter(
        "pos >= 0"
    )
    return starts_df.join(
        aggregate(latest_df, _SERIES_KEYS, **value_exprs), _SERIES_KEYS
    )


def with_spikes(points: DataFrame, spikes: Mapping[int, float] = SPIKES) -> DataFrame:
    """Inject spikes into ``value`` by ``pos``, recording the added magnitude in ``spike``."""
    magnitude = _spike_at_sql("pos", spikes)
    return with_expressions(
        points, {"spike": magnitude, "value": f"value + {magnitude}"}
    )


def with_spiked_values(
    windows_df: DataFrame,
    spikes: Mapping[int, float] = SPIKES,
    width: int = WINDOW_WIDTH,
) -> DataFrame:
    """Inject each spike into the values of every window that covers its position."""
    spiked_exprs = {
        name: f"{name} + {_spike_at_sql(f'pos + {offset}', spikes)}"
        for offset, name in enumerate(window_columns(width))
    }
    return with_expressions(windows_df, spiked_exprs)


def _spike_at_sql(pos_expr: str, spikes: Mapping[int, float]) -> str:
    cases = " ".join(
        f"WHEN {pos} THEN {number(float(size))}" for pos, size in spikes.items()
    )
    return f"CASE {pos_expr} {cases} ELSE 0D END" if spikes else "0D"


def spike_coverage(
    scored_df: DataFrame,
    spikes: Mapping[int, float] = SPIKES,
    width: int = WINDOW_WIDTH,
) -> DataFrame:
    """Return one row per injected spike, with detection results for the windows that cover it.

    ``scored_df`` must have every point, with ``loss`` and ``is_anomaly`` for the window it starts.
    """
    spikes_expr = inline_rows(
        {"at": f"{pos}L", "spike": number(float(size))} for pos, size in spikes.items()
    )
    covering_df = scored_df.selectExpr("*", spikes_expr).filter(
        f"at - pos BETWEEN 0 AND {width - 1}"
    )
    summary_df = aggregate(
        covering_df,
        ["series_id", "at", "spike"],
        is_planted="bool_or(pos = at)",
        covering_windows="count(loss)",
        flagged_windows="count_if(is_anomaly)",
        max_loss="max(loss)",
        detected="bool_or(is_anomaly)",
    )
    return (
        summary_df.filter("is_planted")
        .drop("is_planted")
        .withColumnRenamed("at", "pos")
    )


def merge_overlapping_windows(
    flagged_df: DataFrame, width: int = WINDOW_WIDTH
) -> DataFrame:
    """Transitively merge windows that share a point into ranges.

    Windows are first merged within blocks of positions. Only the two ranges at a block's boundaries
    can overlap another block, so only those are merged in a second pass per series.
    """
    block_size = max(width, MAX_GROUP_ROWS.of(flagged_df.sparkSession))
    ranges_df = flagged_df.selectExpr(
        "series_id",
        f"pos DIV {block_size} AS block",
        "pos AS start_pos",
        f"pos + {width - 1} AS end_pos",
        "measured_at AS start_time",
        "end_time",
        "1L AS flagged_windows",
        "loss AS max_loss",
    )
    is_boundary = (
        f"start_pos % {block_size} < {width} OR end_pos DIV {block_size} > block"
    )
    regrouped_df = with_expressions(
        _merge_ranges(ranges_df), {"block": f"if({is_boundary}, -1, block)"}
    )
    return _merge_ranges(regrouped_df).drop("block")


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    window = over(["series_id", "block"], ["start_pos"])
    marked_df = ranges_df.selectExpr(
        "*", f"start_pos > lag(end_pos, 1, -1) {window} AS opens"
    )
    return aggregate(
        marked_df.selectExpr("*", f"count_if(opens) {window} AS range_no"),
        ["series_id", "block", "range_no"],
        start_pos="min(start_pos)",
        end_pos="max(end_pos)",
        start_time="min(start_time)",
        end_time="max(end_time)",
        flagged_windows="sum(flagged_windows)",
        max_loss="max(max_loss)",
    ).drop("range_no")
