"""Row positions, lead values and running totals for groups of any size.

A window function processes each group in one task, which is the best plan for normal-sized groups.
Oversized groups are range-partitioned evenly instead. Each partition is numbered independently,
and a window over one summary row per group and partition provides the partition's offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from oddbeat.functions.sql_text import identifier, over
from oddbeat.operators.frames import aggregate, join_on_keys, with_expressions
from oddbeat.operators.groups import apply_by_group_size
from oddbeat.settings import MAX_GROUP_ROWS
from oddbeat.sources.workspace import materialize

LeadSpecs = Mapping[str, tuple[str, int]]

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
# Many small blocks hash to tasks more evenly than a few large ones.
_BLOCK_ROWS = 4000


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    leads: LeadSpecs | None = None,
) -> DataFrame:
    """Add ``pos``, each row's zero-based position in its group by ``order``, and ``group_size``.

    Tied rows get distinct positions. If ``keys`` is empty, all rows form one group. ``leads`` maps
    additional column names to ``(column, offset)``: the value of that column ``offset`` rows later,
    or null past the end of the group. ``df`` is scanned more than once.
    """

    def number_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.selectExpr(
            "*",
            f"row_number() {over(keys, order)} - 1L AS pos",
            f"count(*) {over(keys, order, _UNBOUNDED_FRAME)} AS group_size",
            *_lead_expressions(leads or {}, over(keys, order)),
        )

    def number_large_groups(groups_df: DataFrame) -> DataFrame:
        numbered_df = _number_rows_by_partition(groups_df, keys, order)
        return _with_leads_by_block(numbered_df, keys, leads) if leads else numbered_df

    return apply_by_group_size(df, keys, number_small_groups, number_large_groups)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], amounts: Mapping[str, str]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``amounts``."""
    sums = {name: f"sum(coalesce({amount}, 0))" for name, amount in amounts.items()}

    def sum_small_groups(groups_df: DataFrame) -> DataFrame:
        window = over(keys, order, _CUMULATIVE_FRAME)
        return with_expressions(
            groups_df, {name: f"{sql} {window}" for name, sql in sums.items()}
        )

    def sum_large_groups(groups_df: DataFrame) -> DataFrame:
        sorted_df = _range_partition_and_sort(groups_df, [*keys, *order])
        partition_keys = [*keys, "_slice"]
        offset_sql = ", ".join(
            _preceding_partitions_sum_sql(identifier(name), keys) for name in sums
        )
        offsets_df = aggregate(sorted_df, partition_keys, **sums).select(
            *partition_keys, expr(f"struct({offset_sql}) AS _offsets")
        )
        total_exprs = {
            name: f"_offsets.col{i} + {sql} {over(partition_keys, ['_row'], _CUMULATIVE_FRAME)}"
            for i, (name, sql) in enumerate(sums.items(), start=1)
        }
        totals_df = with_expressions(
            _with_partition_offsets(sorted_df, offsets_df, keys), total_exprs
        )
        return totals_df.select(*groups_df.columns, *total_exprs)

    return apply_by_group_size(df, keys, sum_small_groups, sum_large_groups)


def _number_rows_by_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sorted_df = _range_partition_and_sort(df, [*keys, *order])
    counts_df = aggregate(
        sorted_df, [*keys, "_slice"], _rows="count(*)", _first_row="min(_row)"
    )
    offsets_df = counts_df.select(
        *keys,
        "_slice",
        expr(f"{_preceding_partitions_sum_sql('_rows', keys)} - _first_row AS _offset"),
        expr(f"sum(_rows) {over(keys)} AS group_size"),
    )
    joined_df = _with_partition_offsets(sorted_df, offsets_df, keys)
    return joined_df.select(*df.columns, expr("_row + _offset AS pos"), "group_size")


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding ``_slice`` (partition id) and ``_row`` (sequence within it).

    Range bounds are sampled and differ between runs, so the result is materialized. The source
    partition id breaks ties, which spreads heavily repeated sort keys across partitions.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*order, "_origin").drop("_origin")
    return materialize(
        partitioned_df.sortWithinPartitions(*order).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )


def _preceding_partitions_sum_sql(amount: str, keys: Sequence[str]) -> str:
    return f"sum({amount}) {over(keys, ['_slice'], _CUMULATIVE_FRAME)} - {amount}"


def _with_partition_offsets(
    df: DataFrame, offsets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: one row per oversized group (a limited number), plus one per partition.
    return join_on_keys(df, broadcast(offsets_df), [*keys, "_slice"])


def _with_leads_by_block(
    numbered_df: DataFrame, keys: Sequence[str], leads: LeadSpecs
) -> DataFrame:
    """Compute leads per block of positions, copying each block's first rows to the previous one."""
    max_offset = max(offset for _, offset in leads.values())
    block_size = max(
        max_offset, min(_BLOCK_ROWS, MAX_GROUP_ROWS.of(numbered_df.sparkSession))
    )
    row_block = f"pos DIV {block_size}"
    overlap_block = f"greatest(pos - {max_offset}, 0) DIV {block_size}"
    return (
        numbered_df.selectExpr(
            "*", f"explode(sequence({overlap_block}, {row_block})) AS _block"
        )
        .selectExpr("*", *_lead_expressions(leads, over([*keys, "_block"], ["pos"])))
        .filter(f"_block = {row_block}")
        .drop("_block")
    )


def _lead_expressions(leads: LeadSpecs, window: str) -> list[str]:
    return [
        f"lead({identifier(column)}, {offset}) {window} AS {identifier(name)}"
        for name, (column, offset) in leads.items()
    ]
