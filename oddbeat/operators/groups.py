"""Group operations for heavily skewed data, where one hot key may hold a third of all rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from oddbeat.operators.frames import aggregate, join_on_keys
from oddbeat.settings import MAX_BROADCAST_GROUPS, MAX_GROUP_ROWS
from oddbeat.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def count_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each group as ``group_size``."""
    return aggregate(df, keys, group_size="count(*)")


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], default_fn: Transform, oversized_fn: Transform
) -> DataFrame:
    """Apply ``default_fn`` to groups that fit in a single task, and ``oversized_fn`` to the rest.

    Detecting oversized groups takes one map-side aggregation over the keys. If there are too many
    to broadcast, only the largest count as oversized, so each remaining group holds a tiny fraction
    of the rows. If ``keys`` is empty, all rows form one group.
    """
    sizes_df = count_by_group(df, keys)
    hot_keys = _collect_largest_oversized_groups(sizes_df)
    if hot_keys.num_rows == 0:
        return default_fn(df)
    if not keys:
        return oversized_fn(df)
    hot_keys_df = _broadcast_arrow_table(hot_keys, sizes_df)
    return default_fn(join_on_keys(df, hot_keys_df, keys, "left_anti")).unionByName(
        oversized_fn(join_on_keys(df, hot_keys_df, keys, "left_semi"))
    )


def join_group_columns(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join group-level columns onto every row, handling key skew.

    ``groups_df`` has one narrow row per group in ``df``, including its ``group_size``. It is
    broadcast if it is small enough. Otherwise only the hot keys are broadcast, to avoid shuffling
    their rows, and the remaining groups use a shuffle join.
    """
    broadcast_limit = MAX_BROADCAST_GROUPS.of(df.sparkSession)
    head = groups_df.limit(broadcast_limit + 1).toArrow()
    if head.num_rows <= broadcast_limit:
        return join_on_keys(df, _broadcast_arrow_table(head, groups_df), keys)
    groups_df = materialize(groups_df)
    hot_keys_df = _broadcast_arrow_table(
        _collect_largest_oversized_groups(groups_df), groups_df
    )
    rest_df = join_on_keys(df, hot_keys_df, keys, "left_anti")
    return join_on_keys(df, hot_keys_df, keys).unionByName(
        join_on_keys(rest_df, groups_df, keys)
    )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a heavily duplicated key would
    overload one task. To avoid that, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_at", [np.arange(batch.num_rows)])
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def _collect_largest_oversized_groups(groups_df: DataFrame) -> pa.Table:
    spark = groups_df.sparkSession
    hot_keys_df = groups_df.filter(f"group_size > {MAX_GROUP_ROWS.of(spark)}")
    return (
        hot_keys_df.orderBy(desc("group_size"))
        .limit(MAX_BROADCAST_GROUPS.of(spark))
        .toArrow()
    )


def _broadcast_arrow_table(table: pa.Table, source_df: DataFrame) -> DataFrame:
    return broadcast(source_df.sparkSession.createDataFrame(table, source_df.schema))
