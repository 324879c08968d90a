"""Exact-size random sampling. Results depend only on the seed and the rows' unique ids."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddbeat.functions.draws import (
    HASH_RANGE,
    hash_to_fraction,
    seeded_hash,
    oversampled_size,
)
from oddbeat.functions.numbers import to_exact_decimal
from oddbeat.operators.frames import aggregate
from oddbeat.operators.groups import join_group_columns, count_by_group
from oddbeat.operators.ordering import with_position
from oddbeat.operators.quantiles import Distribution
from oddbeat.sources.workspace import materialize

IS_TRAIN = "subset = 'train'"
IS_TEST = "subset = 'test'"


def with_train_test_split(
    df: DataFrame,
    id_col: str = "reading_id",
    test_fraction: float = 0.25,
    seed: int = 123,
) -> DataFrame:
    """Add ``subset``: 'test' for exactly ``ceil(test_fraction * n)`` random rows, else 'train'.

    The test rows are those with the lowest seeded hashes. Finding the cutoff takes a few aggregate
    passes over the ids; the rows are never sorted or shuffled.
    """
    hash_expr = seeded_hash("split", seed, id_col)
    hashes = Distribution(df.selectExpr(f"{hash_expr} AS drawn"), "drawn", HASH_RANGE)
    cutoff_rank = math.ceil(to_exact_decimal(test_fraction) * hashes.size) - 1
    is_test = (
        f"{hash_expr} <= {hashes.at_ranks([cutoff_rank])[cutoff_rank]}L"
        if cutoff_rank >= 0
        else "false"
    )
    return df.selectExpr("*", f"if({is_test}, 'test', 'train') AS subset")


class SamplingIndex(NamedTuple):
    """The keys, ids and group sizes of a DataFrame, used to avoid expensive rescans of it."""

    ids: DataFrame
    sizes: DataFrame


def with_stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float,
    id_col: str,
    seed: int,
    sampling_index: SamplingIndex | None = None,
) -> DataFrame:
    """Add ``picked``: true for exactly ``floor(fraction * n)`` random rows of each group of n.

    Each group's sample is the rows with the lowest seeded hashes. Only candidate ids with a low
    enough hash are ranked. That gives one cutoff per group, so ``df`` itself is not shuffled. If
    ``sampling_index`` is provided, ``df`` is also scanned only once.
    """
    sampling_index = sampling_index or SamplingIndex(df, count_by_group(df, keys))
    hash_expr = seeded_hash("pick", seed, id_col)
    sample_size = f"floor(_rows * {to_exact_decimal(fraction):f}BD)"
    hashes_df = sampling_index.ids.select(*keys, expr(f"{hash_expr} AS _drawn"))
    candidates_df = (
        join_group_columns(hashes_df, sampling_index.sizes, keys)
        .withColumnRenamed("group_size", "_rows")
        .filter(
            f"{hash_to_fraction('_drawn')} * _rows <= {oversampled_size(sample_size)}"
        )
    )
    cutoffs_df = aggregate(
        with_position(materialize(candidates_df), keys, ["_drawn"]),
        keys,
        _cut=f"max(if(pos < {sample_size}, _drawn, NULL))",
        group_size="max(_rows)",
    )
    is_sampled = expr(f"coalesce({hash_expr} <= _cut, false) AS picked")
    return join_group_columns(df, cutoffs_df, keys).select(*df.columns, is_sampled)
