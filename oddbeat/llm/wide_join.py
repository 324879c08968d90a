"""Join wide text rows to a narrow lookup table while shuffling as little text as possible.

A small table is broadcast. For a larger one, a size-bounded Bloom filter of its keys is broadcast
instead, and only the rows that pass it are shuffled for the exact join. All bits of a key lie in
one machine word, as in Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters" (2007), so the filter is an ordinary table and the membership test a built-in expression.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from oddbeat.functions.sql_text import identifier
from oddbeat.llm.tables import MAX_BROADCAST_ROWS
from oddbeat.operators.frames import aggregate, join_on_keys
from oddbeat.settings import IntSetting

# Maximum size of the broadcast Bloom filter. Below this limit it uses two bytes per key.
MAX_FILTER_BYTES = IntSetting("spark.oddbeat.maxFilterBytes", 64 * 2**20)

_BLOCK_WORDS, _BITS_PER_KEY = 16, 4
# The false positive rate is about 0.5% at the target load and over 50% at the maximum load.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def join_wide(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Inner join ``wide_df`` to a materialized ``lookup_df``, or left join if ``keep_unmatched``.

    Join keys must have the same types on both sides and use null-safe equality. The lookup table's
    size affects only the plan: if it is too large even for a Bloom filter, a plain shuffle join is
    used. A Bloom-filtered left join scans ``wide_df`` twice instead of shuffling all of it.
    """
    spark = wide_df.sparkSession
    n_rows = lookup_df.count()
    how = "left" if keep_unmatched else "inner"
    if n_rows <= MAX_BROADCAST_ROWS.of(spark):
        return join_on_keys(wide_df, broadcast(lookup_df), keys, how)
    target_blocks = n_rows // (_KEYS_PER_WORD * _BLOCK_WORDS) + 1
    blocks = min(target_blocks, MAX_FILTER_BYTES.of(spark) // (8 * _BLOCK_WORDS))
    if n_rows >= blocks * _BLOCK_WORDS * _MOST_KEYS_PER_WORD:
        return join_on_keys(wide_df, lookup_df, keys, how)
    candidates, unmatched = split_by_bloom_filter(wide_df, lookup_df, keys, blocks)
    joined = join_on_keys(candidates, lookup_df, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def split_by_bloom_filter(
    wide_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``wide_df`` into possible matches and definite non-matches, without shuffling it."""
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    block = f"shiftrightunsigned({key_hash}, 32) % {blocks}"
    word = f"int(shiftrightunsigned({key_hash}, 24) % {_BLOCK_WORDS})"
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask = f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"

    entries = lookup_df.selectExpr(
        f"{block} AS _block", f"{word} AS word", f"{mask} AS mask"
    )
    words = ", ".join(f"bit_or(if(word = {i}, mask, 0L))" for i in range(_BLOCK_WORDS))
    bloom = aggregate(entries, ["_block"], _words=f"array({words})")
    probed = wide_df.join(broadcast(bloom), expr(f"{block} = _block"), "left")
    might_match = expr(f"(coalesce(_words[{word}], 0L) & {mask}) = {mask}")
    return tuple(
        probed.filter(cond).drop(*bloom.columns) for cond in (might_match, ~might_match)
    )
