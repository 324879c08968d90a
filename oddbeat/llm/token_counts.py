"""Exact token counting with a two-tier map-side cache.

The first tier is a compact broadcast table of token counts for frequent pre-tokens. Misses fall
back to the second tier, a per-worker cache, and then to the tokenizer library. Pre-tokens are
never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from oddbeat.llm.columns import sanitize_utf8
from oddbeat.llm.encoding import Encoder, HashTable
from oddbeat.llm.tasks import CachedBroadcast, with_text_results
from oddbeat.llm.texts import chunks, span_hashes, sum_by_group, utf8

_TABLE_SLOTS = 2**17
_SAMPLED_TEXT_BYTES = 2**13


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    sample_rows: int = 1000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` columns, computed over the full text.

    Counts match the tokenizer library's, without added special tokens, truncation or padding.
    ``tokenizer`` is a file accepted by :class:`Encoder`. The broadcast table has a fixed size of
    about 1 MB and is populated with the pre-tokens that repeat in ``sample_rows`` short texts.
    The sample affects only performance, never the counts.

    Both columns are zero for null or empty texts. All rows, including duplicates, and other
    columns are preserved; existing columns with either name are overwritten. Empty input returns
    an empty DataFrame.
    """
    spark = docs.sparkSession
    count_cache = _build_token_count_cache(
        docs.select(sanitize_utf8(text_col)), tokenizer, sample_rows
    )
    cache_tiers = CachedBroadcast(spark, (count_cache, Encoder(tokenizer)))

    def count_chunk_tokens(chunk: pa.Array) -> dict:
        cache, encoder = cache_tiers.value
        texts = utf8(chunk)
        starts, ends, bounds = encoder.pieces(texts)
        hashes = span_hashes(texts.units, starts, ends)
        lengths = cache.get(hashes).astype(np.int64)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = encoder.lengths(
            texts.units, starts[misses], ends[misses], hashes[misses]
        )
        return {
            "n_bytes": np.diff(texts.bounds),
            "n_tokens": sum_by_group(lengths, bounds),
        }

    return with_text_results(
        docs, text_col, "n_bytes BIGINT, n_tokens BIGINT", count_chunk_tokens
    )


def _build_token_count_cache(
    text_df: DataFrame, tokenizer: str | None, sample_rows: int
) -> HashTable:
    short_texts = text_df.toDF("text").filter(
        octet_length("text") <= _SAMPLED_TEXT_BYTES
    )
    sample = pa.array(
        [row.text for row in short_texts.take(sample_rows)], pa.large_string()
    )
    cache = HashTable(_TABLE_SLOTS, np.uint8)
    encoder = Encoder(tokenizer)
    for texts in map(utf8, chunks(sample, sample_rows * _SAMPLED_TEXT_BYTES)):
        starts, ends, _ = encoder.pieces(texts)
        hashes = span_hashes(texts.units, starts, ends)
        _, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        # Insert the most frequent pre-tokens last so they take priority on slot collisions.
        repeated = first_indices[np.argsort(counts)[np.count_nonzero(counts == 1) :]]
        lengths = encoder.lengths(
            texts.units, starts[repeated], ends[repeated], hashes[repeated]
        )
        fits_uint8 = lengths <= np.iinfo(np.uint8).max
        cache.put(hashes[repeated[fits_uint8]], lengths[fits_uint8])
    return cache
