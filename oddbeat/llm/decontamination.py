"""Detect benchmark contamination in documents.

The benchmark is size-checked, compiled into Wu-Manber tables and broadcast, so documents are
searched without a shuffle.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    col,
    concat_ws,
    expr,
    greatest,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from oddbeat.errors import SettingError
from oddbeat.llm.columns import quoted_col, sanitize_utf8
from oddbeat.llm.tables import stored
from oddbeat.llm.tasks import CachedBroadcast, with_text_results
from oddbeat.llm.texts import (
    TextBatch,
    counts_to_bounds,
    to_list_array,
    bounds_to_group_ids,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from oddbeat.llm.wu_manber import WuManberMatcher, Words

RESULT_COLUMNS = ("n_words", "hit_spans", "item_ids", "n_hit", "contaminated")

_MATCH_SCHEMA = "n_words BIGINT, hit_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, item_ids ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    words_per_hit: int = 20,
    pass_bytes: int = 2**24,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Search each document's full text for benchmark overlap and flag contaminated documents.

    A *window* is an n-gram of ``window`` words from an item, or the whole item if it is shorter. A
    *hit* is a word covered by a matching window. Adds ``n_words``, ``hit_spans`` (word offset
    ranges, end exclusive), ``item_ids`` (sorted strings), ``n_hit`` and ``contaminated`` (at least
    one hit per ``words_per_hit`` words). A benchmark larger than ``pass_bytes`` is processed in
    multiple passes. The counts are the same, but spans from different passes may overlap.

    Null or empty text has no words, in both inputs. Item ids are deduplicated, and items with a
    null id produce hits but are omitted from ``item_ids``. All document rows, including duplicates,
    are preserved with their columns; columns that share a result column's name are replaced. An
    empty benchmark produces no hits, and empty ``docs`` produce no rows.
    """
    if window < 1:
        raise SettingError("a window must have at least one word")
    items = benchmark.select(
        quoted_col(item_id_col).cast("string").alias("id"),
        sanitize_utf8(item_text_col).alias("text"),
    )
    items = items.filter(col("text") != "").distinct()
    total_bytes = items.select(
        F.sum(octet_length(concat_ws("", "id", "text")))
    ).first()[0]
    num_passes = ceil((total_bytes or 1) / pass_bytes)

    result_df = docs.drop(*RESULT_COLUMNS)
    for pass_idx in range(num_passes):
        shard = items.filter(
            pmod(xxhash64("id", "text"), num_passes) == pass_idx
        ).toArrow()
        index = CachedBroadcast(docs.sparkSession, _BenchmarkIndex(shard, window))
        result_df = (_search_and_merge_hits if pass_idx else _search_benchmark)(
            result_df, text_col, index
        )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (words_per_hit * n_hit >= col("n_words"))
    hit_counts_df = result_df.withColumn(
        "n_hit", _count_covered_words(col("hit_spans"))
    )
    return hit_counts_df.withColumn("contaminated", is_contaminated)


def _search_benchmark(
    docs: DataFrame, text_col: str, index: CachedBroadcast
) -> DataFrame:
    return with_text_results(
        docs, text_col, _MATCH_SCHEMA, lambda chunk: index.value.search(chunk)
    )


def _search_and_merge_hits(
    found: DataFrame, text_col: str, index: CachedBroadcast
) -> DataFrame:
    """Merge new hits with earlier ones, which are materialized so a task holds only one index."""
    previous_df = stored(found.withColumn("n_hit", struct("hit_spans", "item_ids")))
    merged_cols = {
        name: sort_array(array_union(name, col("n_hit")[name]))
        for name in ("hit_spans", "item_ids")
    }
    return (
        _search_benchmark(previous_df, text_col, index)
        .withColumns(merged_cols)
        .drop("n_hit")
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        word_count = acc.words + end - greatest(acc.end, span.start)
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(
        sorted_spans, expr("struct(0L AS words, 0L AS end)"), merge_span
    ).words


class _WindowIndex:
    """Inverted index from distinct windows of one length to the items that contain them."""

    def __init__(
        self, words: Words, starts: np.ndarray, length: int, items: np.ndarray
    ):
        codes = pc.dictionary_encode(words.spellings).indices.to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
        window_keys = windows.view(f"V{windows.itemsize * length}").ravel()
        _, first_idx, pattern_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        self.matcher = WuManberMatcher(words, starts[first_idx], length)
        pattern_ids, self.items = _distinct_pairs(
            pattern_ids[items >= 0], items[items >= 0]
        )
        self.item_bounds = np.searchsorted(pattern_ids, np.arange(len(first_idx) + 1))


class _BenchmarkIndex:
    """Search index over benchmark item windows, grouped by window length."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].cast(pa.large_string()).combine_chunks())
        self._ids = pc.unique(items["id"]).drop_null().sort()
        item_idx = pc.index_in(items["id"], self._ids).fill_null(-1).to_numpy()
        sizes = np.diff(words.bounds)
        self._by_length = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
            counts = np.where(
                np.minimum(sizes, window) == length, sizes - length + 1, 0
            )
            starts = concat_ranges(words.bounds[:-1], counts)
            self._by_length.append(
                _WindowIndex(words, starts, length, np.repeat(item_idx, counts))
            )

    def search(self, chunk: pa.Array) -> dict:
        """Return the word count, hit spans and matching item ids for each text."""
        words = Words.of(chunk)
        word_to_text = bounds_to_group_ids(words.bounds)
        is_hit = np.zeros(len(words.hashes), bool)
        matched_texts = [word_to_text[:0]]
        matched_items = [word_to_text[:0]]
        for window_index in self._by_length:
            positions, patterns = window_index.matcher.find(words)
            for offset in range(window_index.matcher.length):
                is_hit[positions + offset] = True
            text_idx, pattern_ids = _distinct_pairs(word_to_text[positions], patterns)
            item_starts = window_index.item_bounds[pattern_ids]
            counts = window_index.item_bounds[pattern_ids + 1] - item_starts
            matched_texts.append(np.repeat(text_idx, counts))
            matched_items.append(window_index.items[concat_ranges(item_starts, counts)])
        text_idx, item_idx = _distinct_pairs(
            np.concatenate(matched_texts), np.concatenate(matched_items)
        )

        starts, ends, bounds = find_runs(TextBatch(is_hit, words.bounds), is_hit)
        text_starts = words.bounds[word_to_text[starts]]
        item_bounds = counts_to_bounds(np.bincount(text_idx, minlength=len(chunk)))
        return {
            "n_words": np.diff(words.bounds),
            "hit_spans": to_list_array(
                bounds,
                to_struct_array(start=starts - text_starts, end=ends - text_starts),
            ),
            "item_ids": to_list_array(item_bounds, self._ids.take(item_idx)),
        }


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 2**32)
