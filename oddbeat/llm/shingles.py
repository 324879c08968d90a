"""Convert texts to sets of word shingles. Shingles and sets are identified by 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from oddbeat.llm.tasks import with_text_results
from oddbeat.llm.texts import (
    TextBatch,
    counts_to_bounds,
    combine_hashes,
    to_list_array,
    concat_ranges,
    find_runs,
    span_hashes,
    sum_by_group,
    utf8,
)


def with_shingles(
    docs: DataFrame, text_col: str, width: int, fraction: float = 1
) -> DataFrame:
    """Add the ``size``, ``set_id`` and sorted ``shingles`` of each text's shingle set.

    If ``fraction`` is below 1, only shingles in that fraction of the hash range are included. The
    sampled range is the same for every text, and sampling does not affect the size or the id.
    """
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63

    def compute_shingle_columns(batch: pa.Array) -> dict:
        shingles, bounds = shingle_sets(batch, width)
        sampled = np.flatnonzero(shingles <= max_hash)
        return {
            "size": np.diff(bounds),
            "set_id": combine_hashes(
                sum_by_group(shingles, bounds), np.diff(bounds)
            ).view(np.int64),
            "shingles": to_list_array(
                np.searchsorted(sampled, bounds), shingles[sampled]
            ),
        }

    schema = "size BIGINT, set_id BIGINT, shingles ARRAY<BIGINT>"
    return with_text_results(docs, text_col, schema, compute_shingle_columns)


def shingle_sets(batch: pa.Array, width: int) -> TextBatch:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with 1 to ``width`` words yields a single shingle. Words are split on ASCII whitespace,
    and A-Z are lowercased.
    """
    texts = utf8(pc.ascii_lower(batch))
    is_space = (texts.units == 0x20) | (texts.units >= 0x09) & (texts.units <= 0x0D)
    starts, ends, word_bounds = find_runs(texts, ~is_space)
    word_counts = np.diff(word_bounds)

    # Zero-pad each text so that a short one still fills a complete shingle.
    offsets = counts_to_bounds(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = span_hashes(
        texts.units, starts, ends
    )
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = combine_hashes(
        *(padded[shift : shift + offsets[-1]] for shift in range(width))
    )
    shingles = hashes[concat_ranges(offsets[:-1], counts)].view(np.int64)
    bounds = counts_to_bounds(counts)

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return TextBatch(shingles[unique_indices], np.searchsorted(unique_indices, bounds))
