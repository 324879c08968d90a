"""Vectorized text operations that run within a task, such as word splitting and hashing.

Arrow batches are processed in *chunks* of 512 KiB, so working memory scales with the chunk size
(or the longest text) rather than the batch size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Below this many spans, call overhead dominates the cost of a vectorized hashing step.
_MANY_SPANS = 500


class TextBatch(NamedTuple):
    """Concatenated texts as bytes or code points. Text i is ``units[bounds[i]:bounds[i + 1]]``."""

    units: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Ordered spans of units. Text i has the spans in ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of up to ``max_bytes``, replacing nulls with empty strings.

    Texts are never split, so one that exceeds the limit gets its own chunk.
    """
    column = column.cast(pa.large_string())
    column = column.fill_null("") if column.null_count else column
    bounds = counts_to_bounds(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield column[start:stop]
        start = stop


def utf8(chunk: pa.Array) -> TextBatch:
    """Return a zero-copy view of a chunk's UTF-8 bytes."""
    _, offsets, data = chunk.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        chunk.offset : chunk.offset + len(chunk) + 1
    ]
    return TextBatch(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_code_points(chunk: pa.Array) -> TextBatch:
    """Decode a chunk into Unicode code points."""
    utf32 = str(utf8(chunk).units.data, "utf-8").encode("utf-32-le")
    return TextBatch(
        np.frombuffer(utf32, "<u4"), counts_to_bounds(pc.utf8_length(chunk).to_numpy())
    )


def map_characters(
    code_points: np.ndarray, *funcs: Callable[[str], object]
) -> list[np.ndarray]:
    """Map each function over the code points, calling it once per distinct character."""
    unique_points = np.union1d(np.flatnonzero(np.bincount(code_points)), [0])
    results = []
    for func in funcs:
        values = np.array([func(chr(point)) for point in unique_points])
        lookup = np.zeros(unique_points[-1] + 1, values.dtype)
        lookup[unique_points] = values
        results.append(lookup.take(code_points))
    return results


def lower_case(character: str) -> np.uint32:
    """Return a character's lowercase code point, for use with :func:`map_characters`."""
    return np.uint32(ord(character.lower()[0]))


def find_runs(texts: TextBatch, classes: np.ndarray) -> Spans:
    """Find the maximal runs of units with the same nonzero class within each text."""
    is_edge = np.ones(len(classes) + 1, bool)
    is_edge[1:-1] = classes[1:] != classes[:-1]
    is_edge[texts.bounds] = True
    in_run = classes.astype(bool, copy=False)
    starts = np.flatnonzero(in_run & is_edge[:-1])
    ends = np.flatnonzero(in_run & is_edge[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.bounds))


def span_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length span, reading eight bytes at a time."""
    padded = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    bases = starts * units.itemsize
    sizes = (ends - starts) * units.itemsize
    hashes = mix_hash(blocks[bases] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))

    # Hash one block of every unfinished span per iteration until only a few long spans remain.
    active, offset = np.flatnonzero(sizes > 8), 8
    while len(active) >= _MANY_SPANS:
        remaining = sizes.take(active) - offset
        block = blocks[bases.take(active) + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[active] += combine_hashes(np.array([offset]), block)
        active = active.compress(remaining > 8)
        offset = offset + 8

    block_counts = (sizes[active] - offset + 7) // 8
    span_ids = np.repeat(active, block_counts)
    offsets = 8 * concat_ranges(offset // 8, block_counts)
    tails = blocks[bases[span_ids] + offsets] & _LOW_BYTE_MASKS.take(
        sizes[span_ids] - offsets, mode="clip"
    )
    hashes[active] += sum_by_group(
        combine_hashes(offsets, tails), counts_to_bounds(block_counts)
    )
    return combine_hashes(sizes, hashes)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine hashes or small integers element-wise into an order-sensitive hash."""
    hashes = first.astype(np.uint64, copy=False)
    for other in others:
        hashes = mix_hash(
            (hashes + 1) * _HASH_MULTIPLIER
            + np.asarray(other).astype(np.uint64, copy=False)
        )
    return hashes


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every i."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of rows, preserving the dtype of ``values``. Empty groups sum to zero."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=values.dtype)
    return totals


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct hash, and the inverse indices."""
    encoded = pc.dictionary_encode(pa.array(hashes))
    inverse = encoded.indices.to_numpy()
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[inverse] = np.arange(len(inverse))
    return indices, inverse


def to_string_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow string array from spans of UTF-8 bytes."""
    buffers = (
        counts_to_bounds(ends - starts),
        data[concat_ranges(starts, ends - starts)],
    )
    return pa.LargeStringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
