"""Multi-pattern search for word sequences in texts.

The method follows Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with words
as the alphabet. The scan is vectorized: a chunk is split into lanes, each with its own cursor.
"""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddbeat.llm.texts import (
    counts_to_bounds,
    combine_hashes,
    concat_ranges,
    find_runs,
    span_hashes,
    utf8,
)

_LANE_WORDS = 96
_MAX_BLOCK_WORDS = 3

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to zero.
_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[:128] = 0
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WORD_BYTES[list(_ALPHANUMERIC)] = list(_ALPHANUMERIC.lower())


class Words(NamedTuple):
    """A batch of tokenized texts. Text i has the words in ``bounds[i]:bounds[i + 1]``."""

    spellings: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Array) -> Self:
        """Split texts on non-alphanumeric ASCII characters and lowercase A-Z."""
        texts = utf8(chunk)
        data = _WORD_BYTES.take(texts.units)
        starts, ends, bounds = find_runs(texts, is_word := data > 0)
        buffers = map(pa.py_buffer, (counts_to_bounds(ends - starts), data[is_word]))
        word_strings = pa.LargeStringArray.from_buffers(len(starts), *buffers)
        return cls(word_strings, span_hashes(data, starts, ends), bounds)


class WuManberMatcher:
    """Matches the patterns of ``length`` words that begin at ``starts`` in ``source``.

    The shortest pattern caps the shift distance, so use a separate matcher per pattern length.
    """

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        self._spellings = source.spellings
        self._starts = starts
        last_pos = starts + length - 1
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(
            2 ** max(16, len(starts).bit_length() + 3), max_shift, np.uint8
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(source.hashes, last_pos - shift)] = shift
        keys = self._bucket_keys(source.hashes, last_pos)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match. Matches never span texts."""
        last_pos = self.stops(words.hashes)
        text_start = words.bounds[np.searchsorted(words.bounds, last_pos, "right") - 1]
        last_pos = last_pos[last_pos - text_start >= self.length - 1]

        keys = self._bucket_keys(words.hashes, last_pos)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        match_starts = np.repeat(last_pos - self.length + 1, high - low)
        pattern_ids = self._by_key[concat_ranges(low, high - low)]

        for offset in range(self.length):
            expected = self._spellings.take(self._starts[pattern_ids] + offset)
            is_match = np.asarray(
                pc.equal(words.spellings.take(match_starts + offset), expected)
            )
            match_starts = match_starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return match_starts, pattern_ids

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate match end positions, which the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(hashes), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, last_pos: np.ndarray) -> np.ndarray:
        block_hash = combine_hashes(*(hashes[last_pos - i] for i in range(self._block)))
        return (block_hash & len(self._shifts) - 1).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, last_pos: np.ndarray) -> np.ndarray:
        """Build sort keys from the last block's bucket (high bits) and prefix hash (low bits)."""
        bucket = self._slots(hashes, last_pos)
        prefix = combine_hashes(
            bucket, *(hashes[last_pos - i] for i in range(self._block, self.length))
        )
        return bucket << 32 | (prefix >> 32).view(np.int64)
