"""Build a sequence packing plan from a histogram of piece lengths by non-negative least squares.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
A *pattern* is up to three lengths that fill a sequence exactly. Repeat counts of all patterns are
fitted to the histogram and rounded. The remaining pieces are packed by best-fit decreasing. Time
and memory depend only on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from oddbeat.llm.texts import counts_to_bounds

_FIT_STEPS = 100
# Sequences of 2,048 tokens have 350,000 patterns. Longer ones use a strided sample of the triples.
_MAX_TRIPLES = 400_000


class PlacementRun(NamedTuple):
    """Consecutive sequences that each hold ``copies`` same-length pieces starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    copies: int


class PackingPlan:
    """Assignment of every piece to a sequence and offset.

    ``histogram[n]`` is the number of pieces with n tokens, for n up to the sequence capacity.
    """

    def __init__(self, histogram: np.ndarray):
        patterns = find_exact_patterns(histogram)
        repeats, remaining = _round_repeats(
            patterns, fit_repeats(patterns, histogram), histogram
        )
        self.fitted_sequences = int(repeats.sum())
        residual = np.array(
            list(_best_fit_decreasing(remaining, self.fitted_sequences)), np.int64
        )
        runs = np.concatenate(
            [
                _patterns_to_runs(patterns, repeats),
                residual.reshape(-1, len(PlacementRun._fields)),
            ]
        )
        self._runs = PlacementRun(*runs[np.argsort(runs[:, 0], kind="stable")].T)
        self._run_starts = counts_to_bounds(self._runs.sequences * self._runs.copies)
        self._length_starts = counts_to_bounds(histogram)

    def place(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset from its length and rank in that length."""
        positions = self._length_starts[lengths] + ranks
        run = np.searchsorted(self._run_starts, positions, "right") - 1
        sequence, slot = np.divmod(
            positions - self._run_starts[run], self._runs.copies[run]
        )
        return (
            self._runs.first_sequence[run] + sequence,
            self._runs.offset[run] + slot * lengths,
        )


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return ascending triples of observed lengths that fill a sequence. Zero is an unused slot."""
    capacity = len(histogram) - 1
    usable = np.concatenate([[True], histogram[1:] > 0])
    stride = capacity**2 // (12 * _MAX_TRIPLES) + 1
    patterns = []
    for shortest in np.flatnonzero(usable[: capacity // 3 + 1]):
        middle = np.arange(
            shortest, (capacity - shortest) // 2 + 1, stride if shortest else 1
        )
        triples = np.column_stack(
            [np.full(len(middle), shortest), middle, capacity - shortest - middle]
        )
        patterns.append(triples[usable[triples].all(axis=1)])
    return np.concatenate(patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _FIT_STEPS
) -> np.ndarray:
    """Fit non-negative repeat counts minimising sum((used - observed)**2 / observed) over lengths.

    Lee and Seung's multiplicative update keeps the counts non-negative and never increases the
    error. The pattern matrix has three entries per column and is never materialised.
    """
    slots = np.ascontiguousarray(patterns.T)
    weights = np.concatenate([[0], 1 / np.maximum(histogram[1:], 1)])
    pieces_per_pattern = np.count_nonzero(slots, axis=0)
    repeats = np.ones(len(patterns))
    for _ in range(steps):
        usage_ratios = weights * sum(
            np.bincount(slot, repeats, len(histogram)) for slot in slots
        )
        repeats *= pieces_per_pattern / sum(usage_ratios.take(slot) for slot in slots)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return integer repeat counts capped by the available pieces, and the residual histogram.

    Most counts are small fractions, so each pattern's rounding error is carried over to the next.
    """
    floors, fractions = np.divmod(repeats, 1)
    counts = (floors + np.diff(np.rint(np.cumsum(fractions)), prepend=0)).astype(
        np.int64
    )
    remaining = histogram.tolist()
    nonzero_indices = np.flatnonzero(counts)
    for i in nonzero_indices[np.argsort(-patterns[nonzero_indices, 2], kind="stable")]:
        lengths = [length for length in patterns[i].tolist() if length]
        count = min(
            int(counts[i]), *(remaining[n] // lengths.count(n) for n in lengths)
        )
        counts[i] = count
        for length in lengths:
            remaining[length] -= count
    return counts, remaining


def _patterns_to_runs(patterns: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    patterns = patterns[repeats > 0]
    repeats = repeats[repeats > 0]
    offsets = np.cumsum(patterns, axis=1) - patterns
    fields = PlacementRun(
        patterns, counts_to_bounds(repeats)[:-1, None], repeats[:, None], offsets, 1
    )
    return np.stack(np.broadcast_arrays(*fields), axis=-1)[patterns > 0]


def _best_fit_decreasing(
    histogram: list[int], first_sequence: int
) -> Iterator[PlacementRun]:
    """Pack a histogram by best-fit decreasing, treating identically filled sequences as a range."""
    capacity = len(histogram) - 1
    open_ranges = defaultdict(list, {capacity: [(first_sequence, sum(histogram) + 1)]})
    free_sizes = [capacity]

    def add_open_range(free_size: int, start: int, count: int) -> None:
        if free_size and count:
            if not open_ranges[free_size]:
                insort(free_sizes, free_size)
            open_ranges[free_size].append((start, count))

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_size = free_sizes[best_fit_index := bisect_left(free_sizes, length)]
            start, count = open_ranges[free_size].pop()
            if not open_ranges[free_size]:
                del free_sizes[best_fit_index]
            copies = min(free_size // length, remaining)
            num_sequences = min(count, remaining // copies)
            yield PlacementRun(
                length, start, num_sequences, capacity - free_size, copies
            )
            remaining -= num_sequences * copies
            add_open_range(free_size - copies * length, start, num_sequences)
            add_open_range(free_size, start + num_sequences, count - num_sequences)
