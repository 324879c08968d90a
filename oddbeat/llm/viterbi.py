"""Viterbi decoding of word sequences with a constant penalty for switching labels.

The recurrence is sequential, so the words are split into segments and vectorized across them. A
segment is recomputed whenever its predecessor's final state changes. This converges quickly
because the influence of the initial state fades. Scores are integers, so the result is identical
to a single left-to-right pass.
"""

from math import isqrt

import numpy as np


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and label of each span on the best paths, in order.

    ``scores`` has one row per word and one column per label. Text i has the words in
    ``bounds[i]:bounds[i + 1]``. Ties go to the lower label and to the path that switches later.
    """
    is_text_start = np.zeros(len(scores) + 1, bool)
    is_text_start[bounds] = True
    score_gaps = _distances_from_best(scores, is_text_start[:-1], penalty)

    # If a label trails by at least the penalty, switching to it at the next word is optimal.
    is_switch = np.vstack([np.ones((1, scores.shape[1]), bool), score_gaps >= penalty])
    switch_points = np.flatnonzero((is_switch | is_text_start[:, None]).T)
    starts = [bounds[:0]]
    labels = [bounds[:0]]
    ends = np.unique(bounds[bounds > 0])
    while len(ends):
        label = score_gaps[ends - 1].argmin(axis=1)
        row_offset = label * len(is_text_start)
        start = (
            switch_points[np.searchsorted(switch_points, row_offset + ends) - 1]
            - row_offset
        )
        starts.append(start)
        labels.append(label)
        ends = start[~is_text_start[start]]
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(labels)[order]


def _distances_from_best(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return how far the best path ending in each label trails the top score at each word."""
    n_words, n_labels = scores.shape
    seg_len = isqrt(n_words) // 4 + 1
    padding = -n_words % seg_len
    steps = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, seg_len, n_labels)
        .transpose(1, 2, 0)
    )
    is_continuation = ~np.pad(is_text_start, (0, padding)).reshape(-1, seg_len).T

    score_gaps = np.zeros(steps.shape, scores.dtype)
    initial_states = np.zeros_like(score_gaps[0])
    stale = np.arange(steps.shape[2])
    while len(stale):
        state = initial_states[:, stale]
        segments = steps.take(stale, axis=2)
        for step, carry_mask in enumerate(is_continuation[:, stale]):
            totals = segments[step] - np.minimum(state, penalty) * carry_mask
            segments[step] = state = totals.max(axis=0) - totals
        score_gaps[:, :, stale] = segments
        stale = 1 + np.flatnonzero(
            (score_gaps[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, stale] = score_gaps[-1][:, stale - 1]
    return score_gaps.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]
