"""Token graph construction for the PII CRF.

Only tokens containing an uppercase letter or a digit can be tagged, so only those become nodes.
Chain edges connect adjacent tokens. Skip edges connect all *similar* tokens in a text to the
occurrence with the strongest evidence. Tokens are similar if they differ only in case, accents or a
plural or possessive "s". Edges are added only where there is some evidence of PII, because label
agreement alone would otherwise tag any long list. Row 0 of every score matrix is the non-PII label.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from oddbeat.llm.crf import Edges, propagate_beliefs, softmax
from oddbeat.llm.texts import (
    Spans,
    counts_to_bounds,
    map_characters,
    to_code_points,
    combine_hashes,
    lower_case,
    bounds_to_group_ids,
    concat_ranges,
    find_runs,
    span_hashes,
)

# Separators allowed between two tokens of a span. Each group defines one chain edge type.
JOINERS = (" ", "-./'’")

_SMALL, _CAPITAL, _DIGIT = 1, 2, 4
_MAX_CHAIN_DISTANCE = 3
_SHORTEST_SKIP_WORD, _SHORTEST_SKIP_NUMBER = 3, 4
_MIN_STEM_LENGTH = 4


class TokenGraph:
    """Graph of a batch of texts, with per-node ``text``, ``starts``, ``ends`` and ``features``."""

    def __init__(self, batch: pa.Array):
        texts = to_code_points(batch)
        char_classes, lowered = map_characters(
            texts.units, _character_class, lower_case
        )
        tokens = find_runs(texts, char_classes > 0)
        class_masks = np.bitwise_or.reduceat(char_classes, tokens.starts)

        nodes = np.flatnonzero(class_masks > _SMALL)
        self.text_starts = texts.bounds
        self.text = bounds_to_group_ids(tokens.bounds)[nodes]
        self.starts = tokens.starts[nodes]
        self.ends = tokens.ends[nodes]
        class_masks = class_masks[nodes]
        initials = char_classes[self.starts]
        self.features = _extract_features(
            tokens, nodes, self.text, class_masks, initials, lowered
        )

        is_adjacent = (self.starts[1:] - self.ends[:-1] == 1) & (
            self.text[1:] == self.text[:-1]
        )
        separators = texts.units[self.ends[:-1]]
        chain_starts = [
            np.flatnonzero(is_adjacent & np.isin(separators, [*map(ord, chars)]))
            for chars in JOINERS
        ]
        self.chains = [Edges(first, first + 1) for first in chain_starts]

        min_lengths = np.where(
            class_masks == _DIGIT, _SHORTEST_SKIP_NUMBER, _SHORTEST_SKIP_WORD
        )
        self._may_skip = self.ends - self.starts >= min_lengths
        self._identity = combine_hashes(
            self.text, _hash_stems(lowered, self.starts, self.ends)
        )

    def edges(
        self, scores: np.ndarray, potentials: np.ndarray, is_free: np.ndarray
    ) -> list[Edges]:
        """Return the chain edges of each type between free nodes, followed by the skip edges.

        Skip edges are selected from an initial inference pass over the chain edges only.
        """
        likely_pii = softmax(scores)[0] < 0.5
        chain_beliefs = propagate_beliefs(
            scores, self._chains_near(likely_pii, is_free), potentials[:-1]
        )
        skip_edges = self._skips(chain_beliefs.nodes[0])
        likely_pii[skip_edges.second] = True
        return [*self._chains_near(likely_pii, is_free), skip_edges]

    def _chains_near(self, likely_pii: np.ndarray, is_free: np.ndarray) -> list[Edges]:
        reached = likely_pii.copy()
        for _ in range(_MAX_CHAIN_DISTANCE):
            masks = [
                (reached[a] | reached[b]) & is_free[a] & is_free[b]
                for a, b in self.chains
            ]
            chains = [
                Edges(a[m], b[m]) for (a, b), m in zip(self.chains, masks, strict=True)
            ]
            for first, second in chains:
                reached[first] = reached[second] = True
        return chains

    def _skips(self, outside_probs: np.ndarray) -> Edges:
        """Connect the most confident occurrence of each likely PII token to its other ones."""
        candidates = np.flatnonzero(self._may_skip & (outside_probs < 0.5))
        candidates = candidates[np.argsort(outside_probs[candidates], kind="stable")]
        token_keys, best_indices = np.unique(
            self._identity[candidates], return_index=True
        )
        occurrences = np.flatnonzero(np.isin(self._identity, token_keys))
        anchors = candidates[
            best_indices[np.searchsorted(token_keys, self._identity[occurrences])]
        ]
        return Edges(
            anchors[anchors != occurrences], occurrences[anchors != occurrences]
        )


def _extract_features(
    tokens: Spans,
    nodes: np.ndarray,
    text: np.ndarray,
    class_masks: np.ndarray,
    initials: np.ndarray,
    lowered: np.ndarray,
) -> np.ndarray:
    """Hash each node's shape, cue words and neighbours into one row per feature template.

    ``text``, ``class_masks`` and ``initials`` have one value per node.
    """
    starts, ends, bounds = tokens
    lengths = ends[nodes] - starts[nodes]
    # Tokens that mix letters and digits share one form, regardless of case and order.
    form = np.where(class_masks > _DIGIT, 0, class_masks + 8 * initials)
    # Exact length is informative only for numbers, so other lengths are bucketed.
    length_bins = np.where(
        class_masks == _DIGIT, np.minimum(lengths, 12), np.digitize(lengths, (2, 8))
    )
    shape = combine_hashes(
        form, np.where(class_masks & _DIGIT, length_bins, lengths > 1)
    )
    # Neighbouring numbers contribute their shape; neighbouring words contribute only their text.
    number_shapes, word_hashes = np.zeros((2, len(starts)), np.uint64)
    number_shapes[nodes] = shape * (class_masks == _DIGIT)
    # The templates use only a node's own word and the two preceding words.
    is_needed = np.zeros(len(starts), bool)
    for offset in (0, -1, -2):
        is_needed[np.maximum(nodes + offset, 0)] = True
    needed = np.flatnonzero(is_needed)
    word_hashes[needed] = span_hashes(lowered, starts[needed], ends[needed])

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        in_bounds = (bounds[text] <= nodes + offset) & (
            nodes + offset < bounds[text + 1]
        )
        return values.take(nodes + offset, mode="clip") * in_bounds

    def hash_gap(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return span_hashes(
            lowered, start, np.where((start > 0) & (end > 0), end, start)
        )

    before = hash_gap(shift(ends, -1), starts[nodes])
    after = hash_gap(ends[nodes], shift(starts, 1))
    left = combine_hashes(before, shift(number_shapes, -1))
    right = combine_hashes(after, shift(number_shapes, 1))
    cue = combine_hashes(before, shift(word_hashes, -1))
    templates = [
        [np.zeros_like(shape)],
        [shape],
        [word_hashes[nodes]],
        [form, cue],
        [form, cue, shift(word_hashes, -2)],
        [shape, left],
        [shape, right],
        [shape, left, right],
    ]
    return np.array([combine_hashes(*parts, i) for i, parts in enumerate(templates)])


def _hash_stems(
    lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each token's unaccented stem, so that similar tokens share a hash."""
    lengths = ends - starts
    [unaccented] = map_characters(
        lowered[concat_ranges(starts, lengths)], _strip_accent
    )
    bounds = counts_to_bounds(lengths)
    is_inflected = (unaccented[bounds[1:] - 1] == ord("s")) & (
        lengths > _MIN_STEM_LENGTH
    )
    return span_hashes(unaccented, bounds[:-1], bounds[1:] - is_inflected)


def _strip_accent(character: str) -> np.uint32:
    base, *marks = unicodedata.normalize("NFKD", character)
    return np.uint32(ord(base if all(map(unicodedata.combining, marks)) else character))


def _character_class(character: str) -> np.uint8:
    if character.isdigit():
        return np.uint8(_DIGIT)
    if character.isupper():
        return np.uint8(_CAPITAL)
    return np.uint8(_SMALL if character.isalpha() or character == "_" else 0)
