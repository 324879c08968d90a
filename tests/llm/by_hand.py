"""Naive reference implementations of the exact operators."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {" ".join(words[start : start + width]) for start in starts}


def components(docs, width, threshold):
    """Return (id, shingle count, min id in component) per (id, text), using all-pairs Jaccard."""
    sets = [shingle_set(text, width) for _, text in docs]
    exact_threshold = Fraction(str(threshold))
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        if (
            min_size
            and min_size >= threshold * max_size - 1
            and groups[a] is not groups[b]
        ):
            n_common = len(sets[a] & sets[b])
            if (
                n_common
                and Fraction(n_common, min_size + max_size - n_common)
                >= exact_threshold
            ):
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({docs[i][0] for i in members} - {None}, default=None),
        )
        for (doc_id, _), shingles, members in zip(docs, sets, groups)
    ]


def overlap(text, items, window=13):
    """Return the word count, matched word positions and ids of the matching benchmark items."""

    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))
        )

    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            ngram_index[item_words[start : start + window]].add(item_id)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def _passes_luhn(digits):
    doubled = [2 * int(digit) - 9 * (int(digit) > 4) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(value):
    return re.sub("[^0-9]", "", value)


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_digits(value)) <= 15,
    ),
}


def fixed_forms(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_valid_packing(pieces, docs, token_ids, capacity):
    """Assert that the pieces exactly cover the (id, text) docs and return each sequence's size."""
    expected = Counter()
    for doc_id, text in docs:
        ids = [*token_ids(text), 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            piece_tokens = ids[start:end]
            checksum = zlib.crc32(
                b"".join(token.to_bytes(4, "little") for token in piece_tokens)
            )
            expected[doc_id, piece, start, len(piece_tokens), checksum] += 1
    assert Counter(tuple(row.values())[:5] for row in pieces) == expected

    sequences = defaultdict(list)
    for row in pieces:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    sizes = []
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        sizes.append(sum(lengths))
    assert max(sizes, default=0) <= capacity
    return sizes
