"""Regex detection of fixed-format PII: email addresses, IP addresses, card and phone numbers.

Matches of each kind are leftmost and non-overlapping, and those that fail validation are dropped.
The patterns are written to run in linear time on very long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# One alternative per kind, matching a required substring. Arrow checks all four in one pass.
_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9](?:\.[0-9]+){3}|[0-9](?:[ -]?[0-9]){15}|\+[0-9]"
)
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans_by_text(batch: pa.Array) -> list[list[Span]]:
    """Return each text's spans. Only prefilter matches are converted to Python strings."""
    candidate_mask = pc.match_substring_regex(batch, _PREFILTER_PATTERN).to_pylist()
    return [
        pattern_spans(batch[i].as_py()) if hit else []
        for i, hit in enumerate(candidate_mask)
    ]


def pattern_spans(text: str) -> list[Span]:
    """Return the fixed-format PII spans in a text, ordered by kind and then start offset."""
    spans = list(_find_emails(text))
    rules = ("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)
    for kind, pattern, is_valid in rules:
        spans += (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = found.translate(_STRIP_SEPARATORS)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(found.translate(_STRIP_SEPARATORS)) <= 15
