"""Licence recognition by sentences and rules, in built-in functions only.

The method follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). Sentences are normalised and mapped to identifiers of
known licence sentences. Ordered rules then match sequences of those identifiers.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from oddbeat.llm import license_rules as known
from oddbeat.llm.columns import sanitize_utf8, expand_struct

# A notice is often wrapped over lines, so a line break ends a sentence only before a blank line
# or a word that notices begin with.
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)[\"')]?\s"
    r"|\n[^\p{L}\p{N}\n]{0,80}+"
    r"(?=\n|SPDX|Copyright|Licen[cs]ed? under|Licen[cs]e:|Released|Distributed|This |All rights)"
)
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " plus "),
    (r"\b(the|version)\b|(\b|(?<=gpl))v(?=\.? ?\d)|(?<=gpl)(?=\d)", " "),
    (r"[^\p{L}\p{N}]+", " "),
)


def scan_licenses(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add the licences that each whole text states. Nothing is shuffled.

    ``licenses`` lists SPDX identifiers in sorted order. "All rights reserved" counts as one only
    where no licence is granted. ``license_class`` is the most restrictive of reserved,
    non-commercial, no-derivatives, copyleft and permissive; it is unknown if there is licence
    wording that no rule explains, and else none. ``license_sentences`` is the evidence: the
    identifiers of the text's licence sentences, in order.

    A null or empty text has no licence. Every row is kept, repeated or not, with its other
    columns; those named like a result are replaced. An empty table gives an empty table.
    """
    return expand_struct(
        docs,
        _let(_let(sanitize_utf8(text_col), _extract_identifiers), _resolve_license),
    )


def _extract_identifiers(text: Column) -> Column:
    sentences = F.filter(split(text, _SENTENCE_END), _has_legal_stem)
    found = flatten(
        transform(transform(sentences, _normalise_sentence), _sentence_identifiers)
    )
    return when(_has_legal_stem(text), found).otherwise(array())


def _has_legal_stem(text: Column) -> Column:
    return _let(
        lower(text), lambda low: reduce(or_, map(low.contains, known.LEGAL_STEMS))
    )


def _normalise_sentence(sentence: Column) -> Column:
    padded = concat(lit(" "), lower(sentence), lit(" "))
    return reduce(
        lambda text, step: regexp_replace(text, *step), _NORMALISATION_RULES, padded
    )


def _sentence_identifiers(sentence: Column) -> Column:
    def matching(patterns: Mapping[str, str], prefix: str = "") -> Column:
        tried = (
            when(sentence.rlike(pattern), prefix + key)
            for key, pattern in patterns.items()
        )
        return array_compact(array(*tried))

    names = (
        when(sentence.rlike(known.DENIAL_PATTERN), array(lit("denial")))
        .when(
            sentence.rlike(known.GRANT_PATTERN), matching(known.NAME_PATTERNS, "names:")
        )
        .otherwise(array())
    )
    unknown = matching({"unknown": known.LEGAL_WORDING})
    return _default_if_empty(concat(names, matching(known.SENTENCE_PATTERNS)), unknown)


def _resolve_license(identifiers: Column) -> Column:
    sequence = concat(lit(" "), array_join(identifiers, " "), lit(" "))
    for pattern, license_id in known.RULES:
        sequence = regexp_replace(sequence, f" {pattern}(?= )", f" <{license_id}>")
    granted = array_sort(array_distinct(regexp_extract_all(sequence, lit(r"<(\S+)>"))))
    reserved = when(
        array_contains(identifiers, "rights-reserved"), known.RIGHTS_RESERVED
    )
    has_wording = exists(identifiers, lambda key: key != "copyright")

    def described(licenses: Column) -> Column:
        listed = array_join(licenses, " ")
        classes = [
            when(listed.rlike(pattern), name)
            for name, pattern in known.LICENSE_CLASSES.items()
        ]
        unclassed = when(has_wording, "unknown").otherwise("none")
        return struct(
            licenses.alias("licenses"),
            coalesce(*classes, unclassed).alias("license_class"),
            identifiers.alias("license_sentences"),
        )

    return _let(_default_if_empty(granted, array_compact(array(reserved))), described)


def _default_if_empty(items: Column, fallback: Column) -> Column:
    return _let(items, lambda found: when(size(found) > 0, found).otherwise(fallback))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is mentioned."""
    return transform(array(value), use)[0]
