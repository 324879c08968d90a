"""PII detection and masking, using patterns for fixed formats and a skip-chain CRF for the rest."""

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from oddbeat.llm.columns import quoted_col, sanitize_utf8
from oddbeat.llm.pii_examples import generate_seed_examples
from oddbeat.llm.pii_patterns import Span, find_pattern_spans_by_text
from oddbeat.llm.pii_tagger import TAGGED_KINDS, Tagger
from oddbeat.llm.tasks import CachedBroadcast, with_text_results

_SPANS_SCHEMA = "pii_spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger | None = None,
    *,
    mask: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans`` for each document's full text, plus ``masked_text`` if ``mask`` is set.

    Spans are code point offsets, end exclusive. They are ordered by kind (email, ip, card, phone,
    then the tagger's name, secret, number) and then by start. The tagger never removes a pattern
    match. Masking replaces each span with a placeholder for its kind, such as ``[EMAIL]``;
    overlapping spans are merged into one placeholder. No shuffle is required.

    A null text is treated as empty and has no spans. All rows, including duplicates, and other
    columns are preserved; existing columns with an output name are overwritten. Empty input returns
    an empty result.
    """
    model = CachedBroadcast(docs.sparkSession, tagger or default_tagger())

    def detect_pii(chunk: pa.Array) -> dict:
        pattern_spans = find_pattern_spans_by_text(chunk)
        spans = [
            a + b
            for a, b in zip(
                pattern_spans, model.value.tag(chunk, pattern_spans), strict=True
            )
        ]
        masked_texts = list(map(masked, chunk.to_pylist(), spans)) if mask else None
        return {"pii_spans": spans, "masked_text": masked_texts}

    schema = f"{_SPANS_SCHEMA}, masked_text STRING" if mask else _SPANS_SCHEMA
    return with_text_results(docs, text_col, schema, detect_pii)


def fit_tagger(
    annotated: DataFrame,
    *,
    max_rows: int = 5000,
    text_col: str = "text",
    spans_col: str = "pii_spans",
) -> Tagger:
    """Fit a tagger on a hash-based sample of at most ``max_rows`` distinct annotated texts.

    Spans use the schema returned by :func:`find_personal_data`. Rows with a null in either column
    are ignored, as are span kinds that the tagger does not predict.
    """
    rows = annotated.select(
        sanitize_utf8(text_col).alias("text"), quoted_col(spans_col).alias("spans")
    )
    sample = (
        rows.dropna()
        .distinct()
        .orderBy(xxhash64("text", "spans"))
        .limit(max_rows)
        .collect()
    )
    spans = [
        [Span(*span) for span in row.spans if span.kind in TAGGED_KINDS]
        for row in sample
    ]
    return Tagger([row.text for row in sample], spans)


@cache
def default_tagger() -> Tagger:
    """Return a tagger fitted on synthetic examples, for corpora without annotations."""
    return Tagger(*zip(*generate_seed_examples(), strict=True))


def masked(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in the text with a placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
