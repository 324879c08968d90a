"""Edge-case documents and shared assertions for operators that add columns."""

from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.compare import collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LONG_TEXT = " ".join(f"w{i * i % 100_003}" for i in range(180_000))
PLAIN_TEXT = "one two three four five six seven eight nine ten"

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, PLAIN_TEXT),
    (5, PLAIN_TEXT),
    (6, PLAIN_TEXT.upper()),
    (None, PLAIN_TEXT),
    (None, None),
    (7, "Straße  \u00a0\u2003naïve 漢字 😀\x00 <|endoftext|>\r\n\r\nend"),
    (8, "x" * 5000),
    (9, "!"),
]


def to_arrow_array(texts: Sequence[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())


def apply_and_check_operator(
    docs_df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> list[dict]:
    """Return the operator's rows, asserting it preserves all rows and handles extra columns."""
    empty_df = operator(docs_df.limit(0))
    assert empty_df.isEmpty()
    added_cols = [name for name in empty_df.columns if name not in docs_df.columns]
    input_df = docs_df.withColumns(
        {c.upper(): lit("old") for c in [*added_cols, "a.b", "col"]}
    )
    result_df = operator(input_df)
    assert result_df.columns == [*docs_df.columns, "A.B", "COL", *added_cols]
    rows = collect_rows(result_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(docs_df)
    )
    return rows
