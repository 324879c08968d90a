import random

import numpy as np
import pytest

from oddbeat.llm import queries
from oddbeat.llm.decontamination import find_contamination
from oddbeat.llm.wu_manber import WuManberMatcher, Words
from oddbeat.sources.small import create_dataframe
from tests.llm import by_hand
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    apply_and_check_operator,
    to_arrow_array,
)
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def assert_overlap_matches_reference(rows, items, window=13):
    for row in rows:
        n_words, hits, item_ids = by_hand.overlap(row["text"], items, window)
        assert {
            pos for span in row["hit_spans"] for pos in range(*span.values())
        } == hits
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hits),
            item_ids,
        )
        assert row["contaminated"] == (0 < 20 * len(hits) >= n_words)


@pytest.mark.parametrize("window, pass_bytes", [(13, 2**24), (5, 400)])
def test_small_vocabulary_overlap_matches_reference(spark, window, pass_bytes):
    rng = random.Random(window)

    def generate_text(n_words):
        return "".join(rng.choice("aAé") + rng.choice(" ,_\n") for _ in range(n_words))

    items = [(i % 15, generate_text(i)) for i in range(4, 28)]
    docs_df = create_dataframe(
        spark, [(i, generate_text(rng.randrange(300))) for i in range(80)], DOCS_SCHEMA
    )
    benchmark_df = create_dataframe(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, window=window, pass_bytes=pass_bytes
    )
    assert_overlap_matches_reference(collect_rows(result_df), items, window)


def test_shift_table_prunes_most_candidate_positions():
    matcher = WuManberMatcher(
        Words.of(to_arrow_array([LONG_TEXT[:1000]])), np.arange(100), 13
    )
    assert 100 <= len(matcher.stops(Words.of(to_arrow_array([LONG_TEXT])).hashes)) < 400


def test_hash_collision_is_not_a_match():
    pattern = Words.of(to_arrow_array(["a b c"]))
    other = Words.of(to_arrow_array(["a x c"]))
    matcher = WuManberMatcher(pattern, np.array([0]), 3)
    assert len(matcher.find(pattern)[0]) == 1
    assert len(matcher.find(other._replace(hashes=pattern.hashes))[0]) == 0


def test_handles_edge_case_rows(spark, awkward):
    items = [
        (1, None),
        (2, "..."),
        (10, "Two three"),
        (10, "Two three"),
        (9, "two, THREE"),
    ]
    items += [(None, "漢字"), (3, LONG_TEXT[-200:]), (4, "ten one"), (5, "edge")]
    threshold_docs = [(20, "edge" + " x" * 19), (21, "edge" + " x" * 20)]
    docs_df = awkward.union(create_dataframe(spark, threshold_docs, DOCS_SCHEMA))
    benchmark_df = create_dataframe(spark, items, ITEMS_SCHEMA)
    assert_overlap_matches_reference(
        apply_and_check_operator(
            docs_df, lambda df: find_contamination(df, benchmark_df)
        ),
        items,
    )
    assert_overlap_matches_reference(
        collect_rows(find_contamination(docs_df, benchmark_df.limit(0))), []
    )


def test_documents_are_not_shuffled(spark, small_dir):
    tables = (
        spark.read.parquet(f"{small_dir}/{t}.parquet")
        for t in ("documents", "benchmark")
    )
    assert "Exchange" not in get_executed_plan(find_contamination(*tables))


def test_sample_corpus_matches_reference(spark, small_dir):
    items = [tuple(row.values()) for row in read_table_rows(small_dir, "benchmark")]
    expected = []
    for doc in read_table_rows(small_dir, "documents"):
        n_words, hits, item_ids = by_hand.overlap(doc["text"], items)
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": n_words,
                "n_hit": len(hits),
                "n_items": len(item_ids),
                "items_sha256": by_hand.sha256(",".join(item_ids)),
                "contaminated": 0 < 20 * len(hits) >= n_words,
            }
        )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, small_dir), expected)
