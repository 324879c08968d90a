import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from oddbeat.llm import queries
from oddbeat.llm.components import connected_components
from oddbeat.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_components,
    build_jaccard_graph,
)
from oddbeat.llm.set_join import SetJoin, choose_size_boundary
from oddbeat.llm.tables import MAX_BROADCAST_ROWS, scratch_folder
from oddbeat.session import overridden_settings
from oddbeat.settings import MAX_GROUP_ROWS
from oddbeat.sources import files
from oddbeat.sources.small import create_dataframe
from oddbeat.sources.workspace import get_shared_root
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_DOCS, DOCS_SCHEMA, LONG_TEXT, PLAIN_TEXT
from tests.support.compare import collect_rows


def count_result_rows(df):
    return Counter(tuple(row.values())[:3] for row in collect_rows(df))


def generate_near_duplicates(seed):
    """Generate small-vocabulary texts by mutating earlier ones, so many fall near a threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 8, 20, 30, 60, 150):
        variants = [rng.choices("abcdefghij", k=length)]
        for _ in range(60):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 15)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "abcxyz", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [(3, 0.85, 0), (3, 0.8, 1000), (2, 0.8, 22), (4, 0.5, None)],
)
def test_components_match_reference(spark, width, threshold, boundary):
    docs = generate_near_duplicates(width)
    result_df = jaccard_components(
        create_dataframe(spark, docs, DOCS_SCHEMA),
        width=width,
        threshold=threshold,
        boundary=boundary,
    )
    assert count_result_rows(result_df) == Counter(
        by_hand.components(docs, width, threshold)
    )


def test_graph_edges_match_reference(spark):
    docs = sorted(generate_near_duplicates(0))
    sets = {doc_id: frozenset(by_hand.shingle_set(text, 2)) for doc_id, text in docs}
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    members_df, pairs_df = build_jaccard_graph(
        create_dataframe(spark, docs, DOCS_SCHEMA), width=2, threshold=0.75, boundary=20
    )
    assert count_result_rows(members_df) == Counter(
        (doc_id, len(s), min_id_by_set.get(s, doc_id)) for doc_id, s in sets.items()
    )
    assert count_result_rows(pairs_df) == Counter(
        (a, b, similarity)
        for a, b in combinations(sorted(min_id_by_set.values()), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.75
    )


def test_handles_edge_case_rows_and_exact_threshold_without_broadcast(spark):
    words = [f"t{i}" for i in range(24)]
    docs = [
        *EDGE_CASE_DOCS,
        (10, f"{LONG_TEXT} more"),
        (6, "another text under a used id"),
    ]
    # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 16 of 20 is below it.
    docs += [
        (20, " ".join(words[:23])),
        (21, " ".join(words[:20])),
        (22, " ".join(words[4:23])),
    ]
    docs_df = create_dataframe(spark, docs, DOCS_SCHEMA).withColumns(
        {"size": lit(0), "set_id": lit(0)}
    )
    no_broadcast_conf = {
        MAX_BROADCAST_ROWS.key: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden_settings(spark, no_broadcast_conf):
        actual = count_result_rows(jaccard_components(docs_df, width=4, threshold=0.85))
    assert actual == Counter(by_hand.components(docs, 4, 0.85))
    assert actual[21, 17, 20] == actual[22, 16, 22] == 1


def test_deduplication_keeps_one_row_per_component_without_broadcast(
    awkward, long_lookups
):
    expected = {
        (doc_id, text)
        for doc_id, text in EDGE_CASE_DOCS
        if doc_id == 5 or (text or "").lower() != PLAIN_TEXT
    }
    assert count_result_rows(drop_near_duplicates(awkward)) == Counter(expected)


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark):
    assert jaccard_components(create_dataframe(spark, [], DOCS_SCHEMA)).isEmpty()
    assert not files.has_glob_match(
        spark, f"{get_shared_root(spark)}/oddbeat/scratch-*"
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_verified = SetJoin._verified

    def verified_spy(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(SetJoin, "_verified", verified_spy)
    shared_prefix = " ".join(f"p{i}" for i in range(104))
    # Two texts are near-duplicates if their unique suffixes total at most 25 words.
    suffixes = ["".join(f" u{i}.{n}" for n in range(5 + i % 30)) for i in range(3000)]
    docs = [(doc_id, shared_prefix + suffix) for doc_id, suffix in enumerate(suffixes)]
    rows = collect_rows(jaccard_components(create_dataframe(spark, docs, DOCS_SCHEMA)))
    assert all(
        row["component_id"] == (row["doc_id"] % 30 > 15) * row["doc_id"] for row in rows
    )
    assert sum(candidate_counts) < 8 * len(docs)


def test_size_boundary_is_at_subset_cost_crossover(spark):
    rows = [
        (10, [{"count": 200}] * 3),
        (40, [{"count": 200}] * 7),
        (900, [{"count": 3}] * 130),
    ]
    prefixes_df = create_dataframe(
        spark, rows, "size BIGINT, prefix ARRAY<STRUCT<count: BIGINT>>"
    )
    assert choose_size_boundary(prefixes_df) == 40
    assert choose_size_boundary(prefixes_df.filter("size > 40")) == 0


def test_contraction_merges_long_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(300)]
    with overridden_settings(spark, {MAX_GROUP_ROWS.key: 100}), scratch_folder(
        spark
    ) as scratch:
        rows = collect_rows(
            connected_components(
                create_dataframe(spark, edges, "a BIGINT, b BIGINT"), scratch
            )
        )
    sizes = Counter((row["node"] >= 1000, row["component"]) for row in rows)
    assert (
        list(sizes.values()) == [301, 301]
        and len({component for _, component in sizes}) == 2
    )


def test_sample_corpus_matches_reference(spark, medium_dir, sample_docs):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    actual = count_result_rows(queries.near_duplicate_groups(spark, medium_dir))
    assert actual == Counter(by_hand.components(docs, 4, 0.85))
