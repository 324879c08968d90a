"""All names, addresses, numbers and keys in this module are synthetic test data."""

import itertools
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddbeat.llm import pii_graph, pii_patterns, queries
from oddbeat.llm.crf import Edges, propagate_beliefs
from oddbeat.llm.pii import default_tagger, find_personal_data, fit_tagger, masked
from oddbeat.llm.pii_examples import generate_seed_examples
from oddbeat.llm.pii_graph import TokenGraph
from oddbeat.llm.pii_patterns import pattern_spans, find_pattern_spans_by_text
from oddbeat.llm.texts import span_hashes
from oddbeat.sources.small import create_dataframe
from tests.llm import by_hand
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    apply_and_check_operator,
    to_arrow_array,
)
from tests.support.compare import collect_rows

FRAGMENTS = [
    *"a@.-+ (1é\n",
    "b.c",
    "@x.y",
    "25",
    "256",
    "1.2.3",
    "0000",
    "4111 1111",
    "11111111",
]


def extract_tagged_spans(text, tagger=None, **options):
    [spans] = (tagger or default_tagger()).tag(
        to_arrow_array([text]), [pattern_spans(text)], **options
    )
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == by_hand.fixed_forms(text)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), max_size=8)
)
def test_prefilter_has_no_false_negatives(texts):
    assert find_pattern_spans_by_text(to_arrow_array(texts)) == list(
        map(by_hand.fixed_forms, texts)
    )


def test_prefilter_skips_texts_without_candidate_spans(monkeypatch):
    searched_texts = []

    def pattern_spans_spy(text):
        searched_texts.append(text)
        return pattern_spans(text)

    monkeypatch.setattr(pii_patterns, "pattern_spans", pattern_spans_spy)
    clean_texts = [
        None,
        "",
        "Version 1.2.3 of 2024-05-01, by @someone, costs 15 + 2.",
        "0" * 15,
    ]
    minimal_matches = [
        "é\x00\n_@-.-",
        "0.0.0.0",
        "0" * 16,
        "0 0-" * 8,
        "+1(2345678",
        "0.0.0.0",
    ]
    actual = find_pattern_spans_by_text(
        to_arrow_array(["a@b.c", *clean_texts, *minimal_matches])[1:]
    )
    assert actual == [
        by_hand.fixed_forms(text or "") for text in clean_texts + minimal_matches
    ]
    assert searched_texts == minimal_matches and all(actual[len(clean_texts) :])


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for text in ("a" * 10**6 + "@", "1" * 10**6, " @a.b" * 10**5, "+1" + " " * 10**6):
        assert pattern_spans(text) == []
    assert time.process_time() - start_time < 3


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    potentials = rng.normal(scale=0.5, size=(2, 3, 3))
    edges = [Edges(np.arange(4), np.arange(1, 5)), Edges(np.array([0]), np.array([4]))]
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_score = sum(
            p[labels[a], labels[b]].sum() for p, (a, b) in zip(potentials, edges)
        )
        exact[labels, range(5)] += np.exp(scores[labels, range(5)].sum() + edge_score)
    assert np.allclose(
        propagate_beliefs(scores, edges, potentials).nodes,
        exact / exact.sum(0),
        atol=0.005,
    )


def test_distant_mentions_require_skip_edges():
    text = f"Okafor left early. {LONG_TEXT}. We met Dr. Amara Okafor there. Then OKAFOR spoke."
    assert extract_tagged_spans(text, use_skips=False) == [("name", "Amara Okafor")]
    assert extract_tagged_spans(text) == [
        ("name", "Okafor"),
        ("name", "Amara Okafor"),
        ("name", "OKAFOR"),
    ]


def test_skip_edges_link_spelling_variants():
    text = "We met Dr. Müller there. Then MULLER spoke. It was in Müllers house. Then Miller left."
    assert extract_tagged_spans(text, use_skips=False) == [("name", "Müller")]
    assert [span_text for _, span_text in extract_tagged_spans(text)] == [
        "Müller",
        "MULLER",
        "Müllers",
    ]


@pytest.mark.parametrize(
    "text, wanted",
    [
        (
            'set token = "9f2c41d07be35a68" and send 9f2c41d07be35a68',
            ["9f2c41d07be35a68"] * 2,
        ),
        ("please call 202-555-0143 today", ["202-555-0143"]),
        ("card 4012 8888 8888 1881 was lost, the one ending in 1881.", ["1881"]),
        (
            "See commit 9f2c41d07be35a68 of 2024-05-01 in the Apache License, Version 2.0.",
            [],
        ),
        ("The end. " * 2000, []),
    ],
    ids=["secret", "number", "card digits", "look-alikes", "repeats"],
)
def test_tagging_depends_on_context(text, wanted):
    assert [span_text for _, span_text in extract_tagged_spans(text)] == wanted


def test_words_far_from_any_node_are_not_hashed(monkeypatch):
    hash_counts = []

    def span_hashes_spy(units, starts, ends):
        hash_counts.append(len(starts))
        return span_hashes(units, starts, ends)

    monkeypatch.setattr(pii_graph, "span_hashes", span_hashes_spy)
    TokenGraph(
        to_arrow_array(["plain words " * 500 + "signed by Okafor" + " and more" * 500])
    )
    assert sum(hash_counts) < 10


def test_features_use_two_preceding_words_within_document_boundaries():
    def extract_features(*texts):
        return TokenGraph(to_arrow_array(texts)).features.tolist()

    baseline = extract_features("it was signed by Okafor today")
    assert extract_features("so is signed by Okafor again") == baseline
    assert extract_features("it was seen by Okafor today") != baseline
    assert extract_features("it was signed for Okafor today") != baseline
    assert extract_features(
        "signed by", "", "Okafor 12", "!", "today"
    ) == extract_features("Okafor 12")
    assert not any(extract_features("", " ", "no nodes"))


def test_held_out_precision_and_recall_on_generated_texts():
    texts, labels = zip(*generate_seed_examples(400, seed=1))
    preds = default_tagger().tag(to_arrow_array(texts), list(map(pattern_spans, texts)))
    n_correct = sum(
        len(set(actual) & set(expected)) for actual, expected in zip(preds, labels)
    )
    assert n_correct > 0.93 * sum(map(len, labels)) and n_correct > 0.95 * sum(
        map(len, preds)
    )


def test_tagger_learns_from_annotations(spark):
    names = [f"{consonant}{vowel}o" for consonant in "BDKLM" for vowel in "aeiu"]
    span = {"kind": "name", "start": 8, "end": 11}
    rows = [(f"patient {name} left. Fine now", [span]) for name in names] + [
        (None, None)
    ]
    schema = (
        "text STRING, pii_spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    tagger = fit_tagger(create_dataframe(spark, rows, schema))
    assert extract_tagged_spans("patient Zed left. Good now", tagger) == [
        ("name", "Zed")
    ]


def test_masking_merges_overlapping_spans():
    text = "😀 me@10.0.0.1.example.org, +1 202 555 0143"
    assert masked(text, pattern_spans(text)) == "😀 [EMAIL], [PHONE]"


def test_handles_edge_case_rows(spark, awkward):
    docs_df = awkward.union(
        create_dataframe(spark, [(20, f"😀{LONG_TEXT} a@example.org")], DOCS_SCHEMA)
    )
    for row in apply_and_check_operator(
        docs_df, lambda df: find_personal_data(df, mask=True)
    ):
        text = row["text"] or ""
        assert [
            tuple(span.values()) for span in row["pii_spans"]
        ] == by_hand.fixed_forms(text)
        assert row["masked_text"] == text.replace("a@example.org", "[EMAIL]")


def test_sample_corpus_matches_reference(spark, medium_dir, sample_docs):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.personal_data_spans(spark, medium_dir))
    }
    for doc in sample_docs:
        row, base_spans = rows_by_id[doc["doc_id"]], by_hand.fixed_forms(doc["text"])
        expected = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row["base_sha256"] == by_hand.sha256(expected) and row[
            "spans"
        ].startswith(expected)
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
        assert ("secret:" in row["spans"]) >= ('token = "' in doc["text"])
        assert row["spans"] == expected or "token" in doc["text"].lower()
