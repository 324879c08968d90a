import zlib

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from oddbeat.errors import SizeLimitError
from oddbeat.llm import queries
from oddbeat.llm.language_id import fit_languages
from oddbeat.llm.texts import counts_to_bounds
from oddbeat.llm.viterbi import decode_spans
from oddbeat.sources.small import create_dataframe
from tests.llm.corpus import DOCS_SCHEMA, apply_and_check_operator
from tests.support.compare import collect_rows

LABELLED_SCHEMA = "lang STRING, text STRING"
SENTENCES = {
    "en": "the weather is fine and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden im großen Garten",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
    "ja": "天気がよくて子供たちは庭で友達と遊んでいます",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), ("en", SENTENCES["en"]), (None, "text"), ("xx", None)]
    return fit_languages(create_dataframe(spark, rows, LABELLED_SCHEMA))


@settings(max_examples=150, deadline=None)
@example([2], 0, 3)
@given(
    st.lists(st.integers(0, 120), min_size=1, max_size=5),
    st.integers(0, 60),
    st.integers(1, 4),
)
def test_viterbi_paths_are_optimal(lengths, penalty, n_labels):
    bounds = counts_to_bounds(lengths)
    scores = np.random.default_rng(penalty).integers(
        -9, 1, (bounds[-1], n_labels), np.int32
    )
    starts, span_labels = decode_spans(scores, bounds, penalty)
    path = np.repeat(span_labels, np.diff([*starts, bounds[-1]]))
    for doc_slice in map(slice, bounds[:-1], bounds[1:]):
        best = np.zeros(n_labels)
        for row in scores[doc_slice]:
            best = np.maximum(best, best.max() - penalty) + row
        emission_score = np.take_along_axis(
            scores[doc_slice], path[doc_slice, None], axis=1
        ).sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(path[doc_slice]))
            == best.max()
        )


def test_detects_spans_in_mixed_language_text(spark, model):
    languages = ["en", "de", "ru", "en", "ja"]
    mixed_text = "😀 " + ". ".join(SENTENCES[lang] for lang in languages)
    texts = [mixed_text, SENTENCES["en"].replace("children", "Kinder"), "юг", "Ελλάδα"]
    rows = collect_rows(
        model.identify(create_dataframe(spark, enumerate(texts), DOCS_SCHEMA)).orderBy(
            "doc_id"
        )
    )
    spans = [
        (s["language"], mixed_text[s["start"] : s["end"]])
        for s in rows[0]["language_spans"]
    ]
    assert spans == [(lang, SENTENCES[lang]) for lang in languages]
    assert rows[0]["language"] == "en" and 0.4 < rows[0]["language_share"] < 0.6
    # One loanword doesn't switch language, script alone suffices, and unseen scripts get share 0.
    predictions = [(row["language"], row["language_share"]) for row in rows[1:]]
    assert predictions == [("en", 1), ("ru", 1), ("en", 0)]


def test_handles_edge_case_rows(awkward, model):
    assert model.languages == ["en", "de", "ja", "ru"]
    for row in apply_and_check_operator(awkward, model.identify):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["language"] != "und") == has_letter == bool(row["language_spans"])
        assert 0 <= row["language_share"] <= has_letter


def test_fit_accepts_empty_input_and_rejects_too_many_languages(spark, awkward):
    empty_model = fit_languages(create_dataframe(spark, [], LABELLED_SCHEMA))
    assert {row["language"] for row in collect_rows(empty_model.identify(awkward))} == {
        "und"
    }
    with pytest.raises(SizeLimitError):
        fit_languages(
            create_dataframe(
                spark, [(str(i), "text") for i in range(300)], LABELLED_SCHEMA
            )
        )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir, sample_docs):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    rows = collect_rows(queries.document_languages(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and np.mean(is_correct) > 0.98
