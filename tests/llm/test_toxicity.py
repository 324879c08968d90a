import random
import zlib
from itertools import pairwise

import numpy as np
import pytest

from oddbeat.llm import queries
from oddbeat.llm.ftrl import Ftrl, sigmoid
from oddbeat.llm.toxicity import ToxicityModel, _extract_features, fit_toxicity
from oddbeat.sources.small import create_dataframe
from tests.llm.corpus import DOCS_SCHEMA, apply_and_check_operator, to_arrow_array
from tests.support.compare import collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_sentence(rng, is_toxic):
    """Generate a synthetic sentence. Both classes use the same words and differ only in word order."""
    words = [f"w{rng.randrange(300)}" for _ in range(12)]
    pos = rng.randrange(10)
    words[pos], words[pos + 2] = ("you", "fool") if is_toxic else ("fool", "you")
    return " ".join(words)


def extract_features(texts):
    slots, values, offsets = _extract_features(to_arrow_array(texts))
    return [
        list(zip(slots[start:end].tolist(), values[start:end].tolist()))
        for start, end in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    docs = [(i, generate_sentence(rng, i % 2)) for i in range(3000)] + [
        (None, "x"),
        (0, None),
    ]
    labels = [(i, i % 2) for i in range(3000)] + [(1, 1), (2, None), (4, 7), (None, 1)]
    return create_dataframe(spark, docs, DOCS_SCHEMA), create_dataframe(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, shard_rows=1500)


def test_single_ftrl_update_matches_hand_computed_values():
    optimizer = Ftrl(alpha=2, beta=1, l1=0.2, l2=0.25)
    z = np.zeros(3)
    n = np.zeros(3)
    optimizer.learn(z, n, np.array([0, 1]), np.array([1, 0.2]), True)
    assert np.allclose([z, n], [[-0.5, -0.1, 0], [0.25, 0.01, 0]])
    assert np.allclose(optimizer.weights(z, n), [0.3, 0, 0])


def test_learns_skip_grams_with_sparse_weights(spark, model):
    rng = random.Random(1)
    held_out_df = create_dataframe(
        spark, [(i, generate_sentence(rng, i % 2)) for i in range(200)], DOCS_SCHEMA
    )
    assert all(
        (row["toxicity"] > 0.5) == row["doc_id"] % 2
        for row in collect_rows(model.score(held_out_df))
    )
    assert len(model.weights) < 1000


def test_model_is_independent_of_partitioning(training, model):
    refit_model = fit_toxicity(*(df.repartition(7) for df in training), shard_rows=1500)
    assert np.array_equal(refit_model.slots, model.slots) and np.allclose(
        refit_model.weights, model.weights
    )


def test_scores_edge_case_rows(awkward, model):
    rows = apply_and_check_operator(awkward, model.score)
    assert all(0 <= row["toxicity"] <= 1 for row in rows)
    assert len({row["toxicity"] for row in rows if row["text"] in (None, "", "!")}) == 1


def test_score_matches_reference_using_all_features(spark, model):
    texts = [
        None,
        "",
        "!",
        "you",
        "YOU w1 fool " * 50,
        "fool é you unheard",
        "you",
        None,
    ]
    docs_df = create_dataframe(
        spark, zip([1, 1, None, None, 2, 3, 4, 5], texts), DOCS_SCHEMA
    )
    weights = dict(zip(model.slots.tolist(), model.weights))
    for row in apply_and_check_operator(docs_df, model.score):
        [features] = extract_features([row["text"] or ""])
        margin = sum(weights.get(slot, 0) * value for slot, value in features)
        assert row["toxicity"] == pytest.approx(sigmoid(margin), rel=1e-5)


def test_scoring_counts_only_weighted_features(model, monkeypatch):
    input_sizes, original_unique = [], np.unique

    def spy_unique(keys, **kwargs):
        input_sizes.append(len(keys))
        return original_unique(keys, **kwargs)

    monkeypatch.setattr(np, "unique", spy_unique)
    out_of_vocab_text = " ".join(f"unheard{i}" for i in range(2000))
    ToxicityModel(model.slots, model.weights)._scores(
        to_arrow_array([out_of_vocab_text])
    )
    assert max(input_sizes) < 100


@pytest.mark.parametrize("count", [819, 820, 2000])
def test_features_are_independent_of_batch_size(count):
    texts = ["", "One longish word, one more", "!", "é"]
    individual_features = [extract_features([text])[0] for text in texts]
    batch_features = extract_features([texts[i % 4] for i in range(count)])
    assert batch_features == [individual_features[i % 4] for i in range(count)]


@pytest.mark.parametrize("labels", [[], [(5, 0)], [(404, 1)]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, awkward, labels):
    fitted_model = fit_toxicity(awkward, create_dataframe(spark, labels, LABELS_SCHEMA))
    assert all(
        row["toxicity"] < 0.01 for row in collect_rows(fitted_model.score(awkward))
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir, sample_docs):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, medium_dir))
    assert len(rows) == len(sample_docs)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    toxic_doc_predictions = [
        row["predicted"] for row in held_out if labels[row["doc_id"]]
    ]
    non_toxic_doc_predictions = [
        row["predicted"] for row in held_out if not labels[row["doc_id"]]
    ]
    assert (
        np.mean(toxic_doc_predictions) >= 0.8
        and np.mean(non_toxic_doc_predictions) <= 0.02
    )
