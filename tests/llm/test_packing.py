from math import ceil

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from oddbeat.llm import queries
from oddbeat.llm.packing import assemble_sequences, pack_documents
from oddbeat.llm.packing_plan import PackingPlan, find_exact_patterns, fit_repeats
from oddbeat.llm.texts import concat_ranges
from oddbeat.sources.small import create_dataframe
from tests.llm.by_hand import assert_valid_packing
from tests.llm.corpus import EDGE_CASE_DOCS, DOCS_SCHEMA, PLAIN_TEXT
from tests.support.compare import collect_rows


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 3, 40]), min_size=1, max_size=24))
def test_placements_are_contiguous_and_within_capacity(counts):
    histogram = np.array([0, *counts])
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    next_offsets = {}
    for sequence_id, offset, length in sorted(
        zip(
            *PackingPlan(histogram).place(lengths, concat_ranges(0, histogram)), lengths
        )
    ):
        assert next_offsets.get(sequence_id, 0) == offset and offset + length <= len(
            counts
        )
        next_offsets[sequence_id] = offset + length


def test_pattern_fitting_outperforms_best_fit():
    # Best-fit would pair the length-4 pieces and need 700 sequences; 600 of 3 + 3 + 4 are enough.
    histogram = np.bincount([3] * 1200 + [4] * 600, minlength=11)
    patterns = find_exact_patterns(histogram)
    assert patterns.tolist() == [[3, 3, 4]]
    assert np.allclose(fit_repeats(patterns, histogram), 600)
    assert PackingPlan(histogram).fitted_sequences == 600


def test_plan_for_billions_of_pieces_is_near_optimal():
    lengths = np.arange(257)
    histogram = (1e8 * lengths * np.exp(-lengths / 70)).astype(np.int64)
    sequence_ids, _ = PackingPlan(histogram).place(lengths[1:], histogram[1:] - 1)
    assert sequence_ids.max() < 1.01 * (lengths @ histogram) / 256


def test_handles_edge_case_rows(awkward, token_ids):
    input_df = awkward.withColumns(
        dict.fromkeys(["length", "task", "pieces"], lit("old"))
    )
    assert_valid_packing(
        collect_rows(pack_documents(input_df, capacity=11)),
        EDGE_CASE_DOCS,
        token_ids,
        11,
    )
    assert pack_documents(awkward.limit(0)).isEmpty()


def test_documents_round_trip_through_sequences(spark, token_ids):
    texts = [PLAIN_TEXT * repeats for repeats in range(6)]
    pieces_df = pack_documents(
        create_dataframe(spark, enumerate(texts), DOCS_SCHEMA),
        capacity=16,
        keep_ids=True,
    )
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(pieces_df))
    }
    restored = [[] for _ in texts]
    for row in collect_rows(pieces_df.orderBy("piece")):
        sequence = sequences[row["sequence_id"]]
        assert row["offset"] in sequence["offsets"]
        restored[row["doc_id"]] += sequence["ids"][row["offset"] :][: row["length"]]
    assert restored == [[*token_ids(text), 0] for text in texts]


def test_sample_corpus_packing_is_near_optimal(
    spark, medium_dir, sample_docs, token_ids
):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    sizes = assert_valid_packing(
        collect_rows(queries.packed_pieces(spark, medium_dir)), docs, token_ids, 2048
    )
    assert len(sizes) <= 1.005 * ceil(sum(sizes) / 2048)
