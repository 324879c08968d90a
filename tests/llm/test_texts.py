import re
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddbeat.llm import __main__, queries
from oddbeat.llm.decontamination import find_contamination
from oddbeat.llm.language_id import fit_languages
from oddbeat.llm.pii import find_personal_data
from oddbeat.llm.shingles import with_shingles
from oddbeat.llm.tables import read_corpus_table
from oddbeat.llm.texts import chunks, find_runs, span_hashes, utf8
from oddbeat.llm.token_counts import count_tokens
from oddbeat.session import overridden_settings
from oddbeat.sources.small import create_dataframe
from tests.llm.corpus import DOCS_SCHEMA, to_arrow_array
from tests.support.compare import collect_rows

TEXTS = st.lists(st.text("ab\x00é ", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunking_never_splits_or_drops_texts(texts, max_bytes):
    batches = [
        chunk.to_pylist() for chunk in chunks(pa.array([None, *texts]), max_bytes)
    ]
    assert sum(batches, []) == ["", *texts]
    assert all(
        len(batch) == 1 or len("".join(batch).encode()) <= max_bytes
        for batch in batches
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    encoded = utf8(to_arrow_array(texts))
    starts, ends, bounds = find_runs(encoded, encoded.units != ord(" "))
    words = [encoded.units[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert [words[a:b] for a, b in pairwise(bounds)] == [
        re.findall("[^ ]+", t) for t in texts
    ]
    hashes = span_hashes(encoded.units, starts, ends)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@pytest.mark.parametrize("copies", [0, 1, 1000])
def test_hash_values_are_stable(copies):
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    ends = np.tile([3, 9, 26], copies)
    expected = [14160792768008522656, 497031694660939850, 4165858763092051631]
    assert span_hashes(letters, np.zeros_like(ends), ends).tolist() == expected * copies


@pytest.mark.parametrize("unit", [np.uint8, np.uint32])
def test_batched_span_hashes_match_individual_hashes(unit):
    rng = np.random.default_rng(0)
    units = rng.integers(0, 256, 5000).astype(unit)
    starts = rng.integers(0, len(units), 3000)
    ends = np.minimum(starts + rng.choice([*range(40), 2000], len(starts)), len(units))
    individual_hashes = [
        span_hashes(units, starts[[i]], ends[[i]])[0] for i in range(len(starts))
    ]
    assert np.array_equal(span_hashes(units, starts, ends), individual_hashes)


def test_hashing_peak_memory_is_under_three_times_input_size():
    units = np.ones(200_000, np.uint32)
    starts = np.arange(0, 200_000, 20)
    tracemalloc.start()
    try:
        span_hashes(units, starts, starts + 20)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * units.nbytes


def test_results_are_independent_of_arrow_batch_size(spark, small_dir):
    train_df, benchmark_df = (
        read_corpus_table(spark, small_dir, t) for t in ("documents", "benchmark")
    )
    quote = benchmark_df.first().text
    # The name and the invalid UTF-8 bytes are synthetic test data.
    texts = [
        None,
        "",
        "!",
        " ",
        "a",
        "a b",
        "Dr.",
        "Okafor",
        "\n\n",
        "7",
        quote[:50],
        quote[50:],
    ]
    df = create_dataframe(spark, enumerate(texts), DOCS_SCHEMA).union(
        spark.sql("SELECT 99, string(X'61FF62')")
    )
    df = fit_languages(train_df).identify(with_shingles(df.coalesce(1), "text", 2))
    df = queries.train_toxicity_model(spark, small_dir).score(
        find_contamination(df, benchmark_df)
    )
    df = find_personal_data(count_tokens(df, sample_rows=0)).drop("text")
    batched_rows = collect_rows(df)
    with overridden_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
    ):
        assert collect_rows(df.select("*")) == batched_rows


def test_cli_runs_corpus_job(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("oddbeat.cli.build_session", lambda cores: spark)
    command = [
        "run",
        "document_licenses",
        f"--data={small_dir}",
        f"--output={tmp_path}/out",
    ]
    __main__.main(command, __main__.JOBS)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 200
    with pytest.raises(SystemExit):
        __main__.main(["run", "sliding_windows", f"--data={small_dir}"], __main__.JOBS)
