"""The insults, email address and benchmark item in this module are synthetic test data."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from oddbeat.sources.small import create_dataframe
from tests.llm.by_hand import assert_valid_packing
from tests.llm.corpus import LONG_TEXT
from tests.support.compare import collect_rows

# The last four column names deliberately collide with columns the stages use internally.
DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, "
    "toxicity STRING, row STRING, contaminated STRING, pii_spans STRING"
)


def generate_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(f"v{rng.randrange(500)}" for _ in range(n_words))


BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = [(i, generate_text(i)) for i in range(200)]
CLEAN_DOCS += [
    (300, None),
    (301, ""),
    (302, ""),
    (303, LONG_TEXT),
    (None, generate_text("no id")),
]
CLEAN_DOCS += [(304, f"{generate_text('a brief quote', 600)} {BENCHMARK_ITEM}")]
TOXIC_DOCS = [
    (400 + i, f"{generate_text(400 + i)} you nitwit, you dolt") for i in range(60)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (500, generate_text(1).upper()),
    (501, f"{generate_text(2)} more"),
    (None, generate_text(3)),
]
# Retained because its lower-id near-duplicate is filtered out as toxic before deduplication.
NEAR_DUPLICATE_OF_TOXIC_DOC = (502, generate_text(459))
CONTAMINATED_DOC = (600, f"{generate_text('leak')} {BENCHMARK_ITEM}")
PII_DOC = (700, f"{generate_text('mail')} jo@example.org")


def write_input_tables(spark, data_dir, docs, labels, items):
    rows = [
        (doc_id, text, None, None, len(text or "") or None, *"abcd")
        for doc_id, text in docs
    ]
    create_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_dataframe(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_dataframe(spark, items, "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        NEAR_DUPLICATE_OF_TOXIC_DOC,
        CONTAMINATED_DOC,
        PII_DOC,
    ]
    labels = [(i, 0) for i in range(150)] + [(400 + i, 1) for i in range(40)]
    write_input_tables(spark, data_dir, docs, labels, [(0, BENCHMARK_ITEM)])
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/work")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_dfs = {
        name: spark.read.parquet(f"{data_dir}/work/{name}/*") for name in stage_names
    }
    return {
        "input": spark.read.parquet(f"{data_dir}/documents.parquet"),
        **stage_dfs,
        "packing": packed_df,
    }


def count_doc_texts(docs_df):
    return Counter((row["doc_id"], row["text"]) for row in collect_rows(docs_df))


@pytest.mark.parametrize(
    "before, stage, removed",
    [
        ("input", "toxicity", TOXIC_DOCS),
        ("toxicity", "near_duplicates", DUPLICATE_DOCS),
        ("near_duplicates", "decontamination", [CONTAMINATED_DOC]),
    ],
)
def test_each_filter_removes_only_expected_documents(results, before, stage, removed):
    assert results[stage].dtypes == results["input"].dtypes
    assert count_doc_texts(results[stage]) == count_doc_texts(
        results[before]
    ) - Counter(removed)


def test_masking_changes_only_rows_with_pii(results):
    masked_df = results["personal_data"]
    unmasked_df = results["decontamination"]
    [row] = collect_rows(masked_df.exceptAll(unmasked_df))
    expected_text = PII_DOC[1].replace("jo@example.org", "[EMAIL]")
    assert tuple(row.values()) == (
        700,
        expected_text,
        None,
        None,
        len(expected_text),
        *"abcd",
    )
    assert (
        masked_df.dtypes == unmasked_df.dtypes
        and masked_df.count() == unmasked_df.count()
    )


def test_packs_masked_texts(results, token_ids):
    docs = count_doc_texts(results["personal_data"]).elements()
    assert_valid_packing(collect_rows(results["packing"]), docs, token_ids, 2048)


def test_handles_empty_input_tables(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
