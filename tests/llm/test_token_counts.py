import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddbeat.llm import encoding, queries
from oddbeat.llm.token_counts import count_tokens
from oddbeat.sources.small import create_dataframe
from tests.llm.corpus import DOCS_SCHEMA, apply_and_check_operator, to_arrow_array
from tests.support.compare import get_executed_plan, collect_rows

FRAGMENTS = [
    *" \n\t\r'.,!sdt1é漢\u00a0\u2003\u3000\x85\x1c",
    "  ",
    "\n\n",
    "'ll",
    "the",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TRICKY_TEXTS | st.text(), min_size=1, max_size=8))
def test_text_splitting_preserves_token_ids(encoder, token_ids, texts):
    ids, offsets = encoder.encode(to_arrow_array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(token_ids, texts)
    )


def test_token_ids_are_unchanged_when_cache_is_full(
    monkeypatch, token_ids, sample_docs
):
    monkeypatch.setattr(encoding, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(encoding, "_CACHE_IDS", 900)
    small_cache_encoder = encoding.Encoder()
    for doc in sample_docs[:40]:
        assert small_cache_encoder.encode(
            to_arrow_array([doc["text"]])
        ).units.tolist() == token_ids(doc["text"])


def test_supports_token_ids_wider_than_16_bits(tokenizer_dir, token_ids, tmp_path):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    config["model"]["vocab"]["the"] = 100_000
    (tmp_path / "wide.json").write_text(json.dumps(config))
    large_id_encoder = encoding.Encoder(str(tmp_path / "wide.json"))
    ids = [
        large_id_encoder.encode(to_arrow_array([text])).units.tolist()
        for text in ("a b", "the", "a b")
    ]
    assert ids == [token_ids("a b"), [100_000], token_ids("a b")]


def test_counts_bytes_and_tokens_for_edge_case_rows(awkward, token_ids):
    for row in apply_and_check_operator(awkward, count_tokens):
        assert row["n_bytes"] == len((row["text"] or "").encode())
        assert row["n_tokens"] == len(token_ids(row["text"]))


def test_supports_word_bpe_and_sentencepiece_tokenizers(spark, tokenizer_dir):
    texts = ["Hello,  World!\n", "", "naïve 漢字", "Hello,  World!\n", " "]
    word_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    reference_encoders = {
        "word_bpe_49k.json": lambda text: word_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        "piece_bpe_32k.model": sp_tokenizer.encode,
    }
    for name, encode in reference_encoders.items():
        counts_df = count_tokens(
            create_dataframe(spark, enumerate(texts), DOCS_SCHEMA),
            str(tokenizer_dir / name),
        )
        assert [row["n_tokens"] for row in collect_rows(counts_df)] == [
            len(encode(t)) for t in texts
        ]


def test_token_counts_match_reference_on_sample_corpus(
    spark, medium_dir, sample_docs, token_ids
):
    expected_counts = {
        doc["doc_id"]: len(token_ids(doc["text"])) for doc in sample_docs
    }
    rows = collect_rows(queries.document_token_counts(spark, medium_dir))
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == expected_counts
    assert all(row["over_limit"] == (row["n_tokens"] > 1024) for row in rows)


def test_token_count_filter_evaluates_udf_once_without_shuffle(spark, small_dir):
    counts_df = count_tokens(spark.read.parquet(f"{small_dir}/documents.parquet"))
    plan = get_executed_plan(counts_df.filter("n_tokens > 5").select("doc_id"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
