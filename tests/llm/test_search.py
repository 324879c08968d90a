import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from oddbeat.llm import queries
from oddbeat.llm.block_index import BlockIndex
from oddbeat.llm.search import quantize, top_k
from oddbeat.sources.small import create_dataframe
from tests.support.compare import collect_rows, read_table_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(vectors, k):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in {
        vec_id: vec for vec_id, vec in quantized if vec_id % 50 == 0
    }.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in quantized
        ]
        best = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(best, 1)
        ]
    return sorted(results)


def collect_sorted_tuples(df):
    return sorted(tuple(row.values()) for row in collect_rows(df))


@pytest.mark.parametrize("largest", [2, 300, 2**29])
def test_index_search_matches_brute_force(largest):
    rng = np.random.default_rng(largest)
    ids = rng.permutation(500)
    vectors = rng.integers(-largest, largest, (500, 6))
    scores, top_ids = BlockIndex(ids, vectors, 4).search(vectors[:40], 5, ids[:40])
    for i, dot_products in enumerate(vectors[:40] @ vectors.T):
        expected = sorted(
            (-s, vec_id) for s, vec_id in zip(dot_products, ids) if vec_id != ids[i]
        )
        assert list(zip(-scores[i], top_ids[i])) == expected[:5]


def test_search_prunes_blocks_from_other_clusters():
    vectors = np.repeat(np.eye(50, dtype=np.int64), 32, axis=0) * 100
    vectors += np.random.default_rng(0).integers(0, 2, vectors.shape)
    index = BlockIndex(np.arange(len(vectors)), vectors, 16)
    index.search(vectors[::32], 5)
    assert index.blocks_scored == 2 * 50


@pytest.mark.parametrize("k, task_values", [(5, 2**22), (200, 12)])
def test_handles_edge_case_rows(spark, k, task_values):
    rng = np.random.default_rng(1)
    vectors = [(10 * i - 50, (rng.integers(-2, 3, 3) / 7).tolist()) for i in range(60)]
    vectors += [
        vectors[5],
        vectors[6],
        (None, [1.0]),
        (1000, None),
        (1050, [1.0, None]),
    ]
    vectors += [
        (1100, [math.nan]),
        (1101, [-math.inf]),
        (1150, []),
        (1200, [4e6]),
        (1201, [-4e6]),
    ]
    vectors_df = create_dataframe(spark, vectors, VECTORS_SCHEMA).withColumns(
        {"score": lit(0), "shard": lit(0)}
    )
    quantized_df = quantize(vectors_df.repartition(3))
    result_df = top_k(
        quantized_df.filter("vec_id % 50 = 0"),
        quantized_df,
        k,
        block_rows=2,
        task_values=task_values,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(vectors, k)


def test_handles_empty_inputs_and_int64_overflow(spark):
    df = quantize(
        create_dataframe(spark, [(0, [1.0]), (1, [1.0]), (2, [1e30])], VECTORS_SCHEMA)
    )
    assert df.count() == 2
    assert top_k(df.limit(0), df, 1).isEmpty() and top_k(df, df.limit(0), 1).isEmpty()


def test_sample_embeddings_match_brute_force(spark, medium_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    ]
    assert collect_sorted_tuples(
        queries.nearest_embeddings(spark, medium_dir)
    ) == brute_force_top_k(vectors, 5)
