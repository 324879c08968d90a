"""Exact top-k search by integer inner product.

Neither side is broadcast or collected. Candidates are partitioned into shards and queries into
groups, both of bounded size. Each task searches one shard for one group and emits at most k rows
per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, row_number, transform

from oddbeat.errors import SettingError
from oddbeat.llm.block_index import NO_SCORE, BlockIndex
from oddbeat.llm.columns import quoted_col
from oddbeat.operators.frames import aggregate

_QUERY_BATCH_SIZE = 2048
_MAX_TASKS = 200_000
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(
    df: DataFrame, scale: int = 256, *, vector_col: str = "embedding"
) -> DataFrame:
    """Quantise each vector component x to floor(scale * x).

    A row is dropped if its vector is null, contains a null or non-finite component, or has a norm
    large enough that an inner product could overflow 64 bits.
    """
    vector = quoted_col(vector_col).cast("array<double>")
    squared_norm = F.aggregate(
        vector, lit(0.0), lambda acc, x: acc + (scale * x) * (scale * x)
    )
    quantized = transform(vector, lambda x: floor(scale * x))
    return df.filter(squared_norm < 9e18).withColumn(vector_col, quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 64,
    task_values: int = 2**22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs must
    contain vectors from :func:`quantize`. Ranks start at 1 and ties are broken by ascending id.
    Each task holds about ``task_values`` vector components from each input.

    If there are fewer than k candidates, all are returned. Rows with a null id or vector are
    dropped, and shorter vectors are zero-padded. Duplicate candidates are ranked separately, and
    queries with the same id share one ranking. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    if min(k, block_rows) < 1:
        raise SettingError("k and block_rows must be at least 1")
    projection = quoted_col(id_col).cast("long").alias("id"), quoted_col(
        vector_col
    ).alias("vector")
    queries = queries.select(*projection).dropna().distinct()
    candidates = candidates.select(*projection).dropna()
    num_groups = _estimate_num_partitions(queries, task_values)
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _estimate_num_partitions(candidates, task_values), ceil(num_cores / num_groups)
    )

    # Colocate id ranges. Salting with the partition id avoids skew from heavily duplicated ids.
    shard = f"pmod(xxhash64(id div {block_rows}, spark_partition_id()), {num_shards}) AS shard"
    group = f"pmod(xxhash64(id, vector), {num_groups}) AS group"
    query_replicas = queries.selectExpr(
        "*", group, f"explode(sequence(0L, {num_shards - 1})) AS shard"
    )
    candidate_replicas = candidates.selectExpr(
        "*", shard, f"explode(sequence(0L, {num_groups - 1})) AS group"
    )

    def search_shard(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and shard_table.num_rows):
            return _HITS_SCHEMA.empty_table()
        vectors = _to_matrix(
            pa.concat_arrays(
                [*query_table["vector"].chunks, *shard_table["vector"].chunks]
            )
        )
        index = BlockIndex(
            shard_table["id"].to_numpy(), vectors[query_table.num_rows :], block_rows
        )
        results = []
        for start in range(0, query_table.num_rows, _QUERY_BATCH_SIZE):
            query_ids = query_table["id"][start : start + _QUERY_BATCH_SIZE].to_numpy()
            query_vectors = vectors[start : start + len(query_ids)]
            scores, ids = index.search(
                query_vectors, k, query_ids if skip_own_id else None
            )
            hits = np.nonzero(scores != NO_SCORE)
            results.append(
                pa.table([query_ids[hits[0]], ids[hits], scores[hits]], _HITS_SCHEMA)
            )
        return pa.concat_tables(results)

    num_tasks = min(num_groups * num_shards, _MAX_TASKS)
    keys = ("group", "shard")
    grouped = [
        df.repartition(num_tasks, *keys).groupBy(*keys)
        for df in (query_replicas, candidate_replicas)
    ]
    hits = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _estimate_num_partitions(df: DataFrame, task_values: int) -> int:
    num_values = aggregate(
        df, [], values="count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    return max(ceil(num_values / task_values), 1)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
