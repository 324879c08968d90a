"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Texts are read once and never shuffled. Only the histogram of piece lengths is collected to the
driver, and the size of the broadcast plan depends only on the sequence length.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from oddbeat.errors import SettingError
from oddbeat.llm.columns import quoted_col
from oddbeat.llm.encoding import Encoder
from oddbeat.llm.packing_plan import PackingPlan
from oddbeat.llm.tables import stored
from oddbeat.llm.tasks import CachedBroadcast, with_text_results
from oddbeat.llm.texts import (
    counts_to_bounds,
    to_list_array,
    concat_ranges,
    to_struct_array,
)

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into ``capacity``-token sequences, aiming for the fewest.

    Each document is encoded as its token ids followed by ``end_id``. Documents over ``capacity``
    are split into pieces, of which only the first may be partial. Returns one row per piece:
    ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``sequence_id`` and ``offset`` (contiguous from
    0). ``keep_ids`` adds the ``ids`` column required by :func:`assemble_sequences`.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Pieces of equal length are interchangeable, so their assignment to
    sequences depends on the input partitioning. Other columns are ignored. Empty input returns an
    empty result.
    """
    if capacity < 1:
        raise SettingError("a sequence must hold at least one token")
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer))

    def tokenize_and_split(chunk: pa.Array) -> dict:
        ids, bounds = encoder.value.encode(chunk)
        ids, doc_lengths = np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            np.repeat((doc_lengths - 1) % capacity + 1, piece_counts)
            + piece_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        piece_bounds = counts_to_bounds(lengths)
        fields = {
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": np.array(
                [zlib.crc32(part) for part in np.split(ids, piece_bounds[1:-1])]
            ),
        } | ({"ids": to_list_array(piece_bounds, ids)} if keep_ids else {})
        return {
            "pieces": to_list_array(
                counts_to_bounds(piece_counts), to_struct_array(**fields)
            )
        }

    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(text_col).alias("text")
    )
    schema = (
        f"pieces ARRAY<STRUCT<{_PIECE_SCHEMA}{', ids ARRAY<INT>' if keep_ids else ''}>>"
    )
    pieces = with_text_results(texts, "text", schema, tokenize_and_split).select(
        "doc_id", inline("pieces")
    )
    return _assign_to_sequences(pieces, capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
        )
    )


def _assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Rank pieces within each length and look up their sequence and offset in the packing plan.

    Lengths can be heavily skewed, so pieces are ranked within their source partition, then offset
    by the cumulative count of that length in the preceding partitions.
    """
    stored_pieces = stored(pieces.withColumn("task", spark_partition_id()))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in stored_pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = CachedBroadcast(pieces.sparkSession, PackingPlan(histogram))

    @arrow_udf("sequence_id BIGINT, offset BIGINT")
    def get_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        sequence_id, offset = plan.value.place(lengths.to_numpy(), ranks.to_numpy())
        return to_struct_array(sequence_id=sequence_id, offset=offset)

    keys = ["length", "task"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    offsets_df = (
        stored_pieces.groupBy(keys).count().select(*keys, rank_offset.alias("earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy(keys).orderBy("doc_id", "piece", "ids_crc32")
    )
    ranked = stored_pieces.join(offsets_df, keys).withColumn(
        "rank", col("earlier") + local_rank - 1
    )
    assigned = ranked.withColumn("place", get_placement("length", "rank"))
    return assigned.select(*pieces.columns, "place.*")
