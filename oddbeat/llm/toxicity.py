"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Shards are trained in parallel, and their FTRL accumulators are averaged after every epoch. L1
regularization keeps the model sparse, and only nonzero weights are broadcast for scoring.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from oddbeat.llm.columns import quoted_col, sanitize_utf8
from oddbeat.llm.ftrl import Ftrl, sigmoid
from oddbeat.llm.tables import broadcast_if_small, scratch_folder, stored
from oddbeat.llm.tasks import CachedBroadcast, use_small_batches, with_text_results
from oddbeat.llm.texts import (
    Spans,
    map_characters,
    chunks,
    to_code_points,
    combine_hashes,
    lower_case,
    bounds_to_group_ids,
    find_runs,
    span_hashes,
    sum_by_group,
)
from oddbeat.operators.frames import aggregate
from oddbeat.sources.workspace import materialize

# Word pairs have high cardinality, so a separate slot range keeps them from colliding with words.
_WORD_SLOTS, _PAIR_SLOTS = 2**22, 2**20
_BIAS_SLOT = _WORD_SLOTS + _PAIR_SLOTS
_SLOTS = _BIAS_SLOT + 1
# Word prefixes approximate stems, so that inflected forms share features.
_STEM_LENGTHS = (4, 6)
# Bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_PAIR_SCALE = 0.2
# Smoothing term added to the word count, so that one word cannot dominate a very short text.
_PRIOR_WORD_COUNT = 30


class _SparseFeatures(NamedTuple):
    """A feature matrix in CSR layout. Text i has the entries in ``bounds[i]:bounds[i + 1]``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class ToxicityModel:
    """A sparse logistic regression model, stored as nonzero weights and their feature slots."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray):
        self.slots = slots
        self.weights = weights
        self._dense = None

    def score(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add a ``toxicity`` score from 0 to 1, computed solely from each row's full text.

        Null or empty texts get the bias-only score. All rows, including duplicates, and other
        columns are preserved; an existing ``toxicity`` column is overwritten. Empty input returns
        an empty DataFrame.
        """
        broadcast_model = CachedBroadcast(docs.sparkSession, self)

        def score_chunk(chunk: pa.Array) -> dict:
            return {"toxicity": broadcast_model.value._scores(chunk)}

        return with_text_results(docs, text_col, "toxicity DOUBLE", score_chunk)

    def _scores(self, chunk: pa.Array) -> np.ndarray:
        if self._dense is None:
            self._dense = _dense(self.slots, self.weights)
        slots, values, bounds = _extract_features(chunk, self._dense)
        return sigmoid(
            sum_by_group((self._dense[slots] * values).astype(float), bounds)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 48_000,
    shard_rows: int = 8_000,
    epochs: int = 3,
    learner: Ftrl = Ftrl(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full texts of at most ``max_rows`` labelled ids, sampled by id hash.

    Labels must be 0 or 1; other labels and null ids are ignored. An id with conflicting labels is
    treated as toxic, and an id with several texts uses the lexicographically greatest. Without a
    toxic example, all scores are near zero. The model is independent of input partitioning.
    """
    id_labels = labels.select(
        quoted_col(id_col).alias("id"), quoted_col(label_col).cast("int").alias("label")
    )
    valid_labels = aggregate(
        id_labels.dropna().filter("label IN (0, 1)"), ["id"], label="max(label)"
    )
    sampled = (
        valid_labels.withColumn("draw", xxhash64("id")).orderBy("draw").limit(max_rows)
    )
    texts = docs.select(
        quoted_col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        sampled = stored(sampled, scratch)
        n_shards = max(ceil(sampled.count() / shard_rows), 1)
        deduped = aggregate(
            texts.join(broadcast_if_small(sampled), "id"),
            ["draw", "label"],
            text="max(text)",
        )
        sharded = deduped.repartitionById(
            n_shards, pmod("draw", lit(n_shards)).cast("int")
        )
        train_df = materialize(sharded.sortWithinPartitions("draw"))
    if train_df.filter("label = 1").isEmpty():
        return ToxicityModel(np.array([_BIAS_SLOT]), np.array([-30.0]))

    state = np.empty(0, np.int64), np.empty(0), np.empty(0)
    for _ in range(epochs):
        state = _train_epoch(train_df, n_shards, learner, state)
    slots = state[0]
    weights = learner.weights(*state[1:])
    return ToxicityModel(slots[weights != 0], weights[weights != 0])


def _train_epoch(
    train_df: DataFrame, n_shards: int, learner: Ftrl, state: tuple
) -> tuple:
    """Train each shard for one epoch from ``state`` (slots, z, n) and return the averaged state."""
    use_small_batches(train_df.sparkSession)
    initial_state = CachedBroadcast(train_df.sparkSession, state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = (
            _dense(initial_state.value[0], values) for values in initial_state.value[1:]
        )
        for batch in batches:
            labels = iter(batch["label"].to_pylist())
            for slots, values, bounds in map(_extract_features, chunks(batch["text"])):
                for row_slice in map(slice, bounds[:-1], bounds[1:]):
                    learner.learn(
                        z, n, slots[row_slice], values[row_slice], next(labels)
                    )
        # Prune slots far below the L1 threshold to keep the state small.
        active_slots = np.flatnonzero(
            np.maximum(np.abs(z), np.sqrt(n)) > learner.l1 / 8
        )
        yield pa.record_batch(
            {"slot": active_slots, "z": z[active_slots], "n": n[active_slots]}
        )

    states = train_df.mapInArrow(train_shard, "slot long, z float, n float")
    mean = aggregate(
        states, ["slot"], z=f"sum(z) / {n_shards}", n=f"sum(n) / {n_shards}"
    ).toArrow()
    return tuple(values.to_numpy() for values in mean.sort_by("slot").columns)


def _extract_features(
    chunk: pa.Array, weights: np.ndarray | None = None
) -> _SparseFeatures:
    """Extract hashed features, using the square root of length-normalised term frequency.

    If dense ``weights`` are given, zero-weight features are dropped before counting.
    """
    texts = to_code_points(chunk)
    is_word, lowered = map_characters(texts.units, str.isalnum, lower_case)
    words = find_runs(texts, is_word)

    # Each text gets its own key range. Counting sorts the keys, which is faster in a narrow dtype.
    key_type = np.uint32 if len(chunk) * _SLOTS < 2**32 else np.int64
    offsets = np.arange(len(chunk) + 1, dtype=key_type) * _SLOTS
    keys = [offsets[:-1] + _BIAS_SLOT]
    for offset, slots in _iter_feature_slots(
        lowered, words, offsets.take(bounds_to_group_ids(words.bounds))
    ):
        selected = (
            slice(None) if weights is None else np.flatnonzero(weights.take(slots) != 0)
        )
        keys.append(offset[selected] + slots[selected].astype(key_type))

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(keys, offsets)
    slots = (keys - np.repeat(offsets[:-1], np.diff(bounds))).astype(np.int64)
    lengths = np.repeat(np.diff(words.bounds) + _PRIOR_WORD_COUNT, np.diff(bounds))
    values = np.sqrt(counts / lengths, dtype=np.float32)
    values[slots >= _WORD_SLOTS] *= _PAIR_SCALE
    values[slots == _BIAS_SLOT] = 1
    return _SparseFeatures(slots, values, bounds)


def _iter_feature_slots(
    lowered: np.ndarray, words: Spans, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text_ids, slots)`` arrays for each feature type: words, stems and word pairs."""
    starts, ends, _ = words
    hashes = span_hashes(lowered, starts, ends)
    yield text_ids, hashes & _WORD_SLOTS - 1
    for length in _STEM_LENGTHS:
        long_words = np.flatnonzero(ends - starts > length)
        stems = combine_hashes(
            span_hashes(lowered, starts[long_words], starts[long_words] + length), 0
        )
        yield text_ids[long_words], stems & _WORD_SLOTS - 1
    for dist in _PAIR_DISTANCES:
        pairs = _WORD_SLOTS + (
            combine_hashes(hashes[:-dist] + dist, hashes[dist:]) & _PAIR_SLOTS - 1
        )
        is_same_text = text_ids[dist:] == text_ids[:-dist]
        yield text_ids[dist:][is_same_text], pairs[is_same_text]


def _dense(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    dense = np.zeros(_SLOTS, np.float32)
    dense[slots] = values
    return dense
