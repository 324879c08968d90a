"""Per-device isolation forests, which score each reading against its own device's baseline.

The number of forests scales with the number of devices, so they are never broadcast or collected.
They are kept in a table with one row per device and cogrouped with the readings in a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddbeat.functions.draws import hash_to_fraction, oversampled_size
from oddbeat.functions.numbers import all_finite, to_exact_decimal
from oddbeat.functions.sql_text import identifier
from oddbeat.models.detector import prediction_from_score
from oddbeat.models.forest import ForestParams, pool_to_matrix
from oddbeat.models.leaf_index import ForestScorer
from oddbeat.models.trees import grow_trees
from oddbeat.operators.groups import join_group_columns, count_by_group
from oddbeat.operators.quantiles import quantiles_by_group
from oddbeat.settings import MAX_GROUP_ROWS
from oddbeat.sources.workspace import materialize

_DEVICE_KEYS = ["device_id"]


@dataclass(frozen=True)
class DeviceForests:
    """Fitted per-device forests. ``table`` has ``device_id``, ``nodes`` and ``threshold``.

    ``nodes`` is the device's node table as an Arrow IPC stream; see :func:`deserialize_nodes`.
    """

    table: DataFrame
    features: Sequence[str]
    id_col: str = "reading_id"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``threshold`` and ``prediction`` using each device's forest.

        Rows with a non-finite feature or no matching forest are dropped.
        """
        scored_df = _scored(df, self.table, self.features, self.id_col)
        return scored_df.withColumn(
            "prediction", expr(prediction_from_score("score", "threshold"))
        )


class PerDeviceForest(ForestParams):
    """Fits a forest for each device that has at least two rows whose features are all finite."""

    def __init__(self, **settings):
        super().__init__(**settings)
        self._setDefault(trees=100)

    def fit_and_score(self, df: DataFrame) -> tuple[DeviceForests, DataFrame]:
        """Return the forests and their training rows, scored as in :meth:`DeviceForests.transform`."""
        feature_cols = self.getOrDefault("features")
        id_col = self.getOrDefault("id_col")
        forests_df = materialize(self._grow(df))
        uncalibrated_df = forests_df.selectExpr("*", "double(NULL) AS threshold")
        scored_df = materialize(
            _scored(df, uncalibrated_df, feature_cols, id_col).drop("threshold")
        )
        quantile = 1 - to_exact_decimal(self.getOrDefault("contamination"))
        thresholds_df = materialize(
            quantiles_by_group(
                scored_df, _DEVICE_KEYS, "score", {"threshold": quantile}
            )
        )
        calibrated_df, scored_with_threshold_df = (
            join_group_columns(frame, thresholds_df, _DEVICE_KEYS).drop("group_size")
            for frame in (forests_df, scored_df)
        )
        return (
            DeviceForests(calibrated_df, feature_cols, id_col),
            scored_with_threshold_df.withColumn(
                "prediction", expr(prediction_from_score("score", "threshold"))
            ),
        )

    def _grow(self, df: DataFrame) -> DataFrame:
        """Train one forest per device.

        High-volume devices are randomly downsampled before the shuffle, to a sample sized by the
        number of rows their trees need.
        """
        num_trees, rows_per_tree, seed = map(
            self.getOrDefault, ("trees", "tree_rows", "seed")
        )
        candidates_df = self._candidates(
            df.filter("device_id IS NOT NULL"), *_DEVICE_KEYS
        )
        sampled_df = (
            join_group_columns(
                candidates_df, count_by_group(candidates_df, _DEVICE_KEYS), _DEVICE_KEYS
            )
            .filter(
                f"{hash_to_fraction('draw')} * group_size <= {oversampled_size(str(num_trees * rows_per_tree))}"
            )
            .filter("group_size >= 2")
        )

        def grow_forest(sample: pa.Table) -> pa.Table:
            device_id = sample["device_id"][:1]
            rng = np.random.default_rng([seed, device_id[0].as_py() % 2**64])
            nodes = grow_trees(
                pool_to_matrix(sample), range(num_trees), rows_per_tree, rng
            )
            return pa.table(
                {"device_id": device_id, "nodes": [_serialize_nodes(nodes)]}
            )

        by_device = _repartition_by_keys(sampled_df, *_DEVICE_KEYS).groupBy(
            _DEVICE_KEYS
        )
        return by_device.applyInArrow(grow_forest, "device_id BIGINT, nodes BINARY")


def deserialize_nodes(payload: bytes) -> pa.Table:
    """Deserialize one device's node table from an Arrow IPC stream."""
    return pa.ipc.open_stream(payload).read_all()


def _serialize_nodes(nodes: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, nodes.schema, options=options) as writer:
        writer.write_table(nodes)
    return sink.getvalue().to_pybytes()


def _scored(
    df: DataFrame, forests_df: DataFrame, feature_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Score rows per device, salting skewed devices and replicating their forest to each bucket."""
    valid_df = df.filter(f"device_id IS NOT NULL AND {all_finite(*feature_cols)}")
    counts_df = materialize(count_by_group(valid_df, _DEVICE_KEYS))
    num_buckets_expr = f"ceil(group_size / {MAX_GROUP_ROWS.of(df.sparkSession)})"
    salted_df = join_group_columns(valid_df, counts_df, _DEVICE_KEYS).select(
        *df.columns,
        expr(f"pmod(xxhash64({identifier(id_col)}), {num_buckets_expr}) AS _share"),
    )
    replicated_df = join_group_columns(forests_df, counts_df, _DEVICE_KEYS).selectExpr(
        "device_id AS _device",
        f"explode(sequence(0L, {num_buckets_expr} - 1)) AS _copy",
        "nodes",
        "threshold",
    )

    def score_bucket(bucket: pa.Table, forest: pa.Table) -> pa.Table:
        scores, threshold = np.zeros(0), None
        if bucket.num_rows and forest.num_rows:
            scorer = ForestScorer(
                deserialize_nodes(forest["nodes"][0].as_py()), len(feature_cols)
            )
            scores = scorer(
                np.column_stack([bucket[name] for name in feature_cols]).astype(float)
            )
            threshold = forest["threshold"][0].as_py()
        return (
            bucket.drop_columns("_share")
            .slice(0, len(scores))
            .append_column("score", pa.array(scores))
            .append_column(
                "threshold", pa.repeat(pa.scalar(threshold, pa.float64()), len(scores))
            )
        )

    left_keys = ["device_id", "_share"]
    right_keys = ["_device", "_copy"]
    cogrouped = (
        _repartition_by_keys(salted_df, *left_keys)
        .groupBy(left_keys)
        .cogroup(replicated_df.groupBy(right_keys))
    )
    schema = f"{df.schema.toDDL()}, score DOUBLE, threshold DOUBLE"
    return cogrouped.applyInArrow(score_bucket, schema)


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    AQE would otherwise coalesce partitions by byte size, which underestimates the compute cost here.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
