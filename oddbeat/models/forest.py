"""Isolation forest anomaly detection: readings isolated by few random splits are anomalous."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from oddbeat.errors import SettingError, TooFewRowsError
from oddbeat.functions.draws import seeded_hash, oversampled_size
from oddbeat.functions.numbers import all_finite, to_exact_decimal
from oddbeat.functions.sql_text import identifier
from oddbeat.models.attribution import IsolationAttributor
from oddbeat.models.detector import (
    Detector,
    SignatureField,
    ScoreFunction,
    cast_to_doubles,
    batch_score,
    infer_signature,
)
from oddbeat.models.leaf_index import ForestScorer
from oddbeat.models.params import KeywordParams, positive_count, declare_param, share
from oddbeat.models.trees import NODE_COLUMNS, NODE_SCHEMA, grow_trees
from oddbeat.operators.quantiles import Distribution
from oddbeat.readings import FEATURES
from oddbeat.settings import MAX_FOREST_NODES
from oddbeat.sources import small
from oddbeat.sources.workspace import materialize

SCORE_RANGE = (0.0, 1.0)
# Number of trees that one task trains together from a shared sample of rows.
_TREES_PER_GROUP = 25


class ForestModel(Detector):
    """A fitted isolation forest. Its node table, ``nodes``, is broadcast lazily when scoring."""

    def __init__(
        self,
        nodes: DataFrame,
        signature: Sequence[SignatureField],
        threshold: float | None = None,
    ):
        super().__init__(signature, threshold)
        self.nodes = nodes.select(*NODE_COLUMNS)
        self._score_function: ScoreFunction | None = None

    def size(self) -> tuple[int, int]:
        """Return the number of trees and the number of training rows per tree."""
        roots_df = self.nodes.filter("node_no = 1")
        return tuple(roots_df.selectExpr("count(*)", "max(node_size)").first())

    def with_credits(self, df: DataFrame) -> DataFrame:
        """Add ``credits``, each feature's contribution to isolation in bits. Inputs must be finite."""
        broadcast = _broadcast_nodes(self.nodes)

        @arrow_udf("array<double>")
        def compute_attributions(*columns: pa.Array) -> pa.Array:
            if "credit" not in broadcast.value:
                broadcast.value["credit"] = IsolationAttributor(
                    broadcast.value["nodes"]
                )
            bits = broadcast.value["credit"](np.column_stack(columns))
            return pa.ListArray.from_arrays(
                range(0, bits.size + 1, len(columns)), bits.ravel()
            )

        return df.withColumn(
            "credits",
            compute_attributions.asNondeterministic()(*cast_to_doubles(self.inputs)),
        )

    def _with_score(self, df: DataFrame, score: str, fenced: bool) -> DataFrame:
        if self._score_function is None:
            self._score_function = _broadcast_scorer(self.nodes, len(self.signature))
        return df.withColumn(
            score, batch_score(self._score_function, self.inputs, fenced)
        )


def _broadcast_nodes(nodes: DataFrame) -> Broadcast:
    spark = nodes.sparkSession
    table = small.collect_bounded(
        nodes, MAX_FOREST_NODES.of(spark), "nodes in one forest"
    )
    if table["node_size"].to_numpy().max(initial=0) < 2:
        raise TooFewRowsError(
            "a forest cannot score unless it was grown on at least two rows"
        )
    return spark.sparkContext.broadcast({"nodes": table.combine_chunks()})


def _broadcast_scorer(nodes: DataFrame, num_features: int) -> ScoreFunction:
    broadcast = _broadcast_nodes(nodes)

    def score_rows(rows: np.ndarray) -> np.ndarray:
        # Python workers reuse broadcast values across tasks, so cache the scorer's index there.
        if "scorer" not in broadcast.value:
            broadcast.value["scorer"] = ForestScorer(
                broadcast.value["nodes"], num_features
            )
        return broadcast.value["scorer"](rows)

    return score_rows


def score_cutoffs(
    scored: DataFrame, contaminations: Sequence[float], score: str = "score"
) -> list[float | None]:
    """Return the exact ``1 - contamination`` score quantile for each contamination rate."""
    probabilities = [1 - to_exact_decimal(rate) for rate in contaminations]
    return Distribution(scored, score, SCORE_RANGE).quantiles(probabilities)


class ForestParams(KeywordParams):
    """Isolation forest params, passed to the constructor by keyword."""

    features = declare_param("features", "input columns", TypeConverters.toListString)
    id_col = declare_param(
        "id_col", "unique id that sampling goes by", TypeConverters.toString
    )
    trees = declare_param("trees", "number of trees", positive_count)
    tree_rows = declare_param("tree_rows", "rows that each tree draws", positive_count)
    contamination = declare_param(
        "contamination", "share of the training rows to flag", share
    )
    seed = declare_param("seed", "seed of all random draws", TypeConverters.toInt)

    def __init__(self, **settings):
        defaults = {
            "features": FEATURES,
            "id_col": "reading_id",
            "trees": 1000,
            "tree_rows": 256,
            "contamination": 0.005,
            "seed": 42,
        }
        super().__init__(defaults, settings)

    def _candidates(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select valid rows as a feature array (``point``) and a sampling hash (``draw``)."""
        feature_cols, id_col, seed = map(
            self.getOrDefault, ("features", "id_col", "seed")
        )
        point_expr = f"array({', '.join(f'double({identifier(name)})' for name in feature_cols)})"
        return df.filter(all_finite(*feature_cols)).selectExpr(
            *map(identifier, passthrough_cols),
            f"{seeded_hash('forest', seed, id_col)} AS draw",
            f"{point_expr} AS point",
        )


def pool_to_matrix(sample: pa.Table) -> np.ndarray:
    """Convert sampled rows to a feature matrix, sorted by hash to be independent of input order."""
    points = sample.sort_by("draw")["point"].combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), -1)


class IsolationForest(ForestParams, Estimator):
    """Fits a :class:`ForestModel` without labels. Rows with a non-finite feature are excluded.

    Training is deterministic for the same data and seed, regardless of row order or partitioning.
    """

    def grow(self, df: DataFrame, first_tree: int = 0) -> ForestModel:
        """Train the trees from index ``first_tree`` onward, without calibrating a threshold.

        Trees are trained in groups (``grove``). Each group receives a random sample slightly larger
        than its trees need, so shuffle size depends on the forest and not on the input. Each row
        gets one candidate assignment (``ticket``) per ``stride`` groups. For a large table, most
        assignments fall outside the range of group IDs and are filtered out before the shuffle.
        """
        num_trees, rows_per_tree, seed = map(
            self.getOrDefault, ("trees", "tree_rows", "seed")
        )
        signature = infer_signature(df, self.getOrDefault("features"))
        candidates_df = self._candidates(df)
        num_groups = math.ceil((num_trees - first_tree) / _TREES_PER_GROUP)
        sample_size = oversampled_size(str(_TREES_PER_GROUP * rows_per_tree))
        stride = f"greatest(1L, floor({candidates_df.count()} / {sample_size}))"
        sampled_df = (
            candidates_df.selectExpr(
                "*", f"explode(sequence(0L, {num_groups - 1}L, {stride})) AS ticket"
            )
            .withColumn(
                "grove", expr(f"ticket + pmod(xxhash64(draw, ticket), {stride})")
            )
            .filter(f"grove < {num_groups}")
            .repartition(
                min(num_groups, df.sparkSession.sparkContext.defaultParallelism),
                "grove",
            )
        )

        def grow_tree_group(sample: pa.Table) -> pa.Table:
            start_id = first_tree + sample["grove"][0].as_py() * _TREES_PER_GROUP
            tree_ids = range(start_id, min(start_id + _TREES_PER_GROUP, num_trees))
            rng = np.random.default_rng([seed, start_id])
            return grow_trees(pool_to_matrix(sample), tree_ids, rows_per_tree, rng)

        nodes_df = sampled_df.groupBy("grove").applyInArrow(
            grow_tree_group, NODE_SCHEMA
        )
        return ForestModel(materialize(nodes_df), signature)

    def fit_and_score(
        self, df: DataFrame, train_on: str = "true"
    ) -> tuple[ForestModel, DataFrame]:
        """Fit on the rows matching the ``train_on`` predicate, then score all rows.

        Threshold calibration already needs the training scores, so this scores once, whereas
        ``fit`` followed by ``transform`` scores twice. ``df`` is scanned three times.
        """
        forest = self.grow(df.filter(train_on))
        scored_df = materialize(forest.with_score(df))
        forest = self._calibrated(forest, scored_df.filter(train_on))
        return forest, forest.with_prediction(scored_df)

    def extend(
        self, base_forest: ForestModel, df: DataFrame
    ) -> tuple[ForestModel, DataFrame]:
        """Warm-start from ``base_forest``, adding trees trained on ``df`` up to a total of ``trees``.

        New trees use the same features and sample size as the existing ones. Returns the extended
        forest and the rows it can score, with ``old_score`` from the existing trees, ``added_score``
        from the new trees, and ``score`` and ``prediction`` from the whole forest.
        """
        (num_existing, rows_per_tree), num_trees = (
            base_forest.size(),
            self.getOrDefault("trees"),
        )
        if num_existing >= num_trees:
            raise SettingError(
                f"cannot grow a forest of {num_existing} trees to {num_trees}"
            )
        estimator = self.copy(
            {self.features: base_forest.inputs, self.tree_rows: rows_per_tree}
        )
        added_forest = estimator.grow(df, first_tree=num_existing)
        if added_forest.size() != (num_trees - num_existing, rows_per_tree):
            raise TooFewRowsError(
                f"new trees need at least {rows_per_tree} usable rows"
            )
        valid_df = df.filter(all_finite(*base_forest.inputs))
        partial_scores_df = added_forest.with_score(
            base_forest.with_score(valid_df, "old_score"), "added_score"
        )
        combined_score = F.pow("old_score", num_existing / num_trees) * F.pow(
            "added_score", 1 - num_existing / num_trees
        )
        scored_df = materialize(partial_scores_df.withColumn("score", combined_score))
        forest = ForestModel(
            base_forest.nodes.unionByName(added_forest.nodes), base_forest.signature
        )
        forest = self._calibrated(forest, scored_df)
        return forest, forest.with_prediction(scored_df)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        forest = self.grow(dataset)
        return self._calibrated(
            forest, materialize(forest.with_score(dataset).select("score"))
        )

    def _calibrated(self, forest: ForestModel, scored: DataFrame) -> ForestModel:
        [threshold] = score_cutoffs(scored, [self.getOrDefault("contamination")])
        return forest.with_threshold(threshold)
