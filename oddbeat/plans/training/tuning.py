"""Jobs that compare forest hyperparameters and feature sets on the same held-out readings."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import number, inline_rows, string
from oddbeat.models.detector import prediction_from_score
from oddbeat.models.forest import IsolationForest, score_cutoffs
from oddbeat.operators.evaluation import (
    CandidatePredictor,
    compare_predictions,
    roc_auc,
)
from oddbeat.operators.features import STEP_RATIOS, with_step_ratios
from oddbeat.operators.frames import aggregate
from oddbeat.operators.sampling import IS_TEST, IS_TRAIN
from oddbeat.plans.inputs import load_labelled_features
from oddbeat.plans.training.forests import with_holdout
from oddbeat.readings import FEATURES, OUTLIER, SIGNALS
from oddbeat.session import run_concurrently
from oddbeat.sources.workspace import materialize

FEATURE_SETS = {"all": FEATURES, "signals": SIGNALS, "ratios": tuple(STEP_RATIOS)}


def forest_parameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: Sequence[int] = (100, 1000),
    tree_rows: Sequence[int] = (64, 256),
    contaminations: Sequence[float] = (0.005, 0.01, 0.02),
) -> DataFrame:
    """Run a hyperparameter grid search and mark the best combination by test set outlier F1.

    All forests are scored in one pass. Contamination only affects the threshold, so varying it
    requires no refitting.
    """
    readings = with_holdout(load_labelled_features(spark, data_dir))
    forest_params = {
        f"score_{num_trees}_{sample_size}": {
            "trees": num_trees,
            "tree_rows": sample_size,
        }
        for num_trees, sample_size in product(trees, tree_rows)
    }
    scored = materialize(
        _with_scores(readings, readings, forest_params).select(
            "subset", "anomaly", *forest_params
        )
    )
    train_scores = scored.filter(IS_TRAIN)
    thresholds_per_forest = run_concurrently(
        spark,
        *(
            partial(score_cutoffs, train_scores, contaminations, score_col)
            for score_col in forest_params
        ),
    )
    candidates = [
        CandidatePredictor(
            forest_params[score_col]
            | {"contamination": contamination, "threshold": threshold},
            prediction_from_score(score_col, number(threshold)),
        )
        for score_col, thresholds in zip(forest_params, thresholds_per_forest)
        for contamination, threshold in zip(contaminations, thresholds)
    ]
    # An unpartitioned window is safe here: there is only one row per combination.
    rank_expr = (
        "row_number() OVER (ORDER BY outlier_f1 DESC, trees, tree_rows, contamination)"
    )
    return compare_predictions(scored.filter(IS_TEST), candidates).selectExpr(
        *candidates[0].labels,
        "records AS test_records",
        "tp",
        "fp",
        "fn",
        "tn",
        "outlier_f1",
        f"{rank_expr} = 1 AS is_best",
    )


def forest_feature_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    **settings,
) -> DataFrame:
    """Compare feature sets by ROC AUC to see if dropping time or using per-step ratios helps."""
    readings_with_steps = load_labelled_features(spark, data_dir).filter(
        "signal_3 != 0"
    )
    readings = with_step_ratios(with_holdout(readings_with_steps))
    forest_params = {
        f"score_{index}": {"features": features, **settings}
        for index, features in enumerate(feature_sets.values())
    }
    scored = _with_scores(readings.filter(IS_TEST), readings, forest_params)
    test_scores = materialize(scored.select("anomaly", *forest_params))
    unpivot_expr = inline_rows(
        {"feature_set": string(name), "score": score_col}
        for name, score_col in zip(feature_sets, forest_params)
    )
    counts = aggregate(
        readings,
        [],
        train_records=f"count_if({IS_TRAIN})",
        test_records=f"count_if({IS_TEST})",
        test_outliers=f"count_if({IS_TEST} AND anomaly = {OUTLIER})",
    ).first()
    return roc_auc(
        test_scores.selectExpr("anomaly", unpivot_expr), ["feature_set"]
    ).selectExpr(
        "feature_set",
        *(f"{count}L AS {name}" for name, count in counts.asDict().items()),
        "roc_auc",
    )


def _with_scores(
    df: DataFrame, split_df: DataFrame, forest_params: Mapping[str, Mapping]
) -> DataFrame:
    """Fit one forest per ``forest_params`` entry and add its score column to ``df``."""
    train_df = split_df.filter(IS_TRAIN)
    fit_tasks = (
        partial(IsolationForest(**settings).grow, train_df)
        for settings in forest_params.values()
    )
    for score_col, forest in zip(
        forest_params, run_concurrently(df.sparkSession, *fit_tasks)
    ):
        df = forest.with_score(df, score_col)
    return df
