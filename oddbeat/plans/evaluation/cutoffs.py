"""Jobs for calibrating a forest's score threshold and detecting score drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import number, inline_rows
from oddbeat.models.detector import prediction_from_score
from oddbeat.models.forest import SCORE_RANGE, score_cutoffs
from oddbeat.models.registry import StageRef
from oddbeat.operators.evaluation import (
    OUTLIER_METRICS,
    CandidatePredictor,
    compare_predictions,
)
from oddbeat.operators.frames import aggregate
from oddbeat.operators.scoring import score_lines
from oddbeat.operators.statistics import histogram
from oddbeat.plans.inputs import (
    PRODUCTION_FOREST,
    load_labelled_features,
    read_landed_lines,
    load_model,
    score_labelled_readings,
)
from oddbeat.readings import IS_LABELLED
from oddbeat.sources.workspace import materialize

# Scores within this tolerance of a cutoff count as ties and are not flagged.
_TIE_TOLERANCE = number(1e-12)


def contamination_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_FOREST,
    contamination: float = 0.005,
) -> DataFrame:
    """Compare the exact contamination cutoff for landed readings with the stored threshold."""
    forest = load_model(spark, data_dir, model)
    scores_df = materialize(
        score_lines(read_landed_lines(spark, data_dir), forest).select("score")
    )
    [cutoff], stored_threshold = map(
        number, score_cutoffs(scores_df, [contamination])
    ), number(forest.threshold)
    return aggregate(
        scores_df,
        [],
        scored_records="count(score)",
        cutoff=cutoff,
        flagged_by_cutoff=f"count_if(score - {cutoff} > {_TIE_TOLERANCE})",
        stored_threshold=stored_threshold,
        flagged_by_stored=f"count_if(score > {stored_threshold})",
    )


def contamination_cutoff_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_FOREST,
    contaminations: Sequence[float] = (0.001, 0.005, 0.01),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate the cutoffs for several contamination rates in one pass, using a quantile sketch."""
    percentiles = ", ".join(number(1.0 - rate) for rate in contaminations)
    quantiles_df = aggregate(
        score_labelled_readings(spark, data_dir, model),
        [],
        scores="count(score)",
        # Double the accuracy to allow for the error introduced by merging sketches.
        found=f"percentile_approx(score, array({percentiles}), {int(2 / rank_error)})",
    )
    return quantiles_df.selectExpr(
        inline_rows(
            {
                "contamination": number(rate),
                "scored_records": "scores",
                "cutoff": f"found[{i}]",
            }
            for i, rate in enumerate(contaminations)
        )
    )


def contamination_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_FOREST,
    contaminations: Sequence[float] = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05),
) -> DataFrame:
    """Evaluate the precision-recall trade-off across contamination rates."""
    labelled_df = load_labelled_features(spark, data_dir).filter(IS_LABELLED)
    scored_df = load_model(spark, data_dir, model).with_score(labelled_df)
    scored_df = materialize(scored_df.select("anomaly", "score"))
    candidates = [
        CandidatePredictor(
            {"contamination": rate, "cutoff": cutoff},
            prediction_from_score(f"score - {number(cutoff)}", _TIE_TOLERANCE),
        )
        for rate, cutoff in zip(
            contaminations, score_cutoffs(scored_df, contaminations)
        )
    ]
    metrics_df = compare_predictions(scored_df, candidates)
    return metrics_df.select(
        "contamination", "cutoff", "tp", "fp", "fn", *OUTLIER_METRICS
    )


def score_drift_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    model: StageRef = PRODUCTION_FOREST,
    bins: int = 50,
) -> DataFrame:
    """Compare the scores of landed readings with the labelled baseline to decide when to retrain."""
    forest = load_model(spark, data_dir, model)

    def bin_scores(prefix: str, scored_df: DataFrame) -> DataFrame:
        counts_df = histogram(scored_df, "score", *SCORE_RANGE, bins)
        return counts_df.selectExpr(
            "bin_no", "lower_edge", f"records AS {prefix}_records"
        )

    baseline_df = bin_scores(
        "baseline", forest.with_score(load_labelled_features(spark, data_dir))
    )
    landed_df = bin_scores(
        "landed", score_lines(read_landed_lines(spark, data_dir), forest)
    )
    # The unpartitioned window is safe because there is only one row per bin.
    share_exprs = [
        f"try_divide({prefix}_records, sum({prefix}_records) OVER ()) AS {prefix}_share"
        for prefix in ("baseline", "landed")
    ]
    return baseline_df.join(landed_df.drop("lower_edge"), "bin_no").selectExpr(
        "*", *share_exprs
    )
