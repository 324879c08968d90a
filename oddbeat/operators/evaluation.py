"""Evaluation of predictions against ground-truth labels. Outliers are the positive class."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from oddbeat.functions.numbers import safe_ratio
from oddbeat.functions.sql_text import literal, over, inline_rows, string
from oddbeat.operators.frames import aggregate, with_expressions
from oddbeat.operators.groups import join_group_columns
from oddbeat.operators.ordering import with_position, with_running_totals
from oddbeat.readings import IS_LABELLED, NORMAL, OUTLIER
from oddbeat.session import overridden_settings
from oddbeat.settings import MAX_GROUP_ROWS
from oddbeat.sources.workspace import materialize

# Maps each confusion matrix cell to its (label, prediction, outcome name).
_CONFUSION_CELLS = {
    "tp": (OUTLIER, OUTLIER, "hit"),
    "fp": (NORMAL, OUTLIER, "false_alarm"),
    "fn": (OUTLIER, NORMAL, "miss"),
    "tn": (NORMAL, NORMAL, "normal"),
}
_METRICS = ("precision", "recall", "f1")
# Scores within a band differ by at most 1.6%. Band width affects performance, not results.
_BANDS_PER_LOG = 64
# Upper bound on abs(ln(x)) for any finite, positive double.
_LOG_BOUND = 750
_DISABLE_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}

OUTLIER_METRICS = tuple(f"outlier_{name}" for name in _METRICS)


class CandidatePredictor(NamedTuple):
    """A predictor to compare: its identifying column values and its SQL prediction expression."""

    labels: Mapping[str, str | float | None]
    prediction: str


def with_outcome(scored_df: DataFrame) -> DataFrame:
    """Add ``outcome``: hit, miss, false_alarm, normal, unscored or unlabelled."""
    when_clauses = " ".join(
        f"WHEN anomaly = {label} AND prediction = {predicted} THEN '{outcome}'"
        for label, predicted, outcome in _CONFUSION_CELLS.values()
    )
    outcome = f"CASE WHEN prediction IS NULL THEN 'unscored' {when_clauses} ELSE 'unlabelled' END"
    return with_expressions(scored_df, {"outcome": outcome})


def compute_detection_metrics(
    scored_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix and the outlier precision, recall and F1 for each group.

    ``records`` counts all rows, and ``skipped`` counts those without a prediction or a known label.
    """
    counts = aggregate(
        scored_df, keys, records="count(*)", **_confusion_count_exprs("prediction")
    )
    return _with_metrics(
        counts.selectExpr("*", "records - tp - fp - fn - tn AS skipped")
    )


def compare_predictions(
    scored_df: DataFrame, candidates: Sequence[CandidatePredictor]
) -> DataFrame:
    """Return one row per candidate, with its labels, confusion matrix and outlier metrics.

    All candidates are evaluated in a single pass. ``records`` is the number of labelled rows for
    which the candidate has a prediction.
    """
    count_exprs = {
        f"{cell}_{i}": expr
        for i, candidate in enumerate(candidates)
        for cell, expr in _confusion_count_exprs(candidate.prediction).items()
    }
    unpivot_expr = inline_rows(
        {name: literal(value) for name, value in candidate.labels.items()}
        | {cell: f"{cell}_{i}" for cell in _CONFUSION_CELLS}
        for i, candidate in enumerate(candidates)
    )
    comparison_df = aggregate(scored_df, [], **count_exprs).selectExpr(unpivot_expr)
    return _with_metrics(comparison_df.selectExpr("*", "tp + fp + fn + tn AS records"))


def classification_report(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group: one per class, accuracy, macro average and weighted average."""
    outlier = _metric_exprs("tp", "fp", "fn")
    normal = _metric_exprs("tn", "fn", "fp")
    outlier_support = "(tp + fn)"
    normal_support = "(tn + fp)"
    total = "(tp + fn + tn + fp)"

    def build_row(
        name: str, support: str, metrics: Mapping[str, str]
    ) -> dict[str, str]:
        scores = {f"{metric}_score": expr for metric, expr in metrics.items()}
        return {"report_row": string(name), **scores, "support": support}

    weighted_avg = {
        m: safe_ratio(
            f"{outlier[m]} * {outlier_support} + {normal[m]} * {normal_support}", total
        )
        for m in _METRICS
    }
    report_rows = [
        build_row(str(OUTLIER), outlier_support, outlier),
        build_row(str(NORMAL), normal_support, normal),
        build_row(
            "accuracy", total, dict.fromkeys(_METRICS, safe_ratio("tp + tn", total))
        ),
        build_row(
            "macro avg",
            total,
            {m: f"({outlier[m]} + {normal[m]}) / 2" for m in _METRICS},
        ),
        build_row("weighted avg", total, weighted_avg),
    ]
    return compute_detection_metrics(scored_df, keys).selectExpr(
        *keys, inline_rows(report_rows)
    )


def roc_auc(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC for each group.

    This is the probability that an outlier scores above a normal row, with ties counting as half.
    Pairs are never materialized. Scores are bucketed into narrow *bands* whose counts resolve all
    cross-band pairs, so only rows in bands containing both classes are shuffled and sorted.
    ``roc_auc`` is null if a class is missing. ``scored_df`` is scanned several times.
    """
    band_keys = [*keys, "_band"]
    banded_df = (
        scored_df.filter(f"{IS_LABELLED} AND score IS NOT NULL")
        .selectExpr(
            *keys,
            "score",
            f"anomaly = {OUTLIER} AS _is_outlier",
            f"{_score_level()} AS _level",
        )
        .selectExpr("*", "floor(_level) AS _band")
    )
    counts = aggregate(
        banded_df, band_keys, group_size="count(*)", outliers="count_if(_is_outlier)"
    )
    counts = materialize(counts).selectExpr("*", "group_size - outliers AS normals")
    has_both_classes = "(outliers > 0 AND normals > 0)"
    partitions_df = (
        counts.filter(f"NOT {has_both_classes}")
        .selectExpr(*band_keys, "0L AS _part", "outliers", "normals", "0D AS wins")
        .unionByName(
            _count_wins_by_partition(
                banded_df, counts.filter(has_both_classes), band_keys
            )
        )
    )
    # The window processes only one row per band, or per partition of a large band.
    normals_below = (
        f"double(sum(normals) {over(keys, ['_band', '_part'])} - normals) AS below"
    )
    auc_expr = (
        "try_divide(sum(wins + outliers * below), sum(outliers) * double(sum(normals)))"
    )
    return aggregate(
        partitions_df.selectExpr("*", normals_below), keys, roc_auc=auc_expr
    )


def _score_level() -> str:
    """Return SQL for a finite, non-decreasing function of ``score`` whose floor is the band."""
    # Spark orders NaN above infinity, so both get the highest level.
    magnitude = f"{_BANDS_PER_LOG} * ({_LOG_BOUND} + least(ln(abs(double(score))), {_LOG_BOUND}))"
    return f"CASE WHEN score > 0 THEN {magnitude} WHEN score < 0 THEN -{magnitude} ELSE 0D END"


def _count_wins_by_partition(
    rows: DataFrame, bands_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split bands into partitions that one task can sort, and count the pairwise wins in each."""
    # Sizing by sqrt(band size) keeps partitions few, yet small enough to hash evenly across tasks.
    target_size = (
        f"least(8 * sqrt(group_size), {MAX_GROUP_ROWS.of(rows.sparkSession) // 4 + 1})"
    )
    sizes_df = bands_df.selectExpr(
        *keys, "group_size", f"ceil(group_size / {target_size}) AS _parts"
    )
    totals_df = with_running_totals(sizes_df, [], keys, {"_end": "_parts"})
    offsets_df = totals_df.selectExpr(*sizes_df.columns, "_end - _parts AS _first")
    assigned_df = join_group_columns(rows, offsets_df, keys).selectExpr(
        "_first + floor((_level - _band) * _parts) AS _part", "score", "_is_outlier"
    )
    partitions_df = offsets_df.selectExpr(
        *keys, "explode(sequence(_first, _first + _parts - 1)) AS _part"
    )
    return partitions_df.join(_count_pairwise_wins(assigned_df, ["_part"]), "_part")


def _count_pairwise_wins(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``outliers``, ``normals`` and ``wins`` (the Mann-Whitney U statistic) for each group.

    Each outlier is ranked twice by score, before and after the normal rows tied with it. The number
    of lower-scoring normal rows is derived from those positions, with ties counting as half.
    """
    exploded_df = rows.selectExpr(
        *keys, "score", "explode(if(_is_outlier, array(-1, 1), array(0))) AS side"
    )
    # Many tied scores compress so well that AQE would coalesce their partitions into one task.
    with overridden_settings(rows.sparkSession, _DISABLE_COALESCE_CONF):
        ranked_df = with_position(exploded_df, keys, ["score", "side"])
    rank_sums_df = aggregate(
        ranked_df,
        keys,
        outliers="count_if(side = 1)",
        normals="count_if(side = 0)",
        positions="sum(if(side != 0, double(pos), 0))",
    )
    wins_expr = "(positions - outliers * (2D * outliers - 1)) / 2 AS wins"
    return rank_sums_df.selectExpr(*keys, "outliers", "normals", wins_expr)


def _confusion_count_exprs(prediction: str) -> dict[str, str]:
    return {
        cell: f"count_if(anomaly = {label} AND {prediction} = {predicted})"
        for cell, (label, predicted, _) in _CONFUSION_CELLS.items()
    }


def _with_metrics(counts: DataFrame) -> DataFrame:
    metrics = _metric_exprs("tp", "fp", "fn")
    return with_expressions(
        counts, {f"outlier_{name}": expr for name, expr in metrics.items()}
    )


def _metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": safe_ratio(tp, f"{tp} + {fp}"),
        "recall": safe_ratio(tp, f"{tp} + {fn}"),
        "f1": safe_ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
