"""Jobs that compare registered model versions to decide which one to promote."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.numbers import all_finite
from oddbeat.functions.sql_text import literal, number, inline_rows
from oddbeat.models.detector import prediction_from_score
from oddbeat.models.registry import PRODUCTION, STAGING, TableRegistry, Version
from oddbeat.operators.evaluation import (
    CandidatePredictor,
    compare_predictions,
    roc_auc,
)
from oddbeat.operators.features import HAS_COMPLETE_FEATURES
from oddbeat.operators.frames import aggregate
from oddbeat.operators.groups import count_by_group
from oddbeat.operators.scoring import parse_readings
from oddbeat.plans.inputs import (
    READING_FOREST,
    load_labelled_features,
    read_landed_lines,
)
from oddbeat.readings import FEATURES, IS_LABELLED
from oddbeat.sources import small
from oddbeat.sources.workspace import materialize

_VERSION_KEYS = ["model_name", "model_version"]
_LEADERBOARD_SCHEMA = (
    "model_name STRING, model_version INT, run_id STRING, records BIGINT, tp BIGINT, fp BIGINT, "
    "fn BIGINT, outlier_f1 DOUBLE, roc_auc DOUBLE, f1_rank INT"
)


def model_version_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every version that can score readings on the same labelled rows, in one pass."""
    registry = TableRegistry(spark, data_dir)
    versions = [
        version for version in registry.versions() if version.run.needs_only(FEATURES)
    ]
    if not versions:
        return small.create_dataframe(spark, [], _LEADERBOARD_SCHEMA)
    versions_by_col = {f"score_{i}": version for i, version in enumerate(versions)}
    scored_df = load_labelled_features(spark, data_dir).filter(
        f"{HAS_COMPLETE_FEATURES} AND {IS_LABELLED}"
    )
    # Keep forests consecutive so they are scored together by one Python worker per task.
    for score_col, version in sorted(
        versions_by_col.items(), key=lambda item: item[1].run.flavor == "forest"
    ):
        scored_df = registry.model_of(version.run).with_score(
            scored_df, score_col, fenced=False
        )
    scored_df = materialize(scored_df.select("anomaly", *versions_by_col))

    candidates = [
        CandidatePredictor(
            _get_version_labels(version) | {"run_id": version.run.run_id, "entry": i},
            prediction_from_score(score_col, number(version.run.threshold)),
        )
        for i, (score_col, version) in enumerate(versions_by_col.items())
    ]
    unpivot_expr = inline_rows(
        {"entry": literal(i), "score": score_col}
        for i, score_col in enumerate(versions_by_col)
    )
    auc_df = roc_auc(scored_df.selectExpr("anomaly", unpivot_expr), ["entry"])
    # The unpartitioned window is safe because there is only one row per version.
    return (
        compare_predictions(scored_df, candidates)
        .join(auc_df, "entry", "left")
        .select(
            *_VERSION_KEYS,
            "run_id",
            "records",
            "tp",
            "fp",
            "fn",
            "outlier_f1",
            "roc_auc",
        )
        .selectExpr("*", "rank() OVER (ORDER BY outlier_f1 DESC) AS f1_rank")
    )


def staging_vs_production(
    spark: SparkSession, data_dir: str, *, model_name: str = READING_FOREST
) -> DataFrame:
    """Shadow-test Staging against Production to show which predictions a promotion would change."""
    registry = TableRegistry(spark, data_dir)
    readings_df = parse_readings(read_landed_lines(spark, data_dir))
    for stage in (PRODUCTION.lower(), STAGING.lower()):
        model = registry.load(model_name, stage)
        readings_df = model.predict(
            readings_df, f"{stage}_score", f"{stage}_prediction"
        )
    return aggregate(
        readings_df,
        ["production_prediction", "staging_prediction"],
        records="count(*)",
        devices="count(DISTINCT device_id)",
        mean_production_score="avg(production_score)",
        mean_staging_score="avg(staging_score)",
    )


def model_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the readings against each model version's input signature before scoring."""
    finite_flags_df = load_labelled_features(spark, data_dir).selectExpr(
        *(f"{all_finite(name)} AS {name}" for name in FEATURES)
    )
    # Safe to collect: four boolean flags give at most 16 combinations.
    flag_counts = count_by_group(finite_flags_df, FEATURES).collect()

    def count_finite_rows(*names: str) -> int:
        if not set(names) <= set(FEATURES):
            return 0
        return sum(
            row.group_size for row in flag_counts if all(row[name] for name in names)
        )

    report_rows = [
        (
            *_get_version_labels(version).values(),
            input_no,
            *input_spec,
            input_spec.name in FEATURES,
            count_finite_rows() - count_finite_rows(input_spec.name),
            count_finite_rows(*(spec.name for spec in version.run.signature)),
        )
        for version in TableRegistry(spark, data_dir).versions()
        for input_no, input_spec in enumerate(version.run.signature)
    ]
    return small.create_dataframe(
        spark,
        report_rows,
        "model_name STRING, model_version INT, input_no INT, input_name STRING, dtype STRING, "
        "available BOOLEAN, unusable_rows BIGINT, scorable_rows BIGINT",
    )


def _get_version_labels(version: Version) -> dict[str, str | int]:
    return dict(zip(_VERSION_KEYS, (version.name, version.number)))
