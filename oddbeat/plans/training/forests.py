"""Jobs that fit and save isolation forests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oddbeat.errors import TooFewRowsError, VerificationError
from oddbeat.functions.sql_text import number
from oddbeat.models.device_forests import PerDeviceForest
from oddbeat.models.forest import IsolationForest
from oddbeat.models.registry import (
    PRODUCTION,
    STAGING,
    FolderRegistry,
    Run,
    StageRef,
    TableRegistry,
)
from oddbeat.operators.evaluation import (
    OUTLIER_METRICS,
    CandidatePredictor,
    classification_report,
    compare_predictions,
    compute_detection_metrics,
    with_outcome,
)
from oddbeat.operators.features import HAS_COMPLETE_FEATURES, with_features
from oddbeat.operators.sampling import IS_TEST, IS_TRAIN, with_train_test_split
from oddbeat.plans.ingest.labelled import (
    export_table,
    write_labelled_files,
    load_uploaded_files,
)
from oddbeat.plans.inputs import (
    READING_FOREST,
    STAGING_FOREST,
    load_labelled_features,
    restore_landed_files,
)
from oddbeat.readings import FEATURES, IS_LABELLED, SIGNALS
from oddbeat.sources import small
from oddbeat.sources.commits import publish_table
from oddbeat.sources.workspace import materialize, resolve_work_dir

_IS_USABLE = f"({HAS_COMPLETE_FEATURES} AND {IS_LABELLED})"
_NULL_SCORE_COLUMNS = ("double(NULL) AS score", "double(NULL) AS prediction")


@dataclass(frozen=True)
class TrainedForest:
    """A saved run, its scored training and test rows, and its evaluation metrics per subset."""

    run: Run
    scored: DataFrame
    quality: Mapping[str, Mapping[str, float]]


def with_holdout(readings: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return the complete, labelled readings with a random 25% held out as the 'test' subset."""
    usable = readings.filter(_IS_USABLE)
    return with_train_test_split(
        materialize(usable.select("reading_id", *FEATURES, "anomaly", *extra_columns))
    )


def train_and_save(
    readings: DataFrame,
    registry: FolderRegistry,
    extra_columns: Sequence[str] = (),
    **settings,
) -> TrainedForest:
    """Fit a forest on the training subset and save it with its training and test metrics.

    The scored rows include the reading ID, the features, the label and ``extra_columns``.
    """
    estimator = IsolationForest(**settings)
    forest, scored = estimator.fit_and_score(
        with_holdout(readings, extra_columns), train_on=IS_TRAIN
    )
    metrics = {
        row.subset: row.asDict()
        for row in compute_detection_metrics(scored, ["subset"]).collect()
    }
    reports = {
        "classification_report": classification_report(scored, ["subset"]),
        "training_predictions": with_outcome(scored.filter(IS_TRAIN)),
    }
    run = registry.save_run(forest, estimator.settings(), metrics, reports)
    return TrainedForest(run, scored, metrics)


def train_and_register_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    labelled_dir: str | None = None,
    model_name: str = READING_FOREST,
    **settings,
) -> DataFrame:
    """Train a forest on the labelled files, register it in Staging, and evaluate it.

    Reads from ``labelled_dir``, defaulting to the archived files. Returns four evaluations: the
    training set, the test set, and the test set again with the model reloaded by run ID and by
    stage. ``settings`` are passed to :class:`IsolationForest`.
    """
    work_dir = resolve_work_dir(spark, work_dir, "training")
    registry = FolderRegistry(spark, f"{work_dir}/registry")
    if labelled_dir:
        labelled = load_uploaded_files(spark, labelled_dir)
    else:
        labelled = export_table(
            spark, data_dir, "labelled_readings", f"{work_dir}/exported"
        )
    trained = train_and_save(with_features(labelled.readings), registry, **settings)
    registry.move(registry.register(model_name, trained.run), STAGING)

    run_model = registry.load_run(trained.run.run_id)
    stage_model = FolderRegistry(spark, registry.folder).load(
        model_name, STAGING.lower()
    )
    rescored = run_model.predict(trained.scored.filter(IS_TEST), "run_score", "by_run")
    rescored = stage_model.predict(rescored, "stage_score", "by_stage")
    original_predictors = [
        CandidatePredictor(
            {"evaluation": "train"}, f"if({IS_TRAIN}, prediction, NULL)"
        ),
        CandidatePredictor({"evaluation": "test"}, f"if({IS_TEST}, prediction, NULL)"),
    ]
    reloaded_predictors = [
        CandidatePredictor({"evaluation": f"test_{column}"}, column)
        for column in ("by_run", "by_stage")
    ]
    return (
        compare_predictions(trained.scored, original_predictors)
        .unionByName(compare_predictions(rescored, reloaded_predictors))
        .select("evaluation", "records", "tp", "fp", "fn", "tn", *OUTLIER_METRICS)
    )


def label_and_train_from_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    raw_dir: str | None = None,
    measures: Sequence[str] = SIGNALS,
    labelled_dir: str | None = None,
    model_name: str = READING_FOREST,
    **settings,
) -> DataFrame:
    """Inject synthetic outliers into JSON readings, then train, evaluate and register a forest.

    Reads from ``raw_dir``, defaulting to the archived landing files. ``measures`` lists the JSON
    keys of the three signals. If ``labelled_dir`` is given, its existing labels are used and no
    outliers are injected. Malformed lines are skipped. Returns every reading with its subset and
    prediction. With fewer than two training rows, no forest is fitted and all rows stay unscored.
    """
    work_dir = resolve_work_dir(spark, work_dir, "training")
    input_dir = (
        labelled_dir or raw_dir or restore_landed_files(spark, data_dir, work_dir)
    )
    uploaded = load_uploaded_files(spark, input_dir, measures)
    labelled = (
        uploaded.readings
        if labelled_dir
        else write_labelled_files(f"{work_dir}/labelled", uploaded)
    )

    readings = with_features(labelled)
    registry = FolderRegistry(spark, f"{work_dir}/registry")
    try:
        trained = train_and_save(readings, registry, ["source_file"], **settings)
    except TooFewRowsError:
        used, threshold = with_holdout(readings, ["source_file"]), None
    else:
        registry.register(model_name, trained.run)
        used, threshold = trained.scored, trained.run.threshold
    unused = readings.filter(f"NOT {_IS_USABLE}").selectExpr(
        "*", "'unused' AS subset", *_NULL_SCORE_COLUMNS
    )
    return used.unionByName(unused, allowMissingColumns=True).selectExpr(
        "source_file",
        "signal_1",
        "signal_2",
        "int(signal_3) AS signal_3",
        "epoch",
        "anomaly",
        "subset",
        "score",
        f"{number(threshold)} AS threshold",
        "prediction",
    )


def retrain_and_promote_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model_name: str = READING_FOREST,
    **settings,
) -> DataFrame:
    """Retrain the forest and promote it only if it outperforms Production on the test set.

    The candidate stays in Staging unless its outlier F1 is strictly higher.
    """
    work_dir = resolve_work_dir(spark, work_dir, "retraining")
    registry = TableRegistry(spark, data_dir).copy_to(f"{work_dir}/registry")
    current = registry.find(model_name, PRODUCTION)
    trained = train_and_save(
        load_labelled_features(spark, data_dir), registry, **settings
    )
    candidate = registry.move(registry.register(model_name, trained.run), STAGING)

    rescored = registry.model_of(current.run).transform(trained.scored.filter(IS_TEST))
    current_metrics = compute_detection_metrics(rescored).first().asDict()
    candidate_metrics = trained.quality["test"]
    champion = (
        registry.promote(candidate)
        if candidate_metrics["outlier_f1"] > current_metrics["outlier_f1"]
        else current
    )
    if registry.load(model_name) is not registry.model_of(champion.run):
        raise VerificationError(
            f"version {champion.number} won, but Production gives another"
        )

    stages = {
        version.number: version.stage
        for version in registry.versions()
        if version.name == model_name
    }
    metric_names = ("records", "tp", "fp", "fn", "outlier_f1")
    rows = [
        (
            name,
            version.number,
            *map(metrics.get, metric_names),
            stages[version.number].capitalize(),
        )
        for name, version, metrics in (
            ("current", current, current_metrics),
            ("candidate", candidate, candidate_metrics),
        )
    ]
    return small.create_dataframe(
        spark,
        rows,
        "contender STRING, model_version INT, test_records BIGINT, tp BIGINT, fp BIGINT, "
        "fn BIGINT, outlier_f1 DOUBLE, stage_after STRING",
    )


def fit_forest_nodes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None, **settings
) -> DataFrame:
    """Fit a forest on all complete readings, save it, and return the reloaded node table.

    No readings are scored, so the saved forest has no threshold yet.
    """
    registry = FolderRegistry(
        spark, f"{resolve_work_dir(spark, work_dir, 'training')}/registry"
    )
    estimator = IsolationForest(**settings)
    forest = estimator.grow(load_labelled_features(spark, data_dir))
    run = registry.save_run(forest, estimator.settings())
    return registry.load_run(run.run_id).nodes


def fit_forest_scores(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Fit an unsupervised forest on all readings and return their scores and predictions.

    With fewer than two complete readings, no forest is fitted and all rows stay unscored.
    """
    readings = load_labelled_features(spark, data_dir).select("reading_id", *FEATURES)
    try:
        forest, scored = IsolationForest(**settings).fit_and_score(readings)
    except TooFewRowsError:
        null_columns = (
            f"double(NULL) AS {name}" for name in ("score", "threshold", "prediction")
        )
        return readings.selectExpr("reading_id", *null_columns)
    threshold_expr = f"{number(forest.threshold)} AS threshold"
    return scored.selectExpr("reading_id", "score", threshold_expr, "prediction")


def grow_stored_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = STAGING_FOREST,
    **settings,
) -> DataFrame:
    """Extend a saved forest with trees fitted on newer readings and register it as a new version.

    Returns each reading's score from the original trees, the added trees and the combined forest.
    """
    work_dir = resolve_work_dir(spark, work_dir, "growing")
    registry = TableRegistry(spark, data_dir).copy_to(f"{work_dir}/registry")
    base_version = registry.find(*model)
    estimator = IsolationForest(**settings)
    readings = load_labelled_features(spark, data_dir).select("reading_id", *FEATURES)
    extended_forest, scored = estimator.extend(
        registry.model_of(base_version.run), readings
    )
    params = {
        name: estimator.getOrDefault(name)
        for name in ("trees", "contamination", "seed")
    }
    run = registry.save_run(
        extended_forest, params | {"grown_from": base_version.run.run_id}
    )
    registry.register(base_version.name, run)
    return scored.select(
        "reading_id", "old_score", "added_score", "score", "prediction"
    )


def fit_forest_per_device(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None, **settings
) -> DataFrame:
    """Fit and save one forest per device, and score each reading with its own device's forest."""
    readings = load_labelled_features(spark, data_dir).select(
        "reading_id", "device_id", *FEATURES
    )
    forests, scored = PerDeviceForest(**settings).fit_and_score(materialize(readings))
    publish_table(
        forests.table, f"{resolve_work_dir(spark, work_dir, 'training')}/device_forests"
    )
    return scored.select("reading_id", "device_id", "score", "threshold", "prediction")
