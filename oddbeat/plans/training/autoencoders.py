"""Jobs that train autoencoders on sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from oddbeat.functions.sql_text import number
from oddbeat.models.autoencoder import Autoencoder, AutoencoderFit, AutoencoderModel
from oddbeat.models.network import Network
from oddbeat.models.registry import FolderRegistry, StageRef, TableRegistry
from oddbeat.models.training import TrainingState
from oddbeat.operators.features import with_features
from oddbeat.operators.series import (
    filter_valid_points,
    window_columns,
    build_sliding_windows,
)
from oddbeat.operators.statistics import histogram_from_stats, compute_summary_stats
from oddbeat.plans.inputs import (
    PRODUCTION_AUTOENCODER,
    STAGING_AUTOENCODER,
    load_model,
    series_points,
)
from oddbeat.sources import files, small
from oddbeat.sources.tables import read_table
from oddbeat.sources.workspace import materialize, resolve_work_dir


def train_autoencoder_and_flag(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None, **settings
) -> DataFrame:
    """Train and save an autoencoder on all sensor windows, and flag high reconstruction errors.

    The saved run includes the loss curve and a loss histogram. The output is scored with the
    reloaded model. ``settings`` are passed to :class:`Autoencoder`.
    """
    registry = FolderRegistry(
        spark, f"{resolve_work_dir(spark, work_dir, 'training')}/registry"
    )
    examples = _materialize_windows(spark, data_dir, "series_id", "pos")
    fit = Autoencoder(**settings).train(examples)
    histogram = histogram_from_stats(
        fit.model.with_score(examples, "loss"), "loss", fit.losses
    )
    run = registry.save_run(
        fit.model, fit.training.settings(), fit.metrics(), {"loss_histogram": histogram}
    )
    return _judged(examples, registry.load_run(run.run_id), fit).selectExpr(
        "series_id",
        "pos",
        "x0 AS value",
        "reconstruction",
        "loss",
        "start_loss",
        "threshold",
        "is_anomaly",
    )


def device_signal_autoencoder(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    signal: str = "signal_1",
    **settings,
) -> DataFrame:
    """Train an autoencoder on sliding windows of device readings and flag anomalous windows.

    The signal is standardised, so the output layer is linear to allow negative values.
    """
    registry = FolderRegistry(
        spark, f"{resolve_work_dir(spark, work_dir, 'training')}/registry"
    )
    readings = with_features(read_table(spark, data_dir, "labelled_readings"))
    renames = {"device_id": "series_id", "timestamp": "measured_at", signal: "value"}
    points = filter_valid_points(
        readings.select("reading_id", *renames).withColumnsRenamed(renames)
    )
    windows = build_sliding_windows(
        points, order=("measured_at", "reading_id"), include_last=True
    )
    examples = materialize(
        windows.select("series_id", "pos", "reading_id", *window_columns())
    )
    scaling = compute_summary_stats(points, "value").scaling()
    fit = Autoencoder(linear_output=True, scaling=scaling, **settings).train(examples)
    registry.save_run(fit.model, fit.training.settings(), fit.metrics())
    return _judged(examples, fit.model, fit).selectExpr(
        "series_id AS device_id",
        "pos",
        "reading_id",
        "reconstruction",
        "loss",
        "start_loss",
        "is_anomaly",
    )


def autoencoder_loss_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = STAGING_AUTOENCODER,
    epochs: int = 100,
) -> DataFrame:
    """Warm-start training from a saved autoencoder and record the loss every ten epochs."""
    registry = FolderRegistry(
        spark, f"{resolve_work_dir(spark, work_dir, 'training')}/registry"
    )
    base_model = load_model(spark, data_dir, model)
    examples = _materialize_windows(spark, data_dir)
    with base_model.examples(examples) as blocks:
        state = TrainingState(base_model.network).run(blocks, epochs)
    fit = base_model.after(state, examples)
    registry.save_run(fit.model, state.settings(), fit.metrics())
    return small.create_dataframe(
        spark, state.loss_curve(), "step INT, epoch_no INT, loss DOUBLE"
    )


def finetune_autoencoder_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    model: StageRef = PRODUCTION_AUTOENCODER,
    epochs: int = 100,
    save_every: int = 50,
) -> DataFrame:
    """Fine-tune a saved autoencoder, register a new version, and return the old and new weights.

    Training is checkpointed every ``save_every`` epochs and continues from the checkpoint alone.
    After a failure, rerunning the job with the same ``work_dir`` resumes from the last checkpoint.
    """
    work_dir = resolve_work_dir(spark, work_dir, "finetuning")
    registry = TableRegistry(spark, data_dir).copy_to(f"{work_dir}/registry")
    base_version = registry.find(*model)
    base_model = registry.model_of(base_version.run)
    examples = _materialize_windows(spark, data_dir)
    next_version = registry.find(base_version.name).number + 1
    checkpoint_dir = (
        f"{work_dir}/training_state/{base_version.run.run_id}-to-version-{next_version}"
    )
    with base_model.examples(examples) as blocks:
        for end_epoch in [*range(save_every, epochs, save_every), epochs]:
            if not files.exists(spark, f"{checkpoint_dir}/{end_epoch:08}.json"):
                state = _load_training_checkpoint(
                    spark, checkpoint_dir, base_model.network
                ).run(blocks, end_epoch)
                files.write_text(
                    spark, checkpoint_dir, f"{end_epoch:08}.json", state.to_json()
                )
    fit = base_model.after(
        _load_training_checkpoint(spark, checkpoint_dir, base_model.network), examples
    )
    run = registry.save_run(fit.model, fit.training.settings(), fit.metrics())
    registry.register(base_version.name, run)

    weight_changes = zip(
        base_model.network.places(),
        base_model.network.parameters,
        fit.model.network.parameters,
    )
    return small.create_dataframe(
        spark,
        [(*indices, before, after) for indices, before, after in weight_changes],
        "layer_no INT, output_no INT, input_no INT, start_weight DOUBLE, weight DOUBLE",
    )


def _materialize_windows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize all sensor windows to avoid recomputing the shuffle if an executor is lost."""
    return materialize(
        build_sliding_windows(series_points(spark, data_dir)).select(
            *extra_columns, *window_columns()
        )
    )


def _load_training_checkpoint(
    spark: SparkSession, checkpoint_dir: str, initial_network: Network
) -> TrainingState:
    file_names = files.list_visible_names(spark, checkpoint_dir)
    if not file_names:
        return TrainingState(initial_network)
    return TrainingState.from_json(
        files.read_text(spark, f"{checkpoint_dir}/{file_names[-1]}")
    )


def _judged(
    examples: DataFrame, model: AutoencoderModel, fit: AutoencoderFit
) -> DataFrame:
    return model.flag(model.reconstruct(examples)).selectExpr(
        "*",
        f"{number(fit.start_loss)} AS start_loss",
        f"{number(model.threshold)} AS threshold",
    )
