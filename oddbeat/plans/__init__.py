"""Job entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

All other parameters are optional keyword arguments. Jobs that persist data take ``work_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Use a separate ``work_dir`` for each
streaming job, and reuse it to resume that job.
"""

from oddbeat.plans.end_to_end import raw_files_to_hourly_report
from oddbeat.plans.evaluation.cutoffs import (
    contamination_cutoff,
    contamination_cutoff_approx,
    contamination_sweep,
    score_drift_histogram,
)
from oddbeat.plans.evaluation.quality import (
    detection_quality_by_device,
    detection_quality_report,
    prediction_review,
)
from oddbeat.plans.evaluation.versions import (
    model_signature_check,
    model_version_leaderboard,
    staging_vs_production,
)
from oddbeat.plans.ingest.labelled import (
    build_feature_table,
    prepare_labelled_files,
    split_train_test,
    validate_labelled_files,
)
from oddbeat.plans.ingest.landing import (
    arrival_delay_report,
    infer_landing_schema,
    landing_file_audit,
    quarantine_incomplete_records,
    rescue_drifted_fields,
    schema_drift_report,
)
from oddbeat.plans.scoring.batch import (
    backfill_raw_history,
    custom_model_scoring,
    explain_flagged_readings,
    promote_and_rescore_table,
    score_landed_batch,
    score_with_any_flavor,
)
from oddbeat.plans.scoring.incremental import (
    refresh_hourly_report,
    scheduled_batch_scoring,
)
from oddbeat.plans.scoring.reports import (
    daily_anomaly_reach_approx,
    device_hourly_series,
    device_signal_ranges_approx,
    signal_profile_by_prediction,
    top_anomalies_per_device,
)
from oddbeat.plans.series.detection import (
    loss_histogram,
    loss_threshold,
    mark_series_anomalies,
    reconstruct_latest_window,
    series_anomaly_ranges,
    spike_detection_check,
    window_reconstruction_loss,
)
from oddbeat.plans.series.windows import inject_series_spikes, sliding_windows
from oddbeat.plans.streams.messages import (
    stream_bus_scoring,
    stream_hourly_report,
    stream_window_alerts,
)
from oddbeat.plans.streams.monitors import (
    stream_backlog_progress,
    stream_class_counts,
    stream_fanout_consumers,
    stream_quality_monitor,
    stream_running_totals,
)
from oddbeat.plans.streams.own_model import register_and_serve_own_model
from oddbeat.plans.streams.restarts import (
    stream_model_swap_on_restart,
    stream_restart_with_late_files,
    stream_schema_kept_on_restart,
)
from oddbeat.plans.streams.tables import (
    hourly_device_report,
    recover_rescued_fields,
    snapshot_while_streaming,
    stream_detection_latency,
    stream_from_result_table,
    stream_outliers_to_named_table,
    stream_score_to_table,
)
from oddbeat.plans.streams.watch import watch_landing_folder
from oddbeat.plans.training.autoencoders import (
    autoencoder_loss_curve,
    device_signal_autoencoder,
    finetune_autoencoder_weights,
    train_autoencoder_and_flag,
)
from oddbeat.plans.training.forests import (
    fit_forest_nodes,
    fit_forest_per_device,
    fit_forest_scores,
    grow_stored_forest,
    label_and_train_from_folder,
    retrain_and_promote_forest,
    train_and_register_forest,
)
from oddbeat.plans.training.tuning import (
    forest_feature_comparison,
    forest_parameter_search,
)

__all__ = [
    "arrival_delay_report",
    "autoencoder_loss_curve",
    "backfill_raw_history",
    "build_feature_table",
    "contamination_cutoff",
    "contamination_cutoff_approx",
    "contamination_sweep",
    "custom_model_scoring",
    "daily_anomaly_reach_approx",
    "detection_quality_by_device",
    "detection_quality_report",
    "device_hourly_series",
    "device_signal_autoencoder",
    "device_signal_ranges_approx",
    "explain_flagged_readings",
    "finetune_autoencoder_weights",
    "fit_forest_nodes",
    "fit_forest_per_device",
    "fit_forest_scores",
    "forest_feature_comparison",
    "forest_parameter_search",
    "grow_stored_forest",
    "hourly_device_report",
    "infer_landing_schema",
    "inject_series_spikes",
    "label_and_train_from_folder",
    "landing_file_audit",
    "loss_histogram",
    "loss_threshold",
    "mark_series_anomalies",
    "model_signature_check",
    "model_version_leaderboard",
    "prediction_review",
    "prepare_labelled_files",
    "promote_and_rescore_table",
    "quarantine_incomplete_records",
    "raw_files_to_hourly_report",
    "reconstruct_latest_window",
    "recover_rescued_fields",
    "refresh_hourly_report",
    "register_and_serve_own_model",
    "rescue_drifted_fields",
    "retrain_and_promote_forest",
    "scheduled_batch_scoring",
    "schema_drift_report",
    "score_drift_histogram",
    "score_landed_batch",
    "score_with_any_flavor",
    "series_anomaly_ranges",
    "signal_profile_by_prediction",
    "sliding_windows",
    "snapshot_while_streaming",
    "spike_detection_check",
    "split_train_test",
    "staging_vs_production",
    "stream_backlog_progress",
    "stream_bus_scoring",
    "stream_class_counts",
    "stream_detection_latency",
    "stream_fanout_consumers",
    "stream_from_result_table",
    "stream_hourly_report",
    "stream_model_swap_on_restart",
    "stream_outliers_to_named_table",
    "stream_quality_monitor",
    "stream_restart_with_late_files",
    "stream_running_totals",
    "stream_schema_kept_on_restart",
    "stream_score_to_table",
    "stream_window_alerts",
    "top_anomalies_per_device",
    "train_and_register_forest",
    "train_autoencoder_and_flag",
    "validate_labelled_files",
    "watch_landing_folder",
    "window_reconstruction_loss",
]
