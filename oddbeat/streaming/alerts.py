"""Streaming anomaly alerts for sensor time series.

A stateful operator would process each series in a single task. Instead, each micro-batch uses the
batch window operators, which split a long series across tasks, and a state table carries each
series' latest values over to the next batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddbeat.models.autoencoder import AutoencoderModel
from oddbeat.operators.frames import aggregate, with_expressions
from oddbeat.operators.groups import join_group_columns
from oddbeat.operators.series import filter_valid_points, with_sliding_windows
from oddbeat.sources.commits import AppendTable, UpsertTable
from oddbeat.sources.workspace import materialize

_SERIES_KEYS = ["series_id"]
_ARRIVAL_ORDER = ("received_at", "measured_at", "value")
_ALERT_SCHEMA = "series_id BIGINT, arrival_no BIGINT, measured_at TIMESTAMP, value DOUBLE, loss DOUBLE"
# tail holds the trailing values that do not yet start a full window. Alerts committed before
# valid_from have been superseded by a repair.
_STATE_SCHEMA = (
    "series_id BIGINT, tail ARRAY<DOUBLE>, before_tail BIGINT, "
    "latest STRUCT<received_at: TIMESTAMP, measured_at: TIMESTAMP, value: DOUBLE>, "
    "is_disordered BOOLEAN, valid_from BIGINT"
)


class WindowAlerts:
    """Scores the sliding window ending at each incoming point, and stores those above the threshold.

    Each series is ordered by ``received_at``, so late and duplicate points are processed in arrival
    order. If a point sorts before one from an earlier batch, its series is marked as out of order,
    and :meth:`repair` recomputes its alerts. Batches use even commit numbers and repairs odd ones.
    """

    def __init__(self, spark: SparkSession, folder: str, model: AutoencoderModel):
        self.folder = folder
        self.model = model
        self.width = len(model.inputs)
        self._alerts = AppendTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self._states = UpsertTable(
            spark, f"{folder}/series", _STATE_SCHEMA, _SERIES_KEYS
        )

    def watching(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that generates alerts from a stream of series points."""
        writer = filter_valid_points(stream_df).writeStream.foreachBatch(
            self.take_batch
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def read(self) -> DataFrame:
        """Return the current alerts, each identified by the last point of its window."""
        alerts_df = self._alerts.read()
        if any(commit_no % 2 for commit_no in self._alerts.commits()):
            current_df = alerts_df.join(self._states.read(), _SERIES_KEYS).filter(
                "commit_no >= valid_from"
            )
            alerts_df = current_df.select(*alerts_df.columns)
        return alerts_df.drop("commit_no")

    def take_batch(self, points_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of points. Retrying a batch after a failure is idempotent."""
        state_df = _get_arrival_bounds(points_df).join(
            self._states.read(before=2 * batch_id), _SERIES_KEYS, "left"
        )
        out_of_order_expr = "coalesce(is_disordered OR first <= latest, false)"
        active_series_df = with_expressions(
            state_df, {"is_disordered": out_of_order_expr}
        )
        self._advance(points_df, materialize(active_series_df.fillna(0)), 2 * batch_id)

    def repair(self, source_df: DataFrame) -> None:
        """Rescore out-of-order series from the full source data. The stream must be stopped."""
        out_of_order_df = self._states.read().filter("is_disordered")
        if out_of_order_df.isEmpty():
            return
        points_df = filter_valid_points(source_df)
        commit_no = self._states.commits()[-1] + 1
        bounds_df = _get_arrival_bounds(points_df).join(
            out_of_order_df, _SERIES_KEYS, "left_semi"
        )
        active_series_df = materialize(
            bounds_df.selectExpr(
                "*",
                "CAST(NULL AS ARRAY<DOUBLE>) AS tail",
                "0L AS before_tail",
                "false AS is_disordered",
                f"{commit_no}L AS valid_from",
            )
        )
        affected_points_df = join_group_columns(
            points_df,
            active_series_df.select(*_SERIES_KEYS, "group_size"),
            _SERIES_KEYS,
        )
        self._advance(
            affected_points_df.drop("group_size"), active_series_df, commit_no
        )

    def _advance(
        self, points_df: DataFrame, active_series_df: DataFrame, commit_no: int
    ) -> None:
        scored_df = materialize(
            self._judged(points_df, active_series_df).filter(
                "is_anomaly OR NOT is_window"
            )
        )

        offsets_df = active_series_df.select(*_SERIES_KEYS, "group_size", "before_tail")
        alerts_df = join_group_columns(
            scored_df.filter("is_anomaly"), offsets_df, _SERIES_KEYS
        ).selectExpr(
            "series_id",
            f"before_tail + pos + {self.width - 1} AS arrival_no",
            "end_time AS measured_at",
            "end_value AS value",
            "loss",
        )
        self._alerts.write(alerts_df, commit_no)

        tail_df = aggregate(
            scored_df.filter("NOT is_window"),
            _SERIES_KEYS,
            newest="sort_array(collect_list(struct(pos, value)))",
        )
        state_df = tail_df.join(active_series_df, _SERIES_KEYS).selectExpr(
            "series_id",
            "newest.value AS tail",
            "before_tail + newest[0].pos AS before_tail",
            "last AS latest",
            "is_disordered",
            "valid_from",
        )
        self._states.write(state_df, commit_no)

    def _judged(self, points_df: DataFrame, active_series_df: DataFrame) -> DataFrame:
        tail_df = active_series_df.selectExpr(
            "series_id", "posexplode(tail) AS (carried_no, value)"
        )
        incoming_df = points_df.selectExpr("*", f"{self.width} AS carried_no")
        combined_df = incoming_df.unionByName(tail_df, allowMissingColumns=True)
        order_cols = ("carried_no", *_ARRIVAL_ORDER)
        windows_df = with_sliding_windows(
            combined_df, self.width, order_cols, include_last=True
        )
        return self.model.flag(self.model.with_score(windows_df, "loss")).selectExpr(
            *_SERIES_KEYS,
            "pos",
            "value",
            "end_time",
            f"x{self.width - 1} AS end_value",
            "loss",
            "is_window",
            "is_anomaly",
        )


def _get_arrival_bounds(points_df: DataFrame) -> DataFrame:
    arrival_key = f"struct({', '.join(_ARRIVAL_ORDER)})"
    return aggregate(
        points_df,
        _SERIES_KEYS,
        group_size="count(*)",
        first=f"min({arrival_key})",
        last=f"max({arrival_key})",
    )
