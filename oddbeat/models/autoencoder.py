"""Autoencoder anomaly detection based on the reconstruction error of a bottleneck network."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame

from oddbeat.functions.numbers import all_finite
from oddbeat.functions.sql_text import identifier, number
from oddbeat.models.detector import Detector, SignatureField, infer_signature
from oddbeat.models.network import Network
from oddbeat.models.params import KeywordParams, positive_count, declare_param
from oddbeat.models.training import TrainingState, example_blocks
from oddbeat.operators.frames import with_expressions_once
from oddbeat.operators.series import window_columns
from oddbeat.operators.statistics import Scaling, SummaryStats, compute_summary_stats
from oddbeat.sources.workspace import materialize

# The JVM interprets oversized methods instead of JIT-compiling them, which is ten times slower.
# Passing the whole row through a generator forces Spark codegen to start a new method.
_TERMS_PER_METHOD = 64


class AutoencoderModel(Detector):
    """A fitted autoencoder. Its score, or *loss*, is the mean squared reconstruction error.

    The forward pass is a Spark expression with the weights as literals, so scoring stays inside
    generated JVM code. If ``scaling`` is set, the inputs are standardised first.
    """

    def __init__(
        self,
        network: Network,
        signature: Sequence[SignatureField],
        threshold: float | None = None,
        scaling: Scaling | None = None,
    ):
        super().__init__(signature, threshold)
        self.network = network
        self.scaling = scaling

    def reconstruct(self, df: DataFrame) -> DataFrame:
        """Add ``reconstruction`` and ``loss``, both null where an input is not finite."""
        infer_signature(df, self.inputs)
        return self._forward(df, "loss", "reconstruction")

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``is_anomaly`` column by comparing ``loss`` with the threshold."""
        exceeds_threshold = f"coalesce(loss > {number(self.threshold)}, false)"
        return df.selectExpr("*", f"{exceeds_threshold} AS is_anomaly")

    def examples(self, df: DataFrame) -> AbstractContextManager[RDD]:
        """Prepare the rows with finite inputs as training blocks for :meth:`TrainingState.run`."""
        return example_blocks(
            df.filter(all_finite(*self.inputs)), self._scaled_inputs()
        )

    def after(self, state: TrainingState, df: DataFrame) -> "AutoencoderFit":
        """Build a fit result with the weights in ``state`` and a threshold calibrated on ``df``."""
        model = AutoencoderModel(state.network, self.signature, scaling=self.scaling)
        loss_stats = compute_summary_stats(model.with_score(df, "loss"), "loss")
        return AutoencoderFit(
            model.with_threshold(loss_stats.threshold()), state, loss_stats
        )

    def _with_score(self, df: DataFrame, score: str, fenced: bool) -> DataFrame:
        return self._forward(df, score)

    def _scaled_inputs(self) -> list[str]:
        cast_exprs = [f"double({identifier(name)})" for name in self.inputs]
        return (
            [self.scaling.apply(expr) for expr in cast_exprs]
            if self.scaling
            else cast_exprs
        )

    def _forward(
        self, df: DataFrame, loss_col: str, reconstruction_col: str | None = None
    ) -> DataFrame:
        # Replace nulls with NaN so the generated code avoids a null check at every step.
        non_null_exprs = [
            f"coalesce({expr}, double('NaN'))" for expr in self._scaled_inputs()
        ]
        forward_df, input_cols = _with_layer_outputs(df, "_input", non_null_exprs)
        layer_cols, num_terms = input_cols, 0
        for layer_idx, (weights, biases) in enumerate(self.network.layers()):
            if num_terms + weights.size > _TERMS_PER_METHOD:
                forward_df = forward_df.selectExpr("inline(array(struct(*)))")
                num_terms = 0
            num_terms += weights.size
            layer_exprs = [
                " + ".join(
                    [
                        number(bias),
                        *(f"{number(w)} * {x}" for w, x in zip(row, layer_cols)),
                    ]
                )
                for row, bias in zip(weights, biases)
            ]
            if self.network.rectified()[layer_idx]:
                layer_exprs = [f"greatest(0D, {expr})" for expr in layer_exprs]
            forward_df, layer_cols = _with_layer_outputs(
                forward_df, f"_layer{layer_idx}", layer_exprs
            )
        squared_error = " + ".join(
            f"({y} - {x}) * ({y} - {x})" for x, y in zip(input_cols, layer_cols)
        )
        output_exprs = {loss_col: f"({squared_error}) / {len(input_cols)}"}
        if reconstruction_col:
            output_exprs[reconstruction_col] = f"array({', '.join(layer_cols)})"
        is_valid = all_finite(*input_cols)
        guarded_exprs = {
            name: f"if({is_valid}, {expr}, NULL)" for name, expr in output_exprs.items()
        }
        return with_expressions_once(forward_df, guarded_exprs).drop(
            *forward_df.columns[len(df.columns) :]
        )


def _with_layer_outputs(
    df: DataFrame, prefix: str, exprs: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    names = [f"{prefix}_{unit}" for unit in range(len(exprs))]
    return (
        df.selectExpr("*", *(f"{expr} AS {name}" for expr, name in zip(exprs, names))),
        names,
    )


@dataclass(frozen=True)
class AutoencoderFit:
    """A trained model with its training state and loss statistics on the training data."""

    model: AutoencoderModel
    training: TrainingState
    losses: SummaryStats

    @property
    def start_loss(self) -> float | None:
        """The mean loss before the first training step."""
        return next(iter(self.training.losses), None)

    def metrics(self) -> dict[str, object]:
        """Return the metrics to log with a run."""
        return {
            "loss": [
                {"step": step, "value": loss}
                for step, _, loss in self.training.loss_curve()
            ],
            "losses_mean": self.losses.mean,
            "losses_std": self.losses.deviation,
            "threshold": self.model.threshold,
        }


class Autoencoder(KeywordParams, Estimator):
    """Fits an :class:`AutoencoderModel` from random weights. Params are passed by keyword."""

    features = declare_param("features", "input columns", TypeConverters.toListString)
    hidden = declare_param(
        "hidden", "widths of the inner layers", TypeConverters.toListInt
    )
    linear_output = declare_param(
        "linear_output", "leave out the last ReLU", TypeConverters.toBoolean
    )
    scaling = declare_param("scaling", "how to standardise the inputs, if at all")
    epochs = declare_param("epochs", "number of full-batch steps", positive_count)
    learning_rate = declare_param(
        "learning_rate", "Adam's step size", TypeConverters.toFloat
    )
    seed = declare_param("seed", "seed of the starting weights", TypeConverters.toInt)

    def __init__(self, **settings):
        defaults = {
            "features": window_columns(),
            "hidden": (5, 2, 5),
            "linear_output": False,
            "scaling": None,
            "epochs": 100,
            "learning_rate": 0.001,
            "seed": 42,
        }
        super().__init__(defaults, settings)

    def train(self, df: DataFrame) -> AutoencoderFit:
        """Fit a model and record its loss curve. ``df`` is read twice and should be cheap to scan."""
        get_param = self.getOrDefault
        signature = infer_signature(df, get_param("features"))
        widths = [len(signature), *get_param("hidden"), len(signature)]
        network = Network.random(widths, get_param("seed"), get_param("linear_output"))
        initial_model = AutoencoderModel(
            network, signature, scaling=get_param("scaling")
        )
        with initial_model.examples(df) as blocks:
            state = TrainingState(network, get_param("learning_rate")).run(
                blocks, get_param("epochs")
            )
        return initial_model.after(state, df)

    def _fit(self, dataset: DataFrame) -> AutoencoderModel:
        return self.train(
            materialize(dataset.select(self.getOrDefault("features")))
        ).model
