"""Common interface for anomaly detectors: an input signature, a score and a threshold."""

import copy
import warnings
from abc import abstractmethod
from collections.abc import Callable, Sequence
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from oddbeat.errors import SignatureError
from oddbeat.functions.sql_text import identifier, number
from oddbeat.readings import NORMAL, OUTLIER

ScoreFunction = Callable[[np.ndarray], np.ndarray]


class SignatureField(NamedTuple):
    """The name and data type of one column in a model's signature."""

    name: str
    dtype: str = "double"


# Output signature shared by all model types.
OUTPUTS = (SignatureField("score"), SignatureField("prediction"))


def infer_signature(
    df: DataFrame, input_cols: Sequence[str]
) -> tuple[SignatureField, ...]:
    """Infer a model's input signature from the given columns of ``df``."""
    dtypes = dict(df.dtypes)
    missing = [name for name in input_cols if name not in dtypes]
    if missing:
        raise SignatureError(
            f"the model needs {missing}, but the rows have only {list(dtypes)}"
        )
    return tuple(SignatureField(name, dtypes[name]) for name in input_cols)


def prediction_from_score(score: str, threshold: str) -> str:
    """Build a SQL expression: -1 if ``score > threshold``, 1 if not, and null if either is null."""
    return f"CASE {score} > {threshold} WHEN true THEN {OUTLIER}D WHEN false THEN {NORMAL}D END"


class Detector(Model):
    """Base class for fitted detectors. ``transform`` adds ``score`` and ``prediction``.

    Scoring supports batch and streaming DataFrames and never shuffles. Inputs are matched by name.
    A row with a missing, null, NaN or infinite input is *unscored*: both columns are null.
    """

    def __init__(self, signature: Sequence[SignatureField], threshold: float | None):
        super().__init__()
        self.signature = tuple(signature)
        self.threshold = threshold

    @property
    def inputs(self) -> list[str]:
        """The input column names, in signature order."""
        return [field.name for field in self.signature]

    def with_threshold(self, threshold: float | None) -> Self:
        """Return a copy of this model with the given threshold."""
        model = copy.copy(self)
        model.threshold = threshold
        return model

    def with_score(
        self, df: DataFrame, score: str = "score", fenced: bool = True
    ) -> DataFrame:
        """Add the ``score`` column. Higher scores are more anomalous.

        ``fenced`` adds an optimizer barrier so the score is computed once even under a filter.
        Without it, chained models share one Python round trip, which is faster if all scores are
        stored.
        """
        if missing := sorted(set(self.inputs) - set(df.columns)):
            warnings.warn(
                f"all rows stay unscored: they lack the inputs {missing}", stacklevel=2
            )
            return df.withColumn(score, lit(None).cast("double"))
        return self._with_score(df, score, fenced)

    def with_prediction(
        self, scored_df: DataFrame, score: str = "score", prediction: str = "prediction"
    ) -> DataFrame:
        """Add the ``prediction`` column by comparing this model's ``score`` with its threshold."""
        prediction_expr = prediction_from_score(
            identifier(score), number(self.threshold)
        )
        return scored_df.withColumn(prediction, expr(prediction_expr))

    def predict(
        self, df: DataFrame, score: str = "score", prediction: str = "prediction"
    ) -> DataFrame:
        """Apply the model like ``transform``, with configurable output column names."""
        return self.with_prediction(self.with_score(df, score), score, prediction)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(dataset)

    @abstractmethod
    def _with_score(self, df: DataFrame, score: str, fenced: bool) -> DataFrame:
        """Add the score column to a DataFrame that is known to have all input columns."""


class FunctionDetector(Detector):
    """Wraps a third-party model, given as a function from a feature matrix to per-row scores.

    Non-finite scores become null. The function must be importable for the model to be saved.
    """

    def __init__(
        self,
        input_cols: Sequence[str],
        threshold: float | None,
        function: ScoreFunction,
    ):
        super().__init__([SignatureField(name) for name in input_cols], threshold)
        self.function = function

    def scores_like(self, other: Self) -> bool:
        """Return whether ``other`` has the same function, signature and threshold."""
        get_config = attrgetter("function", "signature", "threshold")
        return get_config(self) == get_config(other)

    def _with_score(self, df: DataFrame, score: str, fenced: bool) -> DataFrame:
        return df.withColumn(score, batch_score(self.function, self.inputs, fenced))


def batch_score(
    function: ScoreFunction, input_cols: Sequence[str], fenced: bool = True
) -> Column:
    """Call ``function`` on each Arrow batch, with a matrix of the rows whose inputs are finite."""

    @arrow_udf("double")
    def anomaly_score(*columns: pa.Array) -> pa.Array:
        features = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in columns], axis=1
        )
        is_valid = np.isfinite(features).all(axis=1)
        scores = np.zeros(len(features))
        if is_valid.any():
            scores[is_valid] = function(features[is_valid])
        return pa.array(scores, mask=~(is_valid & np.isfinite(scores)))

    # Unless the UDF is marked nondeterministic, filtering on the prediction scores every row twice.
    score_udf = anomaly_score.asNondeterministic() if fenced else anomaly_score
    return score_udf(*cast_to_doubles(input_cols))


def cast_to_doubles(input_cols: Sequence[str]) -> list[Column]:
    """Cast the given columns to double. Values that cannot be cast become null."""
    return [expr(f"try_cast({identifier(name)} AS DOUBLE)") for name in input_cols]
