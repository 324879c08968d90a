"""Generate labelled data by injecting synthetic outliers into unlabelled readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from oddbeat.functions.numbers import finite_or_null
from oddbeat.functions.sql_text import identifier, number
from oddbeat.operators.frames import with_expressions
from oddbeat.operators.sampling import SamplingIndex, with_stratified_sample
from oddbeat.readings import NORMAL, OUTLIER

# A synthetic outlier has twice the calories and half the distance.
OUTLIER_FACTORS = {"signal_1": 2.0, "signal_2": 0.5}


def inject_outliers(
    df: DataFrame,
    fraction: float = 0.005,
    factors: Mapping[str, float] = OUTLIER_FACTORS,
    seed: int = 42,
    census: SamplingIndex | None = None,
) -> DataFrame:
    """Scale the signals of exactly ``fraction`` of each file's rows and add the ``anomaly`` label.

    NaN and infinite values in the scaled columns become null because JSON cannot represent them.
    """
    flagged_df = with_stratified_sample(
        df, ["source_file"], fraction, "reading_id", seed, census
    )
    scale_exprs = {
        name: f"{identifier(name)} * if(picked, {number(factor)}, 1)"
        for name, factor in factors.items()
    }
    labelled_df = with_expressions(
        flagged_df, scale_exprs | {"anomaly": f"if(picked, {OUTLIER}L, {NORMAL}L)"}
    )
    return labelled_df.withColumns(
        {name: finite_or_null(name) for name in factors}
    ).drop("picked")
