"""Estimator settings as ``pyspark.ml`` params, passed by keyword and validated on construction."""

from collections.abc import Callable, Mapping

from pyspark.ml.param import Param, Params, TypeConverters

from oddbeat.errors import SettingError
from oddbeat.functions.numbers import to_exact_decimal


def declare_param(
    name: str, doc: str, converter: Callable = TypeConverters.identity
) -> Param:
    """Declare a param as a class attribute."""
    return Param(Params._dummy(), name, doc, converter)


def positive_count(value: int) -> int:
    """Validate that ``value`` is a positive integer and return it."""
    if not isinstance(value, int) or value < 1:
        raise SettingError(f"{value!r} is not a positive whole number")
    return value


def share(value: float) -> float:
    """Validate that ``value`` is a fraction in [0, 1] and return it as a float."""
    return float(to_exact_decimal(value))


class KeywordParams(Params):
    """Params whose defaults can be overridden by constructor keyword arguments."""

    def __init__(self, defaults: Mapping[str, object], overrides: Mapping[str, object]):
        super().__init__()
        self._setDefault(**defaults)
        for name, value in overrides.items():
            if name not in defaults:
                raise SettingError(
                    f"{name!r} is not one of the settings {sorted(defaults)}"
                )
            try:
                self._set(**{name: value})
            except (SettingError, TypeError) as error:
                raise SettingError(f"{name}: {error}") from error

    def settings(self) -> dict[str, object]:
        """Return all param values by name, for logging with a run."""
        return {param.name: value for param, value in self.extractParamMap().items()}
