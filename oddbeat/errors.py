"""Exception types that callers may want to handle separately."""


class OddbeatError(Exception):
    """Base class for all errors explicitly raised by this package."""


class ModelNotFoundError(OddbeatError, LookupError):
    """No registered model matches the requested name, stage or run."""


class SettingError(OddbeatError, ValueError):
    """A setting is unknown or out of range."""


class SignatureError(OddbeatError, ValueError):
    """The input is missing a column that a model needs for fitting or reconstruction."""


class TooFewRowsError(OddbeatError, ValueError):
    """There are not enough usable rows to fit the model."""


class SizeLimitError(OddbeatError, ValueError):
    """Data that must fit in a single process's memory exceeds its size limit."""


class VerificationError(OddbeatError, RuntimeError):
    """The data a job read back does not match the data it wrote."""
