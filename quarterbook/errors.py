"""Exceptions that require action from the user running a job."""


class QuarterbookError(Exception):
    """Base class for all quarterbook exceptions."""


class ConfigurationError(QuarterbookError):
    """The Spark session is missing a setting that the job requires."""


class MissingInputError(QuarterbookError):
    """An input table does not exist, or has never been published."""


class EmptyRegistryError(QuarterbookError):
    """The operator registry is empty, so no expense line could be matched to an operator."""


class LoadError(QuarterbookError):
    """Rows do not conform to the database schema, or the loaded data does not match the source."""


class StageError(QuarterbookError):
    """A refresh stage failed, so the downstream stages did not run."""
