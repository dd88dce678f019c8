"""Exceptions that abort a job. None of them leaves a table partially written."""


class EmberwatchError(Exception):
    """Base class for errors explicitly raised by this library."""


class MissingInputError(EmberwatchError):
    """A required file, table or model does not exist."""


class SchemaMismatchError(EmberwatchError):
    """Input columns or values are incompatible with the target table's schema."""


class ReadOnlyTableError(EmberwatchError, PermissionError):
    """A write was attempted on an externally written table that has not been adopted."""


class NotTrainableError(EmberwatchError):
    """The data lacks the label, features or rows required to fit a model."""


class NotConvergedError(EmberwatchError):
    """Model fitting did not converge."""


class TooLargeError(EmberwatchError):
    """A summary that is expected to be small exceeds its row limit."""
