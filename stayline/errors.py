"""Exceptions raised by Stayline jobs."""


class StaylineError(Exception):
    """Base class for all Stayline exceptions."""


class MissingInputError(StaylineError, FileNotFoundError):
    """A table, export directory or saved model does not exist."""


class InvalidDataError(StaylineError, ValueError):
    """The data is invalid for the operation, such as a training set with only one class."""


class StageFailedError(StaylineError, RuntimeError):
    """A pipeline stage failed; the original exception is chained as the cause."""
