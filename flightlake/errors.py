"""Exceptions raised when a job cannot process its input."""


class LakeError(Exception):
    """Base class for job failures that the user can act on."""


class MissingInputError(LakeError):
    """A required file or table does not exist."""


class DataQualityError(LakeError):
    """Data failed a quality check and was not published."""


class ConvergenceError(LakeError):
    """An iterative fit failed to converge and produced no result."""
