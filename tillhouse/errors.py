"""Data errors. These are deterministic: retrying a job on the same input fails the same way."""

from collections.abc import Mapping
from typing import Any


class DataError(Exception):
    """The input data violates a warehouse rule."""


class MissingTableError(FileNotFoundError, KeyError):
    """The requested table does not exist at the given location."""


class MissingColumnsError(DataError):
    """A file or DataFrame is missing required order columns."""


class ConstraintError(DataError):
    """Rows violate a not-null, unique or foreign key constraint."""


class OutOfOrderError(DataError):
    """Rows arrived out of order, after newer rows were already loaded."""


class UnreadFilesError(DataError):
    """A delivery contains files that no load would read."""


class QualityGateError(DataError):
    """Staging failed the quality gate. ``metrics`` contains all computed quality metrics."""

    def __init__(self, metrics: Mapping[str, Any]):
        self.metrics = dict(metrics)
        super().__init__(f"Staging failed the quality gate: {self.metrics}")
