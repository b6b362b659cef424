"""Exceptions that abort a job."""

from collections.abc import Sequence
from typing import Any


class PipelineError(Exception):
    """Raised when a job cannot produce a reliable result. ``known`` holds diagnostic details."""

    def __init__(self, reason: str, **known: Any):
        super().__init__(reason)
        self.known = known


class MissingInputsError(PipelineError):
    """Raised when input files are missing. Lists all of them in a single error."""

    def __init__(self, missing_files: Sequence[str], **known: Any):
        reason = f"absent input files: {', '.join(missing_files)}"
        super().__init__(reason, missing_files=list(missing_files), **known)


class InvalidDataError(PipelineError):
    """Raised when a table exists but fails validation."""
