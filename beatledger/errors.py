"""Exceptions that abort a job, each identifying the problem to fix."""


class BeatLedgerError(Exception):
    """Base class of the errors raised by this library."""


class MissingInputError(BeatLedgerError):
    """A required table, export file or saved report is missing or unusable."""


class MissingColumnError(BeatLedgerError):
    """An input is missing a required column."""


class UnknownSectionError(BeatLedgerError):
    """The requested name does not match any report section."""


class OutputExistsError(BeatLedgerError):
    """The output folder that a job should create already exists."""


class InvalidReportError(BeatLedgerError):
    """A report contains an invalid value and must not be published."""


class ConcurrentModificationError(BeatLedgerError):
    """Another job modified the store while this job was preparing its commit."""


class SettingsMismatchError(BeatLedgerError):
    """A stored table was built with different settings and cannot be updated incrementally."""


class NoSharedFolderError(BeatLedgerError):
    """A cluster session has no shared folder configured that all executors can access."""
