"""Exceptions raised when a job aborts."""


class LakeError(Exception):
    """Base class for errors that abort a job to avoid publishing incorrect or incomplete data."""


class MissingDataError(LakeError):
    """A required delivery, table or year partition does not exist."""


class MalformedCsvError(LakeError):
    """A CSV file cannot be parsed unambiguously."""


class RunMismatchError(LakeError):
    """A run was resumed with settings that differ from its original ones."""


class LateEventError(LakeError):
    """An event's arrival time precedes that of an event processed by an earlier run."""


class MigrationError(LakeError):
    """Migrating a legacy lake would alter a row."""


class DisclosureError(LakeError):
    """A table would reveal the results of a very small group of children."""


class UnfinishedRewriteError(LakeError):
    """A table rewrite is in progress, or was interrupted and has not been rerun."""


class RowCountError(LakeError):
    """A step that must preserve the row count changed it."""


class MissingOutcomeError(LakeError):
    """Some tested students have no outcome."""

    def __init__(self, checked_rows: int, missing_outcomes: int):
        super().__init__(
            f"{missing_outcomes} of {checked_rows} tested students have no outcome"
        )
        self.checked_rows = checked_rows
        self.missing_outcomes = missing_outcomes
