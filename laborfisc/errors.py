"""Exceptions raised by jobs."""


class JobError(Exception):
    """A job cannot produce a complete and correct result."""


class MissingInputError(JobError):
    """A required table, file or upstream stage output is missing."""


class IncompleteLoadError(JobError):
    """Some years or cubes failed to load. The rest are stored, so a rerun retries only failures."""


class IntegrityError(JobError):
    """The data violates a constraint that must hold before it is stored or published."""
