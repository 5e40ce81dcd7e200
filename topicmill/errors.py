"""Custom exceptions raised by topicmill jobs."""


class TopicmillError(ValueError):
    """Base class for errors caused by a job's input or settings."""


class InvalidSettings(TopicmillError):
    """A setting is unknown or out of range."""


class InvalidInput(TopicmillError):
    """An input file or saved directory does not have the expected layout."""


class EmptyCorpus(TopicmillError):
    """There are no documents, or no term qualifies for the vocabulary."""


class CheckpointMismatch(TopicmillError):
    """A checkpoint directory was written by a run with different settings or inputs."""


class TooManyRows(TopicmillError):
    """A dataset that must fit on a single machine exceeds its row limit."""
