"""Exceptions that callers can catch and handle."""


class ConsensaError(Exception):
    """Base class for all exceptions defined by this package."""


class StoreExistsError(ConsensaError):
    """The name requested for a new store is already in use."""


class StoreNotFoundError(ConsensaError):
    """No store exists with the given name."""


class ConcurrentLoadError(ConsensaError):
    """Another load committed first, so this load is based on a stale snapshot."""


class MissingColumnsError(ConsensaError):
    """An input is missing required columns."""


class UnmanagedDirectoryError(ConsensaError):
    """A directory to be overwritten contains files that this package did not write."""


class NotConvergedError(ConsensaError):
    """A model did not converge within the maximum number of iterations."""


class VocabularyError(ConsensaError):
    """The vocabulary is missing a required code, or a change would violate its uniqueness."""


class LoadRejectedError(ConsensaError):
    """A strict load found invalid rows and wrote nothing. ``reasons`` maps each rejection reason to its row count."""

    def __init__(self, reasons: dict[str, int]):
        self.reasons = reasons
        self.n_bad = sum(reasons.values())
        details = ", ".join(
            f"{count} {reason}" for reason, count in sorted(reasons.items())
        )
        super().__init__(f"load refused because of {self.n_bad} bad rows: {details}")
