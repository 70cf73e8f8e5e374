"""Custom exceptions for expected job failures."""


class TradevetError(Exception):
    """Base class for job failures that the caller can fix."""


class InvalidFeedError(TradevetError):
    """Raised when an input violates an assumption required for correct results."""


class InvalidRuleError(TradevetError):
    """Raised when a rule cannot run on the given input, or a requested rule was never run."""


class StoreError(TradevetError):
    """Raised when a stored table is missing or its state does not allow the requested change."""
