"""Exceptions for user-actionable job failures."""


class WorthcastError(Exception):
    """Base class of every error raised by this package."""


class SettingsError(WorthcastError, ValueError):
    """A setting is missing or out of range."""


class InputError(WorthcastError, ValueError):
    """An input table is missing a column, has an unsupported data type or violates its key constraint."""


class NotEnoughCustomersError(WorthcastError, ValueError):
    """There are too few training customers to fit a model."""


class ConvergenceError(WorthcastError, ArithmeticError):
    """An algorithm did not converge within the maximum number of iterations."""


class DuplicateBinEdgesError(WorthcastError, ValueError):
    """Tied scores produce duplicate quartile edges, so four distinct tiers cannot be formed."""


class NotPublishedError(WorthcastError, FileNotFoundError):
    """A folder holds no complete table or model."""


class ConcurrentWriteError(WorthcastError, RuntimeError):
    """Another job wrote to the same folder concurrently."""
