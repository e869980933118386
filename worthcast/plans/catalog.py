"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from worthcast.plans import (
    baseline,
    customers,
    ensembles,
    ingestion,
    live,
    loyalty,
    preparation,
    promotion,
    runs,
    sales,
    segmentation,
    upkeep,
)

_MODULES = (
    runs,
    ingestion,
    preparation,
    customers,
    baseline,
    ensembles,
    promotion,
    segmentation,
    loyalty,
    sales,
    upkeep,
    live,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take ``(spark, data_dir, settings)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)
        == ["spark", "data_dir", "settings"]
    }
