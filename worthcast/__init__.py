"""Customer value forecasting and segmentation on Apache Spark."""

import sys

from pyspark import cloudpickle

from worthcast.config import Settings
from worthcast.errors import WorthcastError

__all__ = ["Settings", "WorthcastError"]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
