"""Turns raw futures quotes into clean panels and feature tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from quotemill.schema import FIELDS
from quotemill.settings import (
    Ewma,
    FeatureSettings,
    MovingAverage,
    RollingStd,
    RollingVar,
)
from quotemill.timeline import DAILY, INTRADAY, Timeline

# Serialize helpers by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "DAILY",
    "FIELDS",
    "INTRADAY",
    "Ewma",
    "FeatureSettings",
    "MovingAverage",
    "RollingStd",
    "RollingVar",
    "Timeline",
]
