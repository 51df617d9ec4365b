"""Point-in-time features and violation forecasts for restaurant inspections, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so executors can run its NumPy helpers without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
