"""Demand forecasting and sales analytics for any number of daily series, on Apache Spark.

The core data structure is the *panel*: a DataFrame with at most one row per series and date ``ds``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
