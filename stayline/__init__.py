"""Stayline: customer-churn analysis on Apache Spark.

Profile and encode account tables, train and tune churn models, and evaluate and explain the
results. Every step takes and returns DataFrames; see README.md for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
