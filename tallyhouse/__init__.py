"""Tallyhouse: Spark jobs for a sales warehouse, its data quality checks and its reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
