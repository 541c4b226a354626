"""Spark jobs that turn zipped one-minute market candles into a labelled hourly history."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
