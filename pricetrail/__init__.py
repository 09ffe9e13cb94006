"""Retail price tracking on Spark: build price histories from CSV feeds and stored search pages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so that executors don't need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
