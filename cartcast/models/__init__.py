"""Fit, save and apply models with MLlib."""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
