"""Exact and approximate item-item similarity based on shared buyers."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
