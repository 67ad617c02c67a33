"""Item embeddings fitted on customer-item purchases: principal components, topics and clusters."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
