"""Text corpus preparation for language model training: filtering, deduplication and mixing."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the NumPy code with each task, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
