"""Training, persistence and inference for the models that make up a detector."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors need only NumPy,
# pandas and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
