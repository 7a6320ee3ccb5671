"""Repeat-purchase analytics on Spark: predict which products each user will reorder."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so this package does not need to be installed
# on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
