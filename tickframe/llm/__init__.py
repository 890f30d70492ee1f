"""Training data preparation for language models: filtering, deduplication, search, mixing and token output."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
