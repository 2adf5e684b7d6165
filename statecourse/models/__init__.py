"""Model fitting and resampling tests. Spark aggregates the samples; NumPy processes chunks of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
