"""Delay models and demand forecasts."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
