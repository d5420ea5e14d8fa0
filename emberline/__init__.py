"""Time-series indicators, composite scores and event models for many markets, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so executors need NumPy,
# pandas and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
