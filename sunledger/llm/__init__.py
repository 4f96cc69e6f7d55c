"""Operators that prepare text corpora for training language models.

No other part of the library imports this package. Its task code is pickled by value, so executors
need NumPy, pandas, PyArrow and Zstandard but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
