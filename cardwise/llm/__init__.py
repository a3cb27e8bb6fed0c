"""Operators that prepare text corpora for language-model training.

The package's functions travel to Spark's Python workers by value, so executors
need not have the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
