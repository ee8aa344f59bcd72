"""Operators that turn raw pages, documents and chats into training data for language models.

Nothing else in the library depends on this package. Its batch functions are pickled by value,
so executors need NumPy, PyArrow, pandas and xxhash, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
