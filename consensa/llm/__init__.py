"""Training corpus preparation: search, filtering, deduplication, sharding and packing.

Operators take a DataFrame with ``doc_id`` and ``text``, select only the columns they need, and return their own output
columns, so extra input columns cannot cause name collisions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow, xxhash and zstandard but not consensa itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
