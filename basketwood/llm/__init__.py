"""Text corpus preparation for language model training: filtering, deduplication and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
