"""Prepare text corpora for language-model training: filtering, deduplication and packing.

Nothing else in the library depends on this package. ``corpus`` documents how all operators handle
edge-case rows, and ``queries`` provides one entry point per operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
