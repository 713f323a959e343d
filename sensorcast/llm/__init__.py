"""Corpus preparation for language-model training: quality, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
