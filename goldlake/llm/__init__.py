"""Preparation of text corpora and embeddings for model training: filters, deduplication, packing, search."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
