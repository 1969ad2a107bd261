"""Corpus preparation for language-model training: extraction, filtering, deduplication, tokenisation and packing."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
