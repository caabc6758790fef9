"""Corpus preparation for language model training: filtering, deduplication, scoring, mixing and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
