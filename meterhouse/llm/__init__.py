"""Corpus preparation for LLM training: filtering, deduplication, tokenisation and data layout.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. See README.md in
this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
