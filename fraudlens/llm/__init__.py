"""Operators that turn a raw text corpus into training data for language models.

Inputs are DataFrames with a bigint ``doc_id`` and a string ``text``. Tasks process text in batches
of a few megabytes, so memory usage scales with the longest document, not the partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
