"""Operators that turn raw pages, documents and conversations into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. A word is a sequence of characters other than
ASCII whitespace. Nothing else in keyfold imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need keyfold installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
